"""Tests for table storage, scratch space, and partition and column pruning."""

from __future__ import annotations

import re
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgerloom.catalog import QUERIES
from ledgerloom.functions.ranges import HeightRange, InvalidRange, MonthRange
from ledgerloom.ledger.activity import count_monthly_addresses
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import Location
from ledgerloom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchScope,
    materialize,
    materialized,
    get_shared_folder,
)
from ledgerloom.sources.tables import ADDRESS_VERTICES, LEDGER
from tests.chain import make_valid_chain, make_store_rows
from tests.comparing import get_executed_plan, rows


def vertices(spark, values_sql: str):
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rows (vid, address, removed)"
    )


def test_latest_upsert_per_key_wins_before_and_after_compaction(spark, target):
    target.replace(
        ADDRESS_VERTICES,
        vertices(spark, "('a', '1', false), ('b', '1', false), ('c', '1', false)"),
    )
    target.upsert(
        ADDRESS_VERTICES,
        vertices(spark, "('a', '2', false), ('b', '', true), ('c', '', true)"),
    )
    target.upsert(
        ADDRESS_VERTICES,
        vertices(spark, "('c', '3', false), ('d', '3', false)").drop("removed"),
    )
    expected = [("a", "2"), ("c", "3"), ("d", "3")]
    assert rows(target.read(ADDRESS_VERTICES)) == expected
    target.compact(ADDRESS_VERTICES)
    assert (
        rows(spark.read.parquet(f"{target.root.path}/address_vertices.parquet"))
        == expected
    )
    assert "address_vertices.upserts" not in target.root.names()


def test_replace_archives_old_table_and_failed_write_leaves_table_unchanged(
    spark, target
):
    target.replace(ADDRESS_VERTICES, vertices(spark, "('a', 'old', false)"))
    target.replace(ADDRESS_VERTICES, vertices(spark, "('a', 'new', false)"))
    with pytest.raises(PySparkException, match="made to fail"):
        failing_df = spark.range(1).selectExpr(
            "'a' AS vid", "string(raise_error('made to fail')) AS address"
        )
        target.replace(ADDRESS_VERTICES, failing_df)
    assert rows(target.read(ADDRESS_VERTICES)) == [("a", "new")]
    (archive_path,) = Path(target.root.path).glob(
        "_replaced/*/address_vertices.parquet"
    )
    assert rows(spark.read.parquet(str(archive_path))) == [("a", "old")]
    assert (target.root / "_staging").names() == []


def test_small_upserts_do_not_shuffle_base_table_on_read(spark, target):
    target.replace(ADDRESS_VERTICES, vertices(spark, "('a', '1', false)"))
    target.upsert(ADDRESS_VERTICES, vertices(spark, "('b', '2', false)"))
    plan = get_executed_plan(target.read(ADDRESS_VERTICES))
    assert (
        "LeftAnti" in plan
        and "Exchange hashpartitioning" not in plan.partition("LeftAnti")[2]
    )


@pytest.mark.parametrize("renames_before_stop", range(1, 5))
def test_compaction_interrupted_between_renames_loses_no_data(
    spark, target, monkeypatch, renames_before_stop
):
    target.replace(
        ADDRESS_VERTICES, vertices(spark, "('a', '1', false), ('b', '1', false)")
    )
    target.upsert(ADDRESS_VERTICES, vertices(spark, "('b', '2', false)"))
    original_move_to = Location.move_to
    rename_counter = count()

    def move_or_interrupt(self, destination):
        if next(rename_counter) == renames_before_stop:
            raise KeyboardInterrupt
        original_move_to(self, destination)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_or_interrupt)
        target.compact(ADDRESS_VERTICES)
    assert rows(target.read(ADDRESS_VERTICES)) == [("a", "1"), ("b", "2")]
    target.upsert(ADDRESS_VERTICES, vertices(spark, "('a', '3', false)"))
    target.compact(ADDRESS_VERTICES)
    assert rows(target.read(ADDRESS_VERTICES)) == [("a", "3"), ("b", "2")]


def test_materialized_data_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        file = Location(spark, materialized_df.inputFiles()[0])
        assert rows(materialized_df) == [(0,), (1,), (2,)] and file.uri.startswith(
            get_shared_folder(spark).uri
        )
    assert not file.exists() and get_shared_folder(spark).exists()


def test_scratch_scope_deletes_data_tracked_from_any_thread_but_not_later_writes(spark):
    initial_dirs = set(get_shared_folder(spark).names())
    with ScratchScope() as scope:
        with scope.adopting():
            _, larger_df = run_concurrently(
                spark, lambda size: materialize(spark.range(size)), [1, 2]
            )
        assert len(set(get_shared_folder(spark).names()) - initial_dirs) == 2
        scope.keep_only(larger_df)
        assert len(set(get_shared_folder(spark).names()) - initial_dirs) == 1
        result_df = materialize(larger_df)
    assert len(set(get_shared_folder(spark).names()) - initial_dirs) == 1 and rows(
        result_df
    ) == [(0,), (1,)]


def test_failed_scratch_write_leaves_no_folder(spark):
    initial_dirs = get_shared_folder(spark).names()
    with pytest.raises(PySparkException, match="made to fail"), ScratchScope() as scope:
        scope.write(
            spark.range(1).selectExpr("string(raise_error('made to fail')) AS text")
        )
    assert get_shared_folder(spark).names() == initial_dirs


def test_cluster_requires_configured_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=yarn_context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session).path == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_month_filter_prunes_partitions(warehouse, target):
    target.replace(
        LEDGER, warehouse(**make_store_rows(make_valid_chain())).read(LEDGER)
    )
    counts_df = count_monthly_addresses(
        target.read(LEDGER), [202302], distinct_only=True
    )
    assert rows(counts_df) == [(202302, 3)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 202302", get_executed_plan(counts_df)
    )


def test_out_of_range_months_scan_only_key_and_version_columns(
    warehouse, target, capsys
):
    target.replace(
        LEDGER, warehouse(**make_store_rows(make_valid_chain())).read(LEDGER)
    )
    february_df = target.current_in(LEDGER, MonthRange(202302, 202302))
    february_df.explain("formatted")
    scans = re.findall(
        r"PartitionFilters: (.*)\n(?:PushedFilters.*\n)?ReadSchema: (.*)",
        capsys.readouterr().out,
    )
    (partition_filters, full_schema), (_, pruned_schema) = scans
    assert (
        ">= 202302" in partition_filters
        and "<= 202302" in partition_filters
        and "value" in full_schema
    )
    assert set(re.findall(r"(\w+):", pruned_schema)) == {
        *LEDGER.key,
        "revision",
        "ingest_seq",
    }
    assert rows(february_df) == rows(
        target.current(LEDGER).filter("address_month = 202302")
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("address_balances", "block_hash"),
        ("build_address_ledger", "hex"),
        ("lookup_transactions", "hex"),
        ("block_summaries", "scriptpubkey"),
        ("verify_unfold_counts", "coinbase"),
        ("address_neighborhoods", "utxo_txid"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_root, capsys, name, unread):
    QUERIES[name](spark, sample_root).explain("formatted")
    schemas = re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)
    assert schemas and not any(unread in schema for schema in schemas)


def test_month_range_spans_year_boundary():
    assert list(MonthRange(202211, 202302)) == [202211, 202212, 202301, 202302]


@pytest.mark.parametrize(
    ("kind", "ends"),
    [
        (MonthRange, (202302, 202301)),
        (MonthRange, (202300, 202301)),
        (MonthRange, (202301, 202313)),
        (MonthRange, (2301, 202301)),
        (HeightRange, (-1, 5)),
        (HeightRange, (5, 4)),
    ],
)
def test_malformed_and_reversed_ranges_are_rejected(kind, ends):
    with pytest.raises(InvalidRange):
        kind(*ends)
