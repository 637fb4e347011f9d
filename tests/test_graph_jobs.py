"""Tests for the graph sync, merge, export, import and bulk build jobs."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import desc, expr

from ledgerloom.functions.ranges import HeightRange, MonthRange
from ledgerloom.plans import graph_exchange, graph_sync
from ledgerloom.plans.graph_bulk import BucketCountMismatchError, BulkGraphStore
from ledgerloom.session import session_settings
from ledgerloom.sources.graph_csv import OUTPUT_EDGE_FILES, VERTEX_FILES, CsvExportStore
from ledgerloom.sources.tables import (
    ADDRESS_VERTICES,
    GRAPH_TABLES,
    TX_VERTICES,
    WIDE_EDGE_TABLES,
)
from ledgerloom.sources.warehouse import Warehouse
from tests.chain import (
    SECONDS_PER_DAY,
    START_OF_FEBRUARY,
    make_block,
    graph_rows,
    make_ledger_row,
    make_coinbase_input,
    make_valid_chain,
    make_store_rows,
    tx,
)
from tests.comparing import column, rows, collect_execution_metrics
from tests.rough import EDGE_CASE_STRINGS

CHAIN = make_valid_chain()
STORE_ROWS = make_store_rows(CHAIN)
LAGGING_GRAPH = graph_rows(
    make_store_rows([CHAIN[0], CHAIN[1] | {"tx": CHAIN[1]["tx"][:1]}])
)


def read_graph_rows(store: Warehouse) -> list[list[tuple]]:
    return [rows(store.read(table)) for table in GRAPH_TABLES]


@pytest.fixture
def whole_graph(warehouse):
    return read_graph_rows(warehouse(**graph_rows(STORE_ROWS)))


@pytest.fixture
def folders(spark, tmp_path):
    return CsvExportStore(spark, str(tmp_path / "csv"))


def read_csv_rows(
    export_store: CsvExportStore, month: int, name: str
) -> list[list[str]]:
    (path,) = Path(export_store.root.path, f"block_month={month}", name).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_sync_resumes_from_partially_loaded_tip_and_reports_skipped_rows(
    warehouse, target, whole_graph
):
    invalid_rows = [
        make_ledger_row(*key, 0, "1", block_height=2)
        for key in [("", "input", "t3"), ("eve", "pending", "t3")]
    ]
    store = warehouse(
        **STORE_ROWS | {"address_ledger": STORE_ROWS["address_ledger"] + invalid_rows},
        **LAGGING_GRAPH,
    )
    result = graph_sync.sync_graph(store, target)
    assert (result.start, result.stop) == (1, 3)
    assert result.written == dict(
        input_to_tx=3,
        tx_to_output=5,
        address_vertices=4,
        tx_vertices=4,
        skipped_ledger_rows=2,
    )
    assert column(result.skipped, "reason") == ["empty_address", "unknown_direction"]
    assert read_graph_rows(target) == whole_graph
    assert column(target.read(ADDRESS_VERTICES), "address") == [
        "ann",
        "bob",
        "cy",
        "dee",
    ]
    assert column(target.read(WIDE_EDGE_TABLES[0]), "value_delta") == [-50, -20, -19]

    rerun_result = graph_sync.sync_graph(store, target)
    assert rerun_result.start == 4 and not any(rerun_result.written.values())
    assert read_graph_rows(target) == whole_graph


def test_interrupted_in_place_sync_resumes_without_duplicates_or_data_loss(
    warehouse, whole_graph, monkeypatch
):
    store = warehouse(**STORE_ROWS, **LAGGING_GRAPH)
    original_upsert = Warehouse.upsert

    def interrupt_on_vertex_upsert(self, table, new_rows):
        if table == TX_VERTICES:
            raise KeyboardInterrupt
        return original_upsert(self, table, new_rows)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "upsert", interrupt_on_vertex_upsert)
        graph_sync.sync_graph(store, store, HeightRange(stop=2))
    assert graph_sync.sync_graph(store, store).start == 1
    assert read_graph_rows(store) == whole_graph


def test_in_place_merge_completes_graph_and_is_idempotent(warehouse, whole_graph):
    store = warehouse(**STORE_ROWS, **LAGGING_GRAPH)
    for vertex_outcomes, edge_outcomes in [
        ({"added", "same"}, {"added", "replaced"}),
        ({"same"}, {"replaced"}),
    ]:
        assert (
            set(column(graph_sync.merge_vertices(store, store), "outcome"))
            == vertex_outcomes
        )
        assert (
            set(column(graph_sync.merge_edges(store, store), "outcome"))
            == edge_outcomes
        )
        assert read_graph_rows(store) == whole_graph


def test_export_writes_three_csv_datasets_with_headers_per_month(warehouse, folders):
    months = MonthRange(202302, 202303)
    graph_exchange.export_csv(warehouse(**STORE_ROWS), folders, months)
    assert folders.months() == [202302, 202303]
    assert read_csv_rows(folders, 202302, "input_to_tx_edges") == [
        [
            ":SRC",
            ":DST",
            ":RANK",
            "txid",
            "input_index",
            "utxo_txid",
            "utxo_vout",
            "value",
        ],
        ["addr:cy", "tx:t3", "0", "t3", "0", "t2", "1", "19.00000000"],
    ]
    assert read_csv_rows(folders, 202303, "tx_vertices") == [
        [":VID", "txid", "hash", "block_hash", "block_height", "block_time"]
    ]
    assert read_csv_rows(folders, 202303, "tx_to_output_edges") == [
        [":SRC", ":DST", ":RANK", "utxo_txid", "utxo_vout", "value"]
    ]
    counts = rows(graph_exchange.count_exported_records(folders, months))
    assert counts == [(202302, 2, 1, 2), (202303, 0, 0, 0), (None, 2, 1, 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_special_characters_and_small_amounts_round_trip_through_csv(
    spark, warehouse, folders, ansi
):
    texts = [*EDGE_CASE_STRINGS, '"', '""', "\t", "#", "nul\0l", "﻿", " ", "end\n"]
    store = warehouse(
        **make_store_rows(
            [make_block(0, [tx(text, [], [(text, "1e-8")]) for text in texts], hash="")]
        )
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        graph_exchange.export_csv(store, folders)
    expected = sorted(
        (f"tx:{text}", f"addr:{text}", "0", text, "0", "0.00000001") for text in texts
    )
    assert (
        sorted(map(tuple, read_csv_rows(folders, 202301, "tx_to_output_edges")[1:]))
        == expected
    )
    assert (
        rows(folders.read(OUTPUT_EDGE_FILES, as_text=True).drop("block_month"))
        == expected
    )
    assert set(column(folders.read(VERTEX_FILES), "block_hash")) == {""}


def test_reexport_overwrites_only_the_requested_month(warehouse, folders):
    store = warehouse(**make_store_rows(CHAIN * 2))
    graph_exchange.export_csv(store, folders, superseded_too=True)
    graph_exchange.export_csv(store, folders, MonthRange(202302, 202302))
    assert column(folders.read(VERTEX_FILES), "txid") == [
        "t0",
        "t0",
        "t1",
        "t1",
        "t2",
        "t2",
        "t3",
        "t4",
    ]


def test_csv_import_restores_full_graph_and_is_idempotent(
    warehouse, target, folders, whole_graph
):
    store = warehouse(**STORE_ROWS, **LAGGING_GRAPH)
    graph_exchange.export_csv(store, folders)
    january_counts_df = graph_exchange.import_csv(
        folders, store, target, MonthRange(202301, 202301)
    )
    assert rows(january_counts_df) == [
        ("input_to_tx", 2, 1, 1, 2),
        ("tx", 3, 2, 1, 3),
        ("tx_to_output", 4, 3, 1, 4),
    ]
    total_counts_df = graph_exchange.import_csv(folders, store, target)
    assert rows(total_counts_df) == [
        ("input_to_tx", 3, 2, 1, 3),
        ("tx", 5, 3, 2, 5),
        ("tx_to_output", 6, 4, 2, 6),
    ]
    assert read_graph_rows(target) == whole_graph


def test_bulk_files_are_bucketed_and_sorted(spark, rough_root, tmp_path):
    BulkGraphStore(spark, str(tmp_path), buckets=4).rebuild(
        Warehouse(spark, rough_root)
    )
    assert len(list(tmp_path.glob("block_month=202301/kind=tx/*"))) == 4
    bucket_by_src = {}
    for bucket_dir in tmp_path.glob("block_month=*/kind=*/bucket=*"):
        records = [
            row
            for file in sorted(bucket_dir.glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        keys = [(row["src"], row["dst"], row["edge_rank"]) for row in records]
        assert keys == sorted(keys)
        assert all(
            bucket_by_src.setdefault(row["src"], bucket_dir.name) == bucket_dir.name
            for row in records
        )
    assert len(set(bucket_by_src.values())) == 4


def test_monthly_totals_of_edge_case_data_reuse_validation_results_without_rescan(
    spark, rough_root, tmp_path
):
    bulk_store = BulkGraphStore(spark, str(tmp_path), buckets=2)
    totals_df = bulk_store.monthly_totals(
        bulk_store.rebuild(Warehouse(spark, rough_root))
    )
    assert collect_execution_metrics(totals_df).files == 0
    assert totals_df.dtypes == bulk_store.monthly_totals().dtypes and rows(
        totals_df
    ) == rows(bulk_store.monthly_totals())


def test_monthly_totals_count_hub_address_once_and_scan_only_months_from_other_builds(
    spark, warehouse, tmp_path
):
    spends = [make_ledger_row("hub", "input", f"t{i}", 0, "0.1") for i in range(40)]
    edge_case_rows = [
        spends[0],
        spends[1] | {"txid": "unpriced", "value": None},
        spends[2] | {"txid": None},
    ]
    store = warehouse(
        address_ledger=[
            *spends,
            *edge_case_rows,
            make_ledger_row(
                "ann", "output", "t", 0, "1e-8", block_time=START_OF_FEBRUARY
            ),
        ]
    )
    expected = [
        (202301, "input_to_tx", 41, 1, 4.0),
        (202302, "tx_to_output", 1, 1, 1e-8),
    ]
    bulk_store = BulkGraphStore(spark, str(tmp_path), buckets=1)
    assert (
        rows(
            bulk_store.monthly_totals(
                bulk_store.rebuild(store, MonthRange(202301, 202303))
            )
        )
        == expected
    )
    assert len(list(tmp_path.glob("block_month=202301/*/*/*.parquet"))) > 1

    totals_df = bulk_store.monthly_totals(
        bulk_store.rebuild(store, MonthRange(202301, 202301))
    )
    assert (
        collect_execution_metrics(totals_df).files == 1 and rows(totals_df) == expected
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumn(
            "bucket", expr("IF(src = 'tx:t1', bucket + 1, bucket)")
        ),
        lambda df: df.coalesce(1).sortWithinPartitions(
            "block_month", "kind", "bucket", desc("src")
        ),
    ],
    ids=["wrong bucket", "wrong order"],
)
def test_wrong_bucket_or_sort_order_fails_month_validation(
    spark, warehouse, tmp_path, monkeypatch, spoil
):
    bulk_store = BulkGraphStore(spark, str(tmp_path), buckets=1)
    monkeypatch.setattr(
        bulk_store,
        "_arrange",
        lambda records: spoil(BulkGraphStore._arrange(bulk_store, records)),
    )
    result = bulk_store.rebuild(warehouse(**STORE_ROWS))
    assert (result.published, result.failed_month) == (
        [],
        202301,
    ) and bulk_store.records().isEmpty()


def test_corrupt_bulk_file_fails_checksum_verification(spark, warehouse, tmp_path):
    bulk_store = BulkGraphStore(spark, str(tmp_path), buckets=1)
    bulk_store.rebuild(warehouse(**STORE_ROWS), MonthRange(202301, 202301))
    assert not list(tmp_path.glob("block_month=*/**/*.crc"))

    # Simulate corruption by flipping one bit in the first column's last page.
    file = min(tmp_path.glob("block_month=*/kind=tx/*/*.parquet"))
    content = bytearray(file.read_bytes())
    content[
        len(b"PAR1")
        + pq.read_metadata(file).row_group(0).column(0).total_compressed_size
        - 1
    ] ^= 1
    file.write_bytes(content)
    with pytest.raises(Py4JJavaError, match="CRC checksum verification failed"):
        bulk_store.records().collect()


def test_crash_in_second_month_keeps_first_month_published(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_after_first_month(records):
        if list(tmp_path.glob("block_month=*")):
            raise ConnectionError
        return BulkGraphStore._arrange(bulk_store, records)

    bulk_store = BulkGraphStore(spark, str(tmp_path))
    monkeypatch.setattr(bulk_store, "_arrange", fail_after_first_month)
    with pytest.raises(ConnectionError):
        bulk_store.rebuild(warehouse(**STORE_ROWS))
    assert rows(bulk_store.totals()) == [
        ("input_to_tx", 2),
        ("tx", 3),
        ("tx_to_output", 4),
    ]


def test_changing_bucket_count_requires_start_empty(spark, warehouse, tmp_path):
    store = warehouse(**STORE_ROWS)
    january = MonthRange(202301, 202301)
    february = MonthRange(202302, 202302)
    BulkGraphStore(spark, str(tmp_path), buckets=2).rebuild(store, january)
    with pytest.raises(BucketCountMismatchError, match="has 2 buckets, not 3"):
        BulkGraphStore(spark, str(tmp_path), buckets=3).rebuild(store, february)
    assert BulkGraphStore(spark, str(tmp_path), buckets=3).rebuild(
        store, february, start_empty=True
    ).published == [202302]


def test_bulk_build_stops_at_failed_month_and_keeps_earlier_months(
    spark, warehouse, tmp_path
):
    extra_blocks = [
        make_block(
            4,
            [tx("t5", [make_coinbase_input()], [("x" * 100, "1")])],
            time=START_OF_FEBRUARY,
        ),
        make_block(
            5,
            [tx("t6", [make_coinbase_input()], [])],
            time=START_OF_FEBRUARY + 40 * SECONDS_PER_DAY,
        ),
    ]
    bulk_store = BulkGraphStore(spark, str(tmp_path))
    result = bulk_store.rebuild(
        warehouse(**make_store_rows(CHAIN + extra_blocks)), max_id_bytes=100
    )
    assert (result.published, result.failed_month) == ([202301], 202302)
    assert result.failure == "tx_to_output has 3 of 3 records, 1 in error"
    january_files = sorted(tmp_path.glob("block_month=202301/**/*.parquet"))

    store = warehouse(**STORE_ROWS)
    february = MonthRange(202302, 202302)
    bulk_store.rebuild(store, february)
    assert sorted(tmp_path.glob("block_month=202301/**/*.parquet")) == january_files
    assert rows(bulk_store.totals()) == [
        ("input_to_tx", 3),
        ("tx", 5),
        ("tx_to_output", 6),
    ]
    bulk_store.rebuild(store, february, start_empty=True)
    assert rows(bulk_store.totals()) == [
        ("input_to_tx", 1),
        ("tx", 2),
        ("tx_to_output", 2),
    ]
