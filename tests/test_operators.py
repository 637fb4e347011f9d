"""Test the generic operators against plain Python, on skewed data where one key holds a third of the rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.ledger.coins import unspent_coins
from ledgerloom.operators import joins
from ledgerloom.operators.components import connected_components, label_components
from ledgerloom.operators.ranking import (
    add_row_numbers,
    add_running_aggregate,
    top_n_rows_per_group,
)
from ledgerloom.operators.reach import find_reachable_vertices
from ledgerloom.operators.spans import GREATEST, LEAST, compute_covering_spans
from ledgerloom.operators.versions import get_latest_rows, get_latest_rows_where
from ledgerloom.session import session_settings
from ledgerloom.sources.scratch import get_shared_folder
from tests.comparing import column, get_executed_plan, rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")

# Make a few thousand rows behave like a large table: nothing is broadcast or coalesced into one partition.
FORCE_SHUFFLE_CONFIG = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONFIG):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(0, 9000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 701) AS key"
    )


def test_latest_rows_where_excludes_stale_rows_matching_condition(spark):
    versions_df = spark.createDataFrame(
        [
            ("left", 0, 9, 1),
            ("left", 1, 2, 2),
            ("came", 0, 1, 2),
            ("came", 0, 2, 1),
            ("came", 0, 2, 1),
        ],
        "key string, revision long, ingest_seq long, month int",
    )
    assert column(get_latest_rows_where(versions_df, ["key"], "month = 1"), "key") == [
        "came"
    ]


def test_latest_rows_where_matches_deduplicate_then_filter_with_nulls(skewed):
    versions_df = skewed.selectExpr(
        "nullif(key, 5) AS key",
        "nullif(id % 4, 3) AS revision",
        "id AS ingest_seq",
        "nullif(id % 5, 4) AS month",
    )
    for condition in ("month < 2", "month >= 2", "month IS NULL"):
        expected = rows(get_latest_rows(versions_df, ["key"]).filter(condition))
        assert (
            expected
            and rows(get_latest_rows_where(versions_df, ["key"], condition)) == expected
        )


def test_latest_rows_deduplicates_before_shuffle(skewed):
    plan = get_executed_plan(
        get_latest_rows(
            skewed.selectExpr("key", "id % 2 AS revision", "id AS ingest_seq"), ["key"]
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange hashpartitioning")[2]


def test_bloom_prefilter_keeps_each_matching_row_once(spark, skewed, monkeypatch):
    monkeypatch.undo()
    filtered_ids = column(
        joins.bloom_prefilter(skewed, "id", skewed, "id - id % 9"), "id"
    )
    assert filtered_ids == list(range(0, 9000, 9))


def test_latest_rows_where_filters_keys_before_shuffle(skewed):
    versions_df = skewed.selectExpr("key", "id % 2 AS revision", "id AS ingest_seq")
    plan = get_executed_plan(
        get_latest_rows_where(versions_df, ["key"], "ingest_seq > 8990")
    )
    assert "LeftSemi" in plan.partition("Exchange hashpartitioning(key")[2]


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(skewed):
    payload_df = skewed.selectExpr("*", "sha2(string(id), 512) AS text")
    joined_df = joins.skew_join(payload_df, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert rows(
        joined_df.filter("key = -1")
        .groupBy("count")
        .agg(*aliased_columns(size="count(*)"))
    ) == [(3000, 3000)]


@pytest.mark.usefixtures("as_if_large")
def test_unspent_coins_splits_skewed_utxo_key(skewed):
    ledger_df = skewed.selectExpr(
        "'ann' AS address",
        "IF(id IN (1, 2), 'input', 'output') AS direction",
        "sha2(string(id), 512) AS txid",
        "string(key) AS utxo_txid",
        "key % 2 AS utxo_vout",
        *(f"id AS {name}" for name in ("source_index", "value", "block_height")),
    )
    unspent_df = unspent_coins(ledger_df)
    assert "skew=true" in get_executed_plan(unspent_df)
    assert column(unspent_df, "source_index") == column(
        skewed.filter("key NOT IN (1, 2)"), "id"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("limit", "strategy"),
    [(joins.BROADCAST_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    joined_df = joins.lookup_join(skewed, spark.range(-1, 1).toDF("key"), ["key"])
    assert re.search(rf"{strategy}.*Inner", get_executed_plan(joined_df))
    assert column(joined_df, "id") == column(skewed.filter("key <= 0"), "id")


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(130).selectExpr("id AS a", "greatest(id, 119) AS key")
    right_df = spark.range(100).selectExpr("id AS b", "greatest(id + 25, 119) AS key")
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_side=10)
    assert rows(joined_df, "a", "b") == rows(left_df.join(right_df, "key"), "a", "b")
    rows_per_partition = Counter(column(joined_df, "spark_partition_id()"))
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


@pytest.mark.parametrize("limit", [3, 2000])
def test_top_n_rows_per_group(skewed, limit):
    top_df = top_n_rows_per_group(skewed, ["key"], ["id DESC"], limit).filter(
        "key = -1"
    )
    assert (
        rows(top_df, "place", "id") == list(enumerate(range(8997, -1, -3), 1))[:limit]
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_partitions_and_ties(skewed):
    df = skewed.selectExpr("id % 2 AS part", "key")
    numbered_df = add_row_numbers(df, ["part"], ["key DESC"], keep=["key"])
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY part ORDER BY key DESC)"
    )
    assert rows(numbered_df) == rows(expected_df)


def test_running_total_accumulates_across_buckets_and_gaps(spark):
    positions = sorted(Random(3).sample(range(-20_000, 60_000), 300) + [10**12])
    records = [
        (group, position, position % 11 - 5) for group in "ab" for position in positions
    ]
    df = spark.createDataFrame(records, "part string, position long, amount long")
    expected_totals = list(accumulate(position % 11 - 5 for position in positions)) * 2
    totals_df = add_running_aggregate(df, ["part"], "position", "amount", "total")
    assert rows(totals_df) == [
        (*record, total) for record, total in zip(records, expected_totals)
    ]


@pytest.mark.parametrize("max_hops", [0, 2, 7, 40])
def test_reachable_vertices_match_breadth_first_search(spark, max_hops):
    rng = Random(5)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)] + [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 2),
    ]
    expected = []
    for origin in (0, 2, 99):
        distances = {origin: 0}
        for hop in range(max_hops):
            distances = {
                dst: hop + 1 for src, dst in edges if distances.get(src) == hop
            } | distances
        expected += [
            (origin, vertex, distance) for vertex, distance in distances.items()
        ]
    origins_df = spark.sql("SELECT explode(array(0, 0, 2, 99)) AS origin")
    edges_df = spark.sql(f"SELECT * FROM VALUES {str(edges)[1:-1]} AS edges (src, dst)")
    assert rows(
        find_reachable_vertices(origins_df, [lambda _: edges_df], max_hops)
    ) == sorted(expected)


def test_connected_components_of_chain_hub_large_group_and_singletons(spark):
    topologies = {
        "chain": [
            (f"chain{link + offset}", f"c{link}")
            for link in range(400)
            for offset in (0, 1)
        ],
        "hub": [
            (member, f"h{spoke}")
            for spoke in range(200)
            for member in ("hub", f"spoke{spoke}")
        ],
        "wide": [(f"wide{i}", "w") for i in range(200)] * 2,
        "loner": [("loner", "l1"), ("loner", "l2")],
        "unnamed": [("", "")],
    }
    memberships_df = spark.createDataFrame(
        sum(topologies.values(), []), "member string, group_id string"
    )
    by_component = connected_components(memberships_df).groupBy("component")
    components_df = by_component.agg(
        *aliased_columns(
            members="sort_array(collect_list(member))", groups="sum(groups)"
        )
    )
    assert rows(components_df, "members", "groups") == sorted(
        (sorted({member for member, _ in pairs}), len({group for _, group in pairs}))
        for pairs in topologies.values()
    )


@pytest.mark.parametrize(
    "iterate",
    [
        lambda edges_df: label_components(edges_df.toDF("low", "high")),
        lambda edges_df: find_reachable_vertices(
            edges_df.selectExpr("src AS origin"), [lambda _: edges_df] * 2, max_hops=3
        ),
    ],
)
def test_iterative_operators_clean_up_intermediate_results(spark, iterate):
    entries_before = get_shared_folder(spark).names()
    result_df = iterate(spark.range(30).selectExpr("id AS src", "id + 1 AS dst"))
    assert (
        len(get_shared_folder(spark).names()) == len(entries_before) + 1
        and result_df.count() > 30
    )


def test_covering_spans_cover_all_ranges_within_limit(spark):
    ranges_df = spark.range(500).selectExpr(
        "id * id - 7 AS low", "id * id + id % 90 AS high"
    )
    spans = compute_covering_spans(ranges_df, "low", "high", limit=8)
    assert (
        len(spans) == 8
        and compute_covering_spans(ranges_df.filter("false"), "low", "high") == []
    )
    assert all(
        any(start <= low and high <= end for start, end in spans)
        for low, high in rows(ranges_df)
    )


def test_covering_spans_merge_contiguous_ranges_skip_inverted_ones_and_keep_widest_gaps(
    spark,
):
    ranges_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 2L), (3, 5), (4, 4), (9, 9), (50, 20), (90, NULL) AS ranges (low, high)"
    )
    assert compute_covering_spans(ranges_df, "low", "high") == [
        (LEAST, 5),
        (9, 9),
        (90, GREATEST),
    ]
    assert compute_covering_spans(ranges_df, "low", "high", limit=2) == [
        (LEAST, 9),
        (90, GREATEST),
    ]


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 200)
    bloom_filter = joins.BloomKeyFilter(spark.range(0, 20_000, 20), "id")
    ids_df = spark.range(20_000)
    candidate_ids = column(bloom_filter.passing(ids_df), "id")
    rejected_ids = column(bloom_filter.failing(ids_df), "id")
    assert set(range(0, 20_000, 20)) < set(candidate_ids) and len(candidate_ids) < 1400
    assert sorted(candidate_ids + rejected_ids) == list(range(20_000))
