"""Deduplicate rows by key and upsert incoming rows into stored ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import case_when_label, aliased_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import BloomKeyFilter, is_broadcastable, bloom_prefilter

VERSION_COLUMNS = ("revision", "ingest_seq")
LATEST_FIRST_ORDER = tuple(f"{column} DESC" for column in VERSION_COLUMNS)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark also applies the window limit before the shuffle, so each task emits one row per key regardless of
    how many duplicates and versions it reads.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}) AS _place"
    return rows.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def sifted_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimized for data in which most keys are unique.

    Key hashes are shuffled to find possible duplicates, and only those candidates are shuffled as full rows. The rest
    stay in the task that read them. ``rows`` is scanned three times, so it should be backed by files.
    """
    if is_broadcastable(rows):
        return first_per_key(rows, key, order)
    key_hash = f"xxhash64({', '.join(key)})"
    duplicate_filter = BloomKeyFilter(
        rows.groupBy(*aliased_columns(_key_hash=key_hash)).count().filter("count > 1"),
        "_key_hash",
    )
    return union_all(
        duplicate_filter.failing(rows, key_hash),
        first_per_key(duplicate_filter.passing(rows, key_hash), key, order),
    )


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], mostly_unique: bool = False
) -> DataFrame:
    """Return the row with the highest revision for each key, breaking ties by the latest ``ingest_seq``."""
    return (sifted_first_per_key if mostly_unique else first_per_key)(
        rows, key, LATEST_FIRST_ORDER
    )


def get_latest_rows_where(
    rows: DataFrame, key: Sequence[str], condition: str, mostly_unique: bool = False
) -> DataFrame:
    """Return the latest row for each key, if that row satisfies ``condition``.

    Full rows are read only where the condition holds, so it prunes that scan. A matching row may be superseded by a
    non-matching one, so non-matching rows are ranked too, using only their key and version columns.
    """
    matching = rows.filter(condition)
    non_matching = bloom_prefilter(
        rows.filter(f"({condition}) IS NOT TRUE").select(*key, *VERSION_COLUMNS),
        key[0],
        matching,
    )
    candidates = union_all(matching.selectExpr("*", "true AS _matches"), non_matching)
    return (
        get_latest_rows(candidates, key, mostly_unique)
        .filter("_matches")
        .drop("_matches")
    )


def upsert_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], replace_if: str = "true"
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. Both must have the same columns and one row per key.

    For matched keys, ``replace_if`` is a SQL predicate over the ``stored`` and ``incoming`` structs that decides
    whether to replace the row. Adds an ``outcome`` column: ``added``, ``replaced``, ``kept``, or ``untouched`` if the
    key has no incoming row.
    """
    value_struct = (
        f"struct({', '.join(name for name in stored.columns if name not in key)})"
    )
    outcome = case_when_label(
        "kept",
        untouched="incoming IS NULL",
        added="stored IS NULL",
        replaced=replace_if,
    )
    return (
        stored.selectExpr(*key, f"{value_struct} AS stored")
        .join(
            incoming.selectExpr(*key, f"{value_struct} AS incoming"), list(key), "full"
        )
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(
            *key,
            "IF(outcome IN ('added', 'replaced'), incoming, stored) AS winner",
            "outcome",
        )
        .selectExpr(
            *(name if name in key else f"winner.{name}" for name in stored.columns),
            "outcome",
        )
    )
