"""Merging upserts must limit the number of directories without changing read results."""

from __future__ import annotations

import random

import pytest

from ledgerloom.sources import upserts
from ledgerloom.sources.folders import StagedOutput
from ledgerloom.sources.tables import LONG, PRECEDENCE_SCHEMA, Table, struct
from ledgerloom.sources.warehouse import Warehouse
from tests.comparing import rows

COUNTERS = Table("counters", struct(name=LONG, value=LONG), ("name",))
RANKED_COUNTERS = Table("ranked", COUNTERS.schema, COUNTERS.key, ranked=True)


@pytest.fixture(autouse=True)
def merge_in_pairs(monkeypatch):
    monkeypatch.setattr(upserts, "UPSERTS_PER_MERGE", 2)


def values(spark, columns: str, *records: tuple):
    values_sql = ", ".join(f"({', '.join(map(str, record))})" for record in records)
    df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows ({columns})").coalesce(1)
    return df.withColumns({name: df[name].cast("long") for name in COUNTERS.columns})


def get_input_folders(df) -> set[str]:
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_reads_reflect_all_upserts_and_deletes_and_scan_few_folders(spark, target):
    rng = random.Random(3)
    expected = dict.fromkeys(range(8), 0)
    target.replace(COUNTERS, values(spark, "name, value", *expected.items()))
    for upsert_number in range(1, 12):
        updated_key, deleted_key = rng.sample(range(8), 2)
        target.upsert(
            COUNTERS,
            values(
                spark,
                "name, value, removed",
                (updated_key, upsert_number, False),
                (deleted_key, 0, True),
            ),
        )
        expected[updated_key] = upsert_number
        expected.pop(deleted_key, None)
        assert rows(target.read(COUNTERS)) == sorted(expected.items())
    active_folders = {"merged-1-8", "merged-9-10", "upsert=11"}
    assert get_input_folders(target.read(COUNTERS)) == {
        "counters.parquet",
        *active_folders,
    }
    assert set((target.root / "counters.upserts").names()) == {
        "upsert=9",
        "upsert=10",
        *active_folders,
    }


def test_bookmark_resumes_only_its_own_upsert_log(spark, target, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    upsert_log = target.log(COUNTERS)
    target.upsert(COUNTERS, values(spark, "name, value", (1, 1)))
    bookmark = upsert_log.bookmark()
    assert not other_warehouse.log(COUNTERS).continues(bookmark)
    other_warehouse.upsert(COUNTERS, values(spark, "name, value", (1, 1)))
    assert not other_warehouse.log(COUNTERS).continues(bookmark)
    for key in (2, 3, 4):
        target.upsert(COUNTERS, values(spark, "name, value", (key, 0)))
        assert upsert_log.continues(bookmark)
    assert rows(upsert_log.rows(after=bookmark.number), "name", "upsert") == [
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_read_started_before_merge_still_succeeds(spark, target):
    target.upsert(COUNTERS, values(spark, "name, value", (1, 1)))
    pre_merge_df = target.read(COUNTERS)
    upserted_df = target.upsert(COUNTERS, values(spark, "name, value", (1, 2)))
    assert rows(pre_merge_df) == [(1, 1)] and rows(upserted_df) == [(1, 2)]


def test_merge_keeps_highest_precedence_and_latest_unranked_row(spark, target):
    def upsert_and_read(value: int, revision: int | None) -> list[tuple]:
        row_df = values(spark, "name, value", (1, value))
        precedence_expr = f"CAST(struct({revision}, 0, 0, 0, 0) AS {PRECEDENCE_SCHEMA.simpleString()}) AS precedence"
        target.upsert(
            RANKED_COUNTERS,
            row_df if revision is None else row_df.selectExpr("*", precedence_expr),
        )
        return rows(target.read(RANKED_COUNTERS), "value")

    steps = [(10, 5), (11, 1), (12, None), (13, 2), (14, 4), (15, 6)]
    assert [upsert_and_read(*step) for step in steps] == [
        [(value,)] for value in (10, 10, 12, 12, 12, 15)
    ]


def test_merge_preserves_columns_missing_from_empty_last_upsert(spark, target):
    wide_table = COUNTERS.with_columns(extra=LONG)
    target.upsert(wide_table, values(spark, "name, value, extra", (1, 1, "7L")))
    target.upsert(COUNTERS, values(spark, "name, value", (2, 2)).filter("false"))
    assert get_input_folders(target.read(wide_table)) == {"merged-1-2"} and rows(
        target.read(wide_table)
    ) == [(1, 1, 7)]


def test_interrupted_merge_loses_no_data(spark, target, monkeypatch):
    def raise_connection_error(*_args):
        raise ConnectionError

    for key in range(3):
        target.upsert(COUNTERS, values(spark, "name, value", (key, 0)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StagedOutput, "withdraw", raise_connection_error)
        target.upsert(COUNTERS, values(spark, "name, value", (0, 4)))
    target.upsert(COUNTERS, values(spark, "name, value", (0, 4)))
    assert rows(target.read(COUNTERS)) == [(0, 4), (1, 0), (2, 0)]
