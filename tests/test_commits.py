"""Tests for multi-table commits, month-scoped deletes and reads of compacted tables."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest

from ledgerloom.sources.commits import committing, recover_pending_commits
from ledgerloom.sources.folders import Location
from ledgerloom.sources.tables import HEADERS, LEDGER
from ledgerloom.sources.warehouse import Warehouse
from tests.chain import SECONDS_PER_DAY, START_OF_FEBRUARY, make_ledger_row
from tests.comparing import column, get_executed_plan, rows, collect_execution_metrics
from tests.stopping import stopped_at_rename

FILES_BEFORE_COMMIT = {"a/month=1/old": "1", "b/month=1/old": "1", "b/month=2/old": "1"}
FILES_AFTER_COMMIT = {
    "a/month=1/old": "1",
    "a/month=1/new": "2",
    "a/month=2/new": "2",
    "b/month=1/new": "2",
}


def read_visible_files(root: Location) -> dict[str, str]:
    files = (
        file
        for table in "ab"
        for file in Path(root.path, table).rglob("[!._]*")
        if file.is_file()
    )
    return {str(file.relative_to(root.path)): file.read_text() for file in files}


def commit_sample_changes(root: Location) -> None:
    with committing(root, ["a", "b"]) as commit:
        append_dir = commit.adding("a")
        for partition_dir in (
            append_dir / "month=1",
            append_dir / "month=2",
            commit.replacing("b/month=1"),
        ):
            (partition_dir / "new").write_text("2")
        commit.replacing("b/month=2")


@pytest.mark.parametrize("renames_before_stop", range(9))
def test_commit_interrupted_at_any_rename_is_atomic_after_recovery(
    target, renames_before_stop
):
    for name, text in FILES_BEFORE_COMMIT.items():
        (target.root / name).write_text(text)
    rename_counter = count()
    with stopped_at_rename(lambda _: next(rename_counter) == renames_before_stop):
        commit_sample_changes(target.root)
    recover_pending_commits(target.root, ["b"])
    assert read_visible_files(target.root) == (
        FILES_AFTER_COMMIT if renames_before_stop else FILES_BEFORE_COMMIT
    )
    assert (target.root / "_commits").names() == []


def test_recovery_ignores_pending_commits_of_other_tables(target):
    with stopped_at_rename(lambda path: path.endswith("/a/month=1")):
        commit_sample_changes(target.root)
    recover_pending_commits(target.root, ["c"])
    assert (target.root / "_commits").names() == ["a+b"]


@pytest.fixture
def ledger_of(warehouse):
    return lambda *ledger_rows: warehouse(address_ledger=list(ledger_rows)).read(LEDGER)


def make_credit_row(txid: str, value: int = 1, **columns) -> dict:
    return make_ledger_row("ann", "output", txid, 0, value, **columns)


def test_staging_error_leaves_tables_unchanged(target, ledger_of):
    with pytest.raises(RuntimeError), target.changing(HEADERS, LEDGER) as changes:
        changes.append(LEDGER, ledger_of(make_credit_row("t1")))
        raise RuntimeError("made to fail")
    assert not target.has(LEDGER) and (target.root / "_staging").names() == []


def test_remove_deletes_all_key_versions_and_rewrites_only_affected_partitions(
    target, ledger_of
):
    march_time = START_OF_FEBRUARY + 30 * SECONDS_PER_DAY
    initial_rows = [
        make_credit_row("goes"),
        make_credit_row("stays"),
        make_credit_row("goes", block_time=START_OF_FEBRUARY),
        make_credit_row("later", block_time=march_time),
    ]
    target.append(LEDGER, ledger_of(*initial_rows))
    files_before = set(target.read(LEDGER).inputFiles())
    with target.changing(LEDGER) as changes:
        changes.remove(
            LEDGER,
            ledger_of(make_credit_row("goes"), make_credit_row("unknown")).select(
                *LEDGER.key
            ),
        )
    assert column(target.read(LEDGER), "txid") == ["later", "stays"]
    assert (target.root / "address_ledger.parquet").partitions(LEDGER.month) == [
        202301,
        202303,
    ]
    (unchanged_file,) = files_before & set(target.read(LEDGER).inputFiles())
    assert "=202303/" in unchanged_file


def test_compacted_table_shuffles_only_rows_with_newly_appended_keys(
    spark, sample_root, target, ledger_of
):
    store = Warehouse(spark, sample_root)
    target.adopt(store, [LEDGER])
    target.append(
        LEDGER,
        ledger_of(make_credit_row("corrected"), make_credit_row("fresh", revision=2)),
    )
    target.compact(LEDGER)
    assert "Exchange" not in get_executed_plan(target.current(LEDGER))

    appended_rows = [
        make_credit_row("corrected", 5, revision=1, block_time=START_OF_FEBRUARY),
        make_credit_row("fresh", 5, ingest_seq=9),
        *[make_credit_row("new")] * 2,
    ]
    target.append(LEDGER, ledger_of(*appended_rows))
    current_df = target.current(LEDGER)
    assert collect_execution_metrics(current_df).shuffled_rows <= 6 < current_df.count()
    assert rows(current_df.filter("address = 'ann'"), "txid", "value") == [
        ("corrected", 5),
        ("fresh", 1),
        ("new", 1),
    ]
    assert rows(current_df.filter("address <> 'ann'")) == rows(store.current(LEDGER))
    assert column(
        target.current(LEDGER, "address = 'ann' AND address_month = 202301"), "txid"
    ) == ["fresh", "new"]


def test_current_rows_are_correct_after_large_post_compaction_append(
    spark, rough_root, target, without_broadcasts
):
    store = Warehouse(spark, rough_root)
    target.append(LEDGER, store.read(LEDGER).filter("ingest_seq % 3 > 0"))
    target.compact(LEDGER)
    target.append(LEDGER, store.read(LEDGER).filter("ingest_seq % 3 = 0"))
    for condition in (None, "block_height BETWEEN 10 AND 30"):
        assert rows(target.current(LEDGER, condition)) == rows(
            store.current(LEDGER, condition)
        )
