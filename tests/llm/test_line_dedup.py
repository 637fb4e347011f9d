from __future__ import annotations

import pytest

from ledgerloom.llm.columns import select_exact_columns
from ledgerloom.llm.line_dedup import (
    LineCountStore,
    SortedRun,
    drop_common_lines,
    drop_common_lines_so_far,
    hash_lines,
)
from tests.comparing import get_executed_plan, rows
from tests.llm.corpus import EDGE_CASE_COLUMN_NAMES, frame, with_extra_columns


def test_drops_line_from_all_documents_at_min_documents_threshold(spark):
    docs_df = frame(
        spark,
        enumerate(
            ["Menu\nfirst\n\nÄ", " MENU\t\nsecond\n\nä", "own\nown\nown", "menu", None],
            1,
        ),
    )
    cleaned_df = drop_common_lines(
        with_extra_columns(docs_df, "key", "dropped", "TEXT", "N_LINES"),
        min_documents=2,
        batches=1,
    )
    assert cleaned_df.columns == [
        *docs_df.columns,
        "key",
        "dropped",
        "TEXT",
        *EDGE_CASE_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    assert rows(
        select_exact_columns(
            cleaned_df, "doc_id", "text", "n_lines", "n_dropped", "key"
        )
    ) == [
        (1, "first\n\nÄ", 4, 1, "key"),
        (2, "second\n\nä", 4, 1, "key"),
        (3, "own\nown\nown", 3, 0, "key"),
        (4, "", 1, 1, "key"),
        (5, "", 1, 0, "key"),
    ]


def test_store_persists_counts_across_batches_and_compacts_runs_by_level(
    spark, tmp_path
):
    def open_store() -> LineCountStore:
        return LineCountStore(
            spark, str(tmp_path / "the runs"), min_documents=2, runs_per_level=2
        )

    first_batch_df = frame(spark, [(1, "menu\nrare")])
    assert rows(drop_common_lines_so_far(first_batch_df, open_store(), 0), "text") == [
        ("menu\nrare",)
    ]
    open_store().add(hash_lines(first_batch_df), 0)
    assert (
        open_store().runs() == [SortedRun(0, 0, 0)] and open_store().common().isEmpty()
    )

    assert rows(
        drop_common_lines_so_far(frame(spark, [(2, "menu\nnew")]), open_store(), 1),
        "text",
    ) == [("new",)]
    open_store().add(hash_lines(frame(spark, [(3, "menu\nrare")])), 5)
    assert open_store().runs() == [SortedRun(0, 1, 1), SortedRun(5, 5, 0)]
    assert (
        spark.read.parquet(str(tmp_path / "the runs" / SortedRun(5, 5, 0).name)).count()
        == 1
    )

    common_lines_df = open_store().common()
    assert common_lines_df.count() == 2 and "Exchange" not in get_executed_plan(
        common_lines_df
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_store_rejects_mismatched_threshold(spark, tmp_path):
    assert LineCountStore(spark, str(tmp_path), min_documents=2).common().isEmpty()
    with pytest.raises(ValueError, match="up to 2 documents"):
        LineCountStore(spark, str(tmp_path), min_documents=3)
