from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.workers import ship_library
from ledgerloom.sources.scratch import materialize, get_shared_folder
from tests.comparing import column, rows
from tests.llm.corpus import FOOTER, frame, plain_ids, generate_text, with_extra_columns


@pytest.mark.usefixtures("without_broadcasts")
def test_each_stage_drops_only_expected_documents(spark, odd_root):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = read_table(spark, odd_root, "documents").withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df = with_extra_columns(
        docs_df, "kept", "key", "n_lines", "n_words", "contaminated", "length"
    )
    *cleaning_stages, (_, last_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = {}
    for name, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs_df, odd_root))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage[name] = list(
            (
                Counter(column(docs_df, "doc_id"))
                - Counter(column(result_df, "doc_id"))
            ).elements()
        )
        docs_df = result_df
    assert dropped_ids_by_stage == {
        "quality_rules": [-5, 10, 11, 12, 13, 14, 17],
        "line_dedup": [],
        "near_dedup": [20, 21, None],
        "decontamination": [16],
    }

    remaining_rows = rows(docs_df, "text", "n_chars")
    assert all(
        FOOTER.lower() not in text.lower() and len(text) == n_chars
        for text, n_chars in remaining_rows
    )
    pieces = column(last_stage(spark, docs_df, odd_root), "ids")
    encoded_docs = [plain_ids(text) for text, _ in remaining_rows]
    assert pieces == sorted(
        ids[start : start + 4 * 4096]
        for ids in encoded_docs
        for start in range(0, len(ids), 4 * 4096)
    )


def test_dedup_keeps_one_intact_copy_and_drops_boilerplate_only_documents(
    spark, empty_root
):
    duplicates = [(i, generate_text(77)) for i in range(12)]
    docs_with_footer = [(100 + i, f"{generate_text(i)}\n{FOOTER}") for i in range(9)]
    docs_df = corpus_pipeline.dedup_lines(
        spark,
        frame(spark, [*duplicates, *docs_with_footer, (200, f"{FOOTER}\n \n")]),
        empty_root,
    )
    docs_df = corpus_pipeline.dedup_documents(spark, materialize(docs_df), empty_root)
    assert rows(docs_df, "doc_id", "text") == [
        (0, generate_text(77)),
        *((100 + i, generate_text(i)) for i in range(9)),
    ]


def test_empty_input_produces_empty_output(spark, empty_root):
    pieces_df = corpus_pipeline.run(spark, empty_root)
    assert (
        pieces_df.columns
        == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
        and pieces_df.isEmpty()
    )


def test_run_leaves_only_final_output_in_shared_folder(spark, odd_root):
    ship_library(spark)
    entries_before = set(get_shared_folder(spark).names())
    pieces_df = corpus_pipeline.run(spark, odd_root)
    (new_entry,) = set(get_shared_folder(spark).names()) - entries_before
    assert not pieces_df.isEmpty() and all(
        new_entry in file for file in pieces_df.inputFiles()
    )
