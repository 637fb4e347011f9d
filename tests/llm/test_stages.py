from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ledgerloom.llm.stages import RunMismatchError, run_stages
from ledgerloom.sources.scratch import materialize, get_shared_folder
from tests.comparing import column
from tests.llm.corpus import frame


@pytest.fixture
def corpus(spark, tmp_path):
    frame(spark, [(1, "one"), (2, "two"), (3, None), (None, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def make_filter_stage(condition: str):
    return lambda _spark, docs_df, _corpus: materialize(docs_df).filter(condition)


def test_failed_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "out")
    entries_before = get_shared_folder(spark).names()
    failing_stage = make_filter_stage(
        "IF(doc_id = 2, raise_error('made to fail'), true)"
    )
    with pytest.raises(PySparkException, match="made to fail"):
        run_stages(
            spark,
            [("worded", make_filter_stage("text <> ''")), ("even", failing_stage)],
            corpus,
            output_dir,
        )
    assert [folder.name for folder in tmp_path.glob("out/[0-9]*")] == ["1-worded"]

    results = run_stages(
        spark,
        [("worded", failing_stage), ("even", make_filter_stage("doc_id % 2 = 0"))],
        corpus,
        output_dir,
    )
    assert [(result.rows, result.reused) for result in results] == [
        (2, True),
        (1, False),
    ]
    assert column(spark.read.parquet(results[-1].folder), "doc_id") == [2]
    assert get_shared_folder(spark).names() == entries_before


def test_stage_output_can_be_empty(spark, corpus, tmp_path):
    results = run_stages(
        spark,
        [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))],
        corpus,
        str(tmp_path / "out"),
    )
    assert [result.rows for result in results] == [0, 0]


def test_rejects_output_dir_reuse_when_stages_or_input_change(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "out")
    stages = [("all", make_filter_stage("true"))]
    run_stages(spark, stages, corpus, output_dir)
    with pytest.raises(RunMismatchError):
        run_stages(spark, [("none", make_filter_stage("false"))], corpus, output_dir)
    frame(spark, [(5, "five")]).write.mode("append").parquet(
        f"{corpus}/documents.parquet"
    )
    with pytest.raises(RunMismatchError):
        run_stages(spark, stages, corpus, output_dir)
