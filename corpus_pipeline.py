"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve the input columns.

Edge cases are handled by the underlying operators. Null, empty and very short texts are dropped in the first
stage. Null and duplicate ids, languages and sources pass through, duplicate rows are removed in the third stage,
long texts are split only in the last, and empty input produces no chunks. Deduplication keeps the document with
the lowest id and breaks ties by text hash. Extra columns pass through unchanged regardless of their names, except
in the last stage, where a chunk column replaces an input column with the same name.

When run as a script, the pipeline checkpoints each stage to an output directory and resumes after an interruption.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ledgerloom.llm.columns import expand_struct, isolate_input_columns
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.line_dedup import drop_common_lines
from ledgerloom.llm.near_dedup import drop_near_duplicates
from ledgerloom.llm.packing import chunk_documents, pack
from ledgerloom.llm.quality_rules import WORD_PATTERN, drop_low_quality
from ledgerloom.llm.stages import RunMismatchError, run_stages
from ledgerloom.llm.tables import read_documents, read_table
from ledgerloom.llm.tokens import TokenizerConfig
from ledgerloom.llm.workers import single_block_batches
from ledgerloom.session import build_session
from ledgerloom.sources.scratch import ScratchScope, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more distinct texts and recompute ``n_chars``.

    Exact duplicates count once, so the next stage can keep one intact copy. Documents left with no words are dropped.
    """
    return _remove_common_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack(chunk_documents(docs, TokenizerConfig.default()))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet and read back by the next stage. The stage's input and intermediate
    results are then deleted, so the shared scratch directory holds only one stage's files at a time.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchScope() as scratch, single_block_batches(spark):
        with scratch.adopting():
            for _, stage in filter_stages:
                docs = scratch.write(stage(spark, docs, sf_dir))
                scratch.keep_only(docs)
            packed_df = last_stage(spark, docs, sf_dir)
        return materialize(packed_df)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out", help="the folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args(argv)
    try:
        results = run_stages(
            SparkSession.getActiveSession() or build_session(),
            STAGES,
            args.corpus,
            args.out,
        )
    except RunMismatchError as error:
        parser.error(str(error))
    for result in results:
        print(
            f"{result.name}: {result.rows} rows {'already in' if result.reused else 'written to'} {result.folder}"
        )


@isolate_input_columns("doc_id", "text", "n_chars")
def _remove_common_lines(docs: DataFrame) -> DataFrame:
    cleaned_df = drop_common_lines(docs, copies_count_once=True)
    cleaned_df = cleaned_df.select(
        *cleaned_df.drop("text").columns, expand_struct(struct("text"))
    )
    non_empty_df = cleaned_df.filter(col("text").rlike(WORD_PATTERN))
    return non_empty_df.withColumn("n_chars", length("text").cast("long")).select(
        *docs.columns
    )


if __name__ == "__main__":
    main()
