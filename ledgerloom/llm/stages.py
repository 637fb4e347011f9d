"""Run corpus pipeline stages with checkpoints so that a new application can resume a failed run.

Spark retries the tasks of a lost executor, but a failed application can lose days of work. Each stage's output
is therefore published to its own folder with an atomic rename, and a stage is skipped if its folder already exists.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.tables import read_documents
from ledgerloom.llm.workers import single_block_batches
from ledgerloom.sources.folders import Location, get_or_init_setting, publishing
from ledgerloom.sources.scratch import PARQUET_OPTIONS, ScratchScope

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

RUN_FILE = "_run.json"


class RunMismatchError(ValueError):
    """The output folder belongs to a run with different stages or input files."""


class StageResult(NamedTuple):
    """A stage's output folder, its row count, and whether the output was reused from an earlier run."""

    name: str
    folder: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_path: str, output_path: str
) -> list[StageResult]:
    """Apply the stages to a corpus's ``documents``, writing each result as Parquet to ``output_path/<number>-<name>``.

    Rerunning with the same ``output_path`` executes only unfinished stages. Raises ``RunMismatchError`` if the stage
    names or input file paths have changed; changes to file contents or stage functions are not detected.
    A stage that returns no rows passes an empty table to the next stage.
    """
    root = Location(spark, output_path)
    docs = read_documents(spark, corpus_path)
    input_fingerprint = xxhash.xxh3_128_hexdigest(
        "\n".join(sorted(docs.inputFiles())).encode()
    )
    run_metadata = {"stages": [name for name, _ in stages], "files": input_fingerprint}
    if get_or_init_setting(root, RUN_FILE, lambda: run_metadata) != run_metadata:
        raise RunMismatchError(
            f"{output_path} holds a run with other stages or documents: choose a new folder"
        )

    results = []
    for stage_number, (name, stage) in enumerate(stages, start=1):
        folder = f"{stage_number}-{name}"
        reused = (root / folder).exists()
        if not reused:
            with publishing(
                root
            ) as publication, ScratchScope() as scratch, scratch.adopting(), single_block_batches(
                spark
            ):
                stage(spark, docs, corpus_path).write.options(
                    **PARQUET_OPTIONS
                ).parquet((publication.staging / folder).path)
                publication.publish(folder)
        docs = spark.read.parquet((root / folder).path)
        results.append(StageResult(name, (root / folder).path, docs.count(), reused))
        logger.info("%s", results[-1])
    return results
