"""Read corpus tables, each stored as ``<name>.parquet`` under a common root.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id`` and ``quality``;
``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id``, ``url`` and ``html``;
``embeddings`` has ``vec_id`` and ``embedding``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import estimated_bytes
from ledgerloom.sources.folders import Location

# Spark's minimum split size for a scan task. A table with less than this per core would leave cores idle.
MIN_TASK_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, str(root)) / f"{name}.parquet").path)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use every core."""
    docs = read_table(spark, root, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores, "doc_id")
        if estimated_bytes(docs) < num_cores * MIN_TASK_BYTES
        else docs
    )
