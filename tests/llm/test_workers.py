"""Tests for the size of the Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa

from ledgerloom.llm import workers
from tests.comparing import column


def test_batch_exceeds_block_bytes_by_at_most_one_row(spark, monkeypatch):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)]})

    monkeypatch.setattr(workers, "BLOCK_BYTES", 10_000)
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "lpad(string(id), 1000, 'x') AS text"
    )
    batch_sizes = column(
        workers.materialize_by_blocks(
            texts_df.mapInArrow(count_batch_rows, "texts long")
        ),
        "texts",
    )
    assert sum(batch_sizes) == 100 and max(batch_sizes) <= 11
