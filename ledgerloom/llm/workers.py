"""Helpers for running NumPy and Arrow code over blocks of texts in the executors' Python workers."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.llm.columns import text_or_empty
from ledgerloom.session import session_settings
from ledgerloom.sources.folders import generate_unique_name
from ledgerloom.sources.scratch import materialize, create_scratch_folder

Item = TypeVar("Item")

# The arrays derived from a block use about 20x its size in memory.
BLOCK_BYTES = 4 << 20
ROWS_PER_CONVERSION = 128

_shipped_application_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the workers. Skipped if it was imported from an archive, which they already have."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = (
        create_scratch_folder(spark)
        / f"{package_dir.name}-{generate_unique_name()}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.uri)
    _shipped_application_ids.add(sc.applicationId)


def blocks(
    items: Iterable[Item], limit: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Yield consecutive blocks of items, ending each once its size reaches ``limit``. Items are never split."""
    block, block_size = [], 0
    for item in items:
        block.append(item)
        block_size += size(item) + 1
        if block_size >= limit:
            yield block
            block, block_size = [], 0
    if block:
        yield block


def single_block_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to one block within this context, since both the JVM and Python buffer whole batches."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
    )


def materialize_by_blocks(df: DataFrame) -> DataFrame:
    """Materialize under ``single_block_batches``, since a lazy DataFrame would use the config at execution time."""
    with single_block_batches(df.sparkSession):
        return materialize(df)


def release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def text_bytes() -> Column:
    """Return a document's full text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def map_text_batches(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    *more: Column,
) -> Column:
    """Apply ``function`` to one block of texts at a time, returning a column with one result per document.

    The function receives a list of UTF-8 texts, plus an Arrow array of the same rows for each column in ``more``.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        results, offset = [], 0
        for texts in blocks((text.as_py() for text in columns[0]), BLOCK_BYTES):
            results.append(
                function(
                    texts, *(column.slice(offset, len(texts)) for column in columns[1:])
                )
            )
            offset += len(texts)
            release_freed_memory()
        return pa.concat_arrays(results)

    ship_library(spark)
    return arrow_udf(process_batch, result_type)(text_bytes(), *more)


def map_rows(
    spark: SparkSession,
    function: Callable[..., Any],
    result_type: str,
    *columns: Column | str,
) -> Column:
    """Apply ``function`` to each row's values and return the result column. Rows are transferred in Arrow batches,
    and only ``ROWS_PER_CONVERSION`` of them are converted to Python objects at a time.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(arrays[0]), ROWS_PER_CONVERSION):
            values = (
                array.slice(start, ROWS_PER_CONVERSION).to_pylist() for array in arrays
            )
            results.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(results)

    ship_library(spark)
    return arrow_udf(process_batch, spark_type)(*columns)
