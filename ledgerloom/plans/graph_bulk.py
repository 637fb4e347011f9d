"""Rebuild the graph as sorted bulk files, validating and publishing one month at a time.

The layout is ``block_month=YYYYMM/kind=K/bucket=B/*.parquet``. Records are bucketed by ``src``, which is a vertex id
or an edge's source id. A bucket's files are sorted by key when read in file name order, and the edges of a high-degree
vertex may span multiple files. The bucket count is persisted in the root, so an id always maps to the same bucket.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import total
from ledgerloom.functions.expressions import (
    aliased_columns,
    struct_expr,
    inline_structs,
)
from ledgerloom.functions.ids import vid_bucket
from ledgerloom.functions.ranges import MonthRange
from ledgerloom.graph.projection import build_expected_records
from ledgerloom.operators.frames import empty_frame
from ledgerloom.session import session_settings
from ledgerloom.sources.folders import Location, get_or_init_setting, publishing
from ledgerloom.sources.scratch import create_scratch_folder
from ledgerloom.sources.tables import INPUT_EDGES, INT, LEDGER, LONG, TEXT, TRANSACTIONS
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_BUCKETS = 256
BUCKETS_FILE = "_buckets.json"

BULK_RECORDS = INPUT_EDGES.with_columns(
    hash=TEXT,
    block_hash=TEXT,
    block_height=LONG,
    block_time=LONG,
    block_month=INT,
    kind=TEXT,
    bucket=INT,
)
_PARTITION_COLUMNS = ("block_month", "kind", "bucket")
_SORT_COLUMNS = (*_PARTITION_COLUMNS, *BULK_RECORDS.key)

# Sum as decimals so the total does not depend on how records are split across files.
_VALUE_SUM = total("CAST(value AS DECIMAL(28, 8))")

# On a mounted file system, Hadoop would write a checksum sidecar for every bucket file. Use Parquet page
# checksums instead, which are verified on every file system.
_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


class BucketCountMismatchError(ValueError):
    """Raised when the root was written with a different bucket count."""


@dataclass(frozen=True)
class _ValidationStats:
    """Statistics for one month and record kind. Validation compares only ``records`` and ``errors``."""

    records: int = 0
    errors: int = 0
    start_ids: int = field(default=0, compare=False)
    value_sum: float = field(default=0.0, compare=False)


@dataclass(frozen=True)
class BulkBuildResult:
    """The published months and the month that failed validation and stopped the build, if any.

    ``tallies`` holds the validation statistics of the published files, keyed by month and kind.
    """

    published: list[int]
    failed_month: int | None = None
    failure: str | None = None
    tallies: Mapping[int, Mapping[str, _ValidationStats]] = field(
        default_factory=dict, compare=False, repr=False
    )


class BulkGraphStore:
    """A root directory with one partition of bulk files per published month."""

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        if buckets < 1:
            raise ValueError("there must be at least one bucket")
        self.spark = spark
        self.root = Location(spark, str(root))
        self.buckets = buckets

    def records(self, except_months: Collection[int] = ()) -> DataFrame:
        """Read all published records, excluding those in ``except_months``."""
        return self._read(self.root, except_months)

    def monthly_totals(self, latest_build: BulkBuildResult | None = None) -> DataFrame:
        """Return the record count, distinct ``src`` count and total value per published month and kind.

        If the root's ``latest_build`` is given, its validation statistics are reused instead of rescanning its months.
        """
        cached_stats = latest_build.tallies if latest_build else {}
        aggs = aliased_columns(
            record_count="count(*)",
            start_ids="count(DISTINCT src)",
            value_sum=f"double({_VALUE_SUM})",
        )
        totals = (
            self.records(except_months=cached_stats)
            .groupBy("block_month", "kind")
            .agg(*aggs)
        )
        cached_rows = [
            struct_expr(
                block_month=f"{month:d}",
                kind=f"'{kind}'",
                record_count=f"{stats.records:d}L",
                start_ids=f"{stats.start_ids:d}L",
                value_sum=f"{stats.value_sum!r}D",
            )
            for month, stats_by_kind in cached_stats.items()
            for kind, stats in stats_by_kind.items()
        ]
        return (
            totals.unionByName(self.spark.sql(f"SELECT {inline_structs(cached_rows)}"))
            if cached_rows
            else totals
        )

    def totals(self) -> DataFrame:
        """Count published records by kind."""
        return (
            self.records()
            .groupBy("kind")
            .agg(*aliased_columns(record_count="count(*)"))
        )

    def rebuild(
        self,
        store: Warehouse,
        months: MonthRange | None = None,
        start_empty: bool = False,
        max_id_bytes: int | None = None,
    ) -> BulkBuildResult:
        """Write, validate and publish the given months (default: all) sequentially.

        If a month's files contain an invalid record or their record counts do not match the store, neither that month
        nor any later one is published. A record is invalid if it has a null key column, is in the wrong bucket, is out
        of order, or has an id longer than ``max_id_bytes``. Changing the bucket count requires ``start_empty``.
        """
        if not start_empty:
            self._pin_buckets()
        records = build_expected_records(
            store.current_in(TRANSACTIONS, months), store.current_in(LEDGER, months)
        )
        records = records.selectExpr(
            "* EXCEPT (address, source_index, value)", "CAST(value AS DOUBLE) AS value"
        )
        published: dict[int, dict[str, _ValidationStats]] = {}
        with create_scratch_folder(self.spark) as scratch:
            # Materialize the current rows once, so each month only reads its own partition.
            records_dir = scratch / "records"
            records.hint("rebalance", "block_month").write.partitionBy(
                "block_month"
            ).parquet(records_dir.path)
            source = self.spark.read.schema(records.schema).parquet(records_dir.path)
            expected: dict[int, dict[str, _ValidationStats]] = defaultdict(dict)
            for month, kind, count in (
                source.groupBy("block_month", "kind").count().collect()
            ):
                expected[month][kind] = _ValidationStats(count)
            if start_empty:
                self._withdraw_all()
                self._pin_buckets()
            for month in months or sorted(
                {*self.root.partitions("block_month"), *expected}
            ):
                records = source.filter(f"block_month = {month:d}")
                actual, failure = self._build_month(
                    month, records, expected[month], max_id_bytes
                )
                if failure:
                    logger.error("month %d is not published: %s", month, failure)
                    return BulkBuildResult(
                        list(published), month, failure, tallies=published
                    )
                published[month] = actual
        return BulkBuildResult(list(published), tallies=published)

    def _pin_buckets(self) -> None:
        stored_buckets = get_or_init_setting(
            self.root, BUCKETS_FILE, lambda: self.buckets
        )
        if stored_buckets != self.buckets:
            raise BucketCountMismatchError(
                f"{self.root.path} has {stored_buckets} buckets, not {self.buckets}"
            )

    def _withdraw_all(self) -> None:
        with publishing(self.root) as publication:
            for month in self.root.partitions("block_month"):
                publication.withdraw(f"block_month={month}")
            publication.withdraw(BUCKETS_FILE)

    def _build_month(
        self,
        month: int,
        records: DataFrame,
        expected: dict[str, _ValidationStats],
        max_id_bytes: int | None,
    ) -> tuple[dict[str, _ValidationStats], str | None]:
        """Stage a month and publish it if valid. Return its statistics by kind and the failure reason, if any."""
        with publishing(self.root) as publication:
            staging_dir = publication.staging / "months"
            if expected:
                self._arrange(records).write.options(**_FILE_OPTIONS).partitionBy(
                    *_PARTITION_COLUMNS
                ).parquet(staging_dir.path)
            actual = self._inspect(staging_dir, max_id_bytes)
            for kind in sorted({*expected, *actual}):
                expected_stats, actual_stats = expected.get(
                    kind, _ValidationStats()
                ), actual.get(kind, _ValidationStats())
                if actual_stats != expected_stats:
                    return (
                        actual,
                        f"{kind} has {actual_stats.records} of {expected_stats.records} records, {actual_stats.errors} in error",
                    )
            publication.publish(
                f"block_month={month}", staging_dir / f"block_month={month}"
            )
        return actual, None

    def _arrange(self, records: DataFrame) -> DataFrame:
        """Bucket, range-partition and sort the records, spreading high-degree vertices and file creation across tasks."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed = records.selectExpr(
            "*", f"{vid_bucket('src', self.buckets)} AS bucket"
        ).select(*BULK_RECORDS.columns)
        return bucketed.repartitionByRange(
            num_partitions, *_SORT_COLUMNS
        ).sortWithinPartitions(*_SORT_COLUMNS)

    def _inspect(
        self, folder: Location, max_id_bytes: int | None
    ) -> dict[str, _ValidationStats]:
        """Compute validation statistics by kind, checking each record's physical position in the written files.

        In valid files, records with the same id are contiguous, so distinct ids are counted as changes in ``src``.
        """
        if not folder.partitions("block_month"):
            return {}
        conditions = [
            *(f"{column} IS NOT NULL" for column in BULK_RECORDS.key),
            f"bucket = {vid_bucket('src', self.buckets)}",
        ]
        if max_id_bytes is not None:
            conditions.append(
                f"greatest(octet_length(src), octet_length(dst)) <= {max_id_bytes:d}"
            )
        validation_columns = aliased_columns(
            key=f"struct({', '.join(BULK_RECORDS.key)})",
            is_faulty=f"({' AND '.join(conditions)}) IS NOT TRUE",
            file="_metadata.file_name",
            place="_metadata.row_index",
        )
        file_aggs = aliased_columns(
            records="count(*)",
            errors="count_if(is_faulty OR key < previous)",
            start_ids="count_if(key.src IS DISTINCT FROM previous.src)",
            value_sum=_VALUE_SUM,
            lowest="min(key)",
            highest="max(key)",
        )
        kind_aggs = aliased_columns(
            records="sum(records)",
            errors="sum(errors) + count_if(lowest < previous)",
            start_ids="sum(start_ids) - count_if(lowest.src = previous.src)",
            value_sum=f"double({total('value_sum')})",
        )
        stats = (
            self._read(folder)
            .select("kind", "bucket", "value", *validation_columns)
            .selectExpr(
                "*",
                "lag(key) OVER (PARTITION BY kind, bucket, file ORDER BY place) AS previous",
            )
            .groupBy("kind", "bucket", "file")
            .agg(*file_aggs)
            # Only one row per file remains, and this single shuffle serves both the window and the aggregation.
            .repartition("kind")
            .selectExpr(
                "*",
                "lag(highest) OVER (PARTITION BY kind, bucket ORDER BY file) AS previous",
            )
            .groupBy("kind")
            .agg(*kind_aggs)
        )
        return {kind: _ValidationStats(*metrics) for kind, *metrics in stats.collect()}

    def _read(self, folder: Location, except_months: Collection[int] = ()) -> DataFrame:
        months = (
            month
            for month in folder.partitions("block_month")
            if month not in except_months
        )
        paths = [(folder / f"block_month={month}").path for month in months]
        if not paths:
            return empty_frame(self.spark, BULK_RECORDS.schema)
        # Cap partition discovery parallelism; by default, Spark starts one listing task per bucket directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            reader = self.spark.read.schema(BULK_RECORDS.schema).options(
                basePath=folder.path, **_FILE_OPTIONS
            )
            return reader.parquet(*paths)
