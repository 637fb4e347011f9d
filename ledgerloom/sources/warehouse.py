"""Read and write a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom.functions.ranges import MonthRange
from ledgerloom.operators.frames import empty_frame, collect_scalar, union_all
from ledgerloom.operators.joins import is_broadcastable, lookup_join, lookup_anti_join
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import SORTABLE_BYTES, run_concurrently, sortable_splits
from ledgerloom.sources.commits import Commit, committing, recover_pending_commits
from ledgerloom.sources.folders import Location, published, publishing
from ledgerloom.sources.scratch import (
    PARQUET_OPTIONS,
    ScratchScope,
    create_scratch_folder,
)
from ledgerloom.sources.stored import VersionedRows, write_compaction_marker
from ledgerloom.sources.tables import (
    BOOLEAN,
    PRECEDENCE_SCHEMA,
    TOMBSTONE_TABLES,
    Table,
)
from ledgerloom.sources.upserts import UpsertLog, compact_ranked_rows

FILES_PER_BATCH = 1000

# Each task writes one file per month it reads. Above this many months per task, the files would be too small.
MONTHS_PER_TASK = 16

# Hashes and scripts are hex strings, which only compress with an entropy-coding codec. Scans split by row group.
_PARQUET_WRITE_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "zstd",
    "parquet.block.size": str(SORTABLE_BYTES),
}


class FileSummary(NamedTuple):
    """Total size of a set of files, and a fingerprint that changes whenever any of them changes."""

    bytes: int
    fingerprint: int


class Warehouse:
    """Tables under one root, each stored at ``<name>.parquet`` as a single file or a month-partitioned directory.

    Upserts are merge-on-read: they accumulate in ``<name>.upserts``, an ``UpsertLog``, and readers take the
    latest row per key until ``compact`` merges them into the base table. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, str(root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, kept for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark).path)

    def is_same(self, other: Warehouse) -> bool:
        """Return whether both warehouses have the same root directory."""
        return self.root.uri == other.root.uri

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return self._base(table).exists() or self.log(table).last_number() > 0

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist, so that a stream can start before any rows arrive."""
        if not self.has(table):
            self._base(table).make_folder()

    def adopt(self, source: Warehouse, tables: Sequence[Table]) -> None:
        """Prepare tables for writing: copy missing ones from ``source``, or create them empty if it lacks them too."""

        def copy_table(table: Table) -> None:
            rows = source.read(table, missing_ok=True)
            layout_fn = (
                _arrange
                if table.month and _would_write_small_files(table, rows)
                else _sort_within_partitions
            )
            with self._replacing(table) as staging_dir:
                _create_writer(table, layout_fn(table, rows)).parquet(staging_dir.path)

        self.recover(*tables)
        with sortable_splits(self.spark):
            run_concurrently(
                self.spark,
                copy_table,
                [table for table in tables if not self.has(table)],
            )

    def recover(self, *tables: Table) -> None:
        """Complete any interrupted commit on these tables. Only a writer may call this."""
        recover_pending_commits(self.root, [table.name for table in tables])

    def log(self, table: Table) -> UpsertLog:
        """Return the log of upserts since the table was last fully rewritten."""
        return UpsertLog(self.root, _with_precedence(table))

    def file_summary(
        self, tables: Sequence[Table], with_upserts: bool = True
    ) -> FileSummary:
        """Summarize the tables' files from listing metadata, without opening them."""
        log_dirs = (
            [self.root / self.log(table).folder for table in tables]
            if with_upserts
            else []
        )
        paths = [
            location.path
            for location in (*map(self._base, tables), *log_dirs)
            if location.exists()
        ]
        if not paths:
            return FileSummary(0, 0)
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        hash_expr = "xxhash64(_metadata.file_name, length, modificationTime)"
        return FileSummary(
            *files.selectExpr(
                "coalesce(sum(length), 0)", f"coalesce(bit_xor({hash_expr}), 0)"
            ).first()
        )

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read all stored rows. For a versioned table, this includes duplicate and superseded rows."""
        base, log = self._base(table), self.log(table)
        if not log.last_number():
            is_missing = missing_ok and not base.exists()
            return (
                empty_frame(self.spark, table.schema)
                if is_missing
                else self._scan(table, base)
            )
        upserts = log.rows()
        candidates = self._strongest(log, upserts) if table.ranked else upserts
        rows = (
            first_per_key(candidates, table.key, ["upsert DESC"])
            .filter("removed IS NOT TRUE")
            .select(*table.columns)
        )
        if not base.exists():
            return rows
        # While the upsert log is small, the planner broadcasts its keys, which avoids shuffling the base table.
        return union_all(
            rows, self._scan(table, base).join(upserts, list(table.key), "left_anti")
        )

    def settled(self, table: Table) -> DataFrame:
        """Read a ranked table with ``compact_ranked_rows`` applied, as a snapshot that later upserts can update."""
        base, log = self._base(table), self.log(table)
        rows = (
            self._scan(log.table, base)
            if base.exists()
            else empty_frame(self.spark, log.table.schema)
        )
        rows = rows.selectExpr("*", "boolean(NULL) AS removed")
        if not log.last_number():
            return rows
        upserts, key = log.rows(), list(table.key)
        merged = compact_ranked_rows(
            union_all(rows.join(upserts, key, "left_semi"), upserts), key
        )
        retained = merged.filter("removed IS NOT TRUE OR precedence IS NOT NULL")
        return union_all(rows.join(upserts, key, "left_anti"), retained)

    def stored(self, table: Table) -> VersionedRows:
        """Return all rows of a versioned table, along with the metadata from its last compaction."""
        return VersionedRows.in_folder(table, self._base(table), self.read(table))

    def current(self, table: Table, where: str | None = None) -> DataFrame:
        """Return the latest row per key, deduplicating over the whole table before applying ``where``."""
        return self.stored(table).current(where)

    def current_in(self, table: Table, months: MonthRange | None) -> DataFrame:
        """Return the current rows in a month range, or in all months if ``months`` is None."""
        return self.current(table, months.covers(table.month) if months else None)

    def stream(
        self, table: Table, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream an append-only table, regardless of file age. A ``files_per_batch`` of None reads all new files."""
        base = self._base(table)
        # The file source needs an existing directory or a glob, so use a glob for anything else.
        use_glob = base.is_file() or table in TOMBSTONE_TABLES.values()
        path = (
            (self.root / f"{{{_get_base_path(table)}}}").path if use_glob else base.path
        )
        # Spark reads the partition column last, even if the partition directories only appear later.
        schema = StructType(
            sorted(table.schema, key=lambda field: field.name == table.month)
        )
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path).selectExpr(*table.columns)

    def stream_with_removals(
        self, table: Table, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Like ``stream``, but emit a row again after ``WriteTransaction.remove`` deletes it."""
        return self.stream(table, files_per_batch).union(
            self.stream(TOMBSTONE_TABLES[table], files_per_batch)
        )

    @contextmanager
    def changing(self, *tables: Table) -> Iterator[WriteTransaction]:
        """Open a transaction that writes each table at most once. It commits only if the block exits without error."""
        with committing(self.root, [table.name for table in tables]) as commit:
            transaction = WriteTransaction(self, commit)
            yield transaction
        for log in transaction.logs:
            log.merge_if_due()

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows atomically. In a versioned table, appending duplicates leaves the current rows unchanged."""
        with self.changing(table) as transaction:
            transaction.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Atomically upsert rows by key and return them as written.

        ``rows`` must have one row per key. If the optional ``removed`` column is true, the key is deleted.
        In a ranked table, a row with a ``precedence`` is ignored if its key has already had a higher one,
        so such rows may arrive out of order.
        """
        self.recover(table)
        log = _get_upsert_log(self.root, table)
        destination = self.root / log.next_name()
        table = _with_upsert_columns(table, rows)
        with publishing(self.root) as publication:
            staging_dir = publication.staging / "rows"
            _create_writer(table, _arrange(table, rows)).parquet(staging_dir.path)
            staging_dir.move_to(destination)
        log.merge_if_due()
        return self._scan(table, destination)

    def upsert_all(self, updates: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Upsert into several tables concurrently."""
        written = run_concurrently(
            self.spark, lambda table: self.upsert(table, updates[table]), updates
        )
        return dict(zip(updates, written))

    def replace(self, table: Table, rows: DataFrame, compacted: bool = False) -> None:
        """Overwrite the table with the given rows.

        Set ``compacted`` for store rows that are already deduplicated by key. They are range-partitioned by the
        table's sort order and written with a compaction marker, so readers can skip deduplicating them.
        """
        with self._replacing(table) as staging_dir:
            if compacted:
                order = (table.month, *table.sorted_by)
                _create_writer(
                    table, rows.repartitionByRange(*order).sortWithinPartitions(*order)
                ).parquet(staging_dir.path)
                write_compaction_marker(table, staging_dir)
            else:
                _create_writer(table, _arrange(table, rows)).parquet(staging_dir.path)

    def compact(self, table: Table) -> None:
        """Rewrite a table, dropping superseded rows and merging in its upserts."""
        self.recover(table)
        if table.versioned:
            self.replace(table, self.current(table), compacted=table.month is not None)
        else:
            self.replace(_with_precedence(table), self.read(_with_precedence(table)))

    @contextmanager
    def _replacing(self, table: Table) -> Iterator[Location]:
        """Yield a staging location whose files replace the table and its upsert log when the block exits."""
        self.recover(table)
        with publishing(self.root) as publication:
            yield publication.staging / _get_base_path(table)
            publication.publish(_get_base_path(table))
            publication.withdraw(self.log(table).folder)

    def _strongest(self, log: UpsertLog, upserts: DataFrame) -> DataFrame:
        """Return each upserted key's highest-precedence row, even if compacted, and its latest null-precedence row."""
        table = log.table
        if (base := self._base(table)).exists():
            compacted = self._scan(table, base).filter("precedence IS NOT NULL")
            upserts = union_all(
                upserts, compacted.join(upserts, list(table.key), "left_semi")
            )
        # A key has at most two rows per directory, so there is no skew. The later deduplication reuses this shuffle.
        return log.contenders(upserts.repartition(*table.key))

    def _base(self, table: Table) -> Location:
        return published(self.root, _get_base_path(table))

    def _scan(self, table: Table, location: Location) -> DataFrame:
        rows = self.spark.read.schema(table.schema).parquet(location.path)
        return (
            rows if rows.columns == table.columns else rows.selectExpr(*table.columns)
        )


class WriteTransaction:
    """The writes in a single warehouse ``commit``. Writes to different tables may run concurrently."""

    def __init__(self, warehouse: Warehouse, commit: Commit) -> None:
        self.warehouse, self.commit = warehouse, commit
        self.logs: list[UpsertLog] = []

    def append(self, table: Table, rows: DataFrame) -> None:
        """Stage an append in this transaction. See ``Warehouse.append``."""
        self._require_folders(table)
        _create_writer(table, _arrange(table, rows)).parquet(
            self.commit.adding(_get_base_path(table)).path
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Stage an upsert in this transaction. See ``Warehouse.upsert``."""
        log = _get_upsert_log(self.warehouse.root, table)
        table = _with_upsert_columns(table, rows)
        _create_writer(table, _arrange(table, rows)).parquet(
            self.commit.replacing(log.next_name()).path
        )
        self.logs.append(log)

    def remove(
        self,
        table: Table,
        delete_keys: DataFrame,
        replacements: DataFrame | None = None,
    ) -> None:
        """Delete the rows of a month-partitioned table that match a row of ``delete_keys`` on all of its columns.

        Those columns are scanned across the whole table, but only partitions with deletes or ``replacements`` are
        rewritten. If the table has an entry in ``TOMBSTONE_TABLES``, deleted rows are appended to that table.
        Retained rows are already partitioned by month, so they are written without repartitioning.
        """
        self._require_folders(table)
        existing = self.warehouse.read(table)
        replacements = (
            existing.limit(0)
            if replacements is None
            else replacements.select(*table.columns)
        )
        with ScratchScope() as scope, scope.adopting():
            delete_keys = scope.write(delete_keys.distinct())
            affected = union_all(
                lookup_join(existing, delete_keys, delete_keys.columns), replacements
            )
            months = [
                month for (month,) in affected.select(table.month).distinct().collect()
            ]
            partition_rows = existing.filter(col(table.month).isin(months))
            retained = lookup_anti_join(
                partition_rows, delete_keys, delete_keys.columns
            )
            staging_dir = self.commit.folder / _get_base_path(table)
            rows = union_all(retained, replacements.hint("rebalance", table.month))
            _create_writer(table, _sort_within_partitions(table, rows)).parquet(
                staging_dir.path
            )
            if months and (tombstone_table := TOMBSTONE_TABLES.get(table)):
                deleted = _arrange(
                    tombstone_table,
                    lookup_join(partition_rows, delete_keys, delete_keys.columns).hint(
                        "rebalance"
                    ),
                )
                _create_writer(tombstone_table, deleted).parquet(
                    self.commit.announcing(_get_base_path(tombstone_table)).path
                )
        for month in months:
            self.commit.replacing(f"{_get_base_path(table)}/{table.month}={month}")

    def _require_folders(self, table: Table) -> None:
        root = self.warehouse.root
        name = _get_base_path(table)
        base = published(root, name)
        if (
            base.is_file()
            or table.month
            and any(entry.endswith(".parquet") for entry in base.names())
        ):
            raise ValueError(
                f"{base.path} is a single file or not split by month: compact it before changing it"
            )
        if base != root / name:
            # An overwrite was interrupted. Adding files at the table's vacant path would hide all existing rows.
            base.move_to(root / name)


def bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet writer options for adaptively sized, per-row-group Bloom filters on the given columns."""
    settings = {"enabled": "true", "fpp": "0.0001", "candidates.number": "8"}
    column_options = {
        f"parquet.bloom.filter.{name}#{column}": value
        for column in columns
        for name, value in settings.items()
    }
    return {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
        **column_options,
    }


def _get_upsert_log(root: Location, table: Table) -> UpsertLog:
    if table.versioned:
        raise ValueError(f"{table.name} is versioned: append to it")
    return UpsertLog(root, _with_precedence(table))


def _with_upsert_columns(table: Table, rows: DataFrame) -> Table:
    """Extend the table schema with the optional upsert columns present in ``rows``."""
    if "removed" in rows.columns:
        table = table.with_columns(removed=BOOLEAN)
    return _with_precedence(table) if "precedence" in rows.columns else table


def _get_base_path(table: Table) -> str:
    return f"{table.name}.parquet"


def _with_precedence(table: Table) -> Table:
    return table.with_columns(precedence=PRECEDENCE_SCHEMA) if table.ranked else table


def _arrange(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by month for evenly sized files, splitting large months, and sort for data skipping."""
    return _sort_within_partitions(
        table, rows.hint("rebalance", table.month) if table.month else rows
    )


def _sort_within_partitions(table: Table, rows: DataFrame) -> DataFrame:
    order = (table.month, *table.sorted_by) if table.month else table.sorted_by
    return rows.sortWithinPartitions(*order) if order else rows


def _would_write_small_files(table: Table, df: DataFrame) -> bool:
    """Return whether the input is too small, or has too many months per task, to write without a rebalance."""
    if is_broadcastable(df):
        return True
    task_months = df.selectExpr("spark_partition_id() AS task", table.month).distinct()
    return collect_scalar(
        task_months, f"count(*) > {MONTHS_PER_TASK} * count(DISTINCT task)"
    )


def _create_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    writer = rows.selectExpr(*table.columns).write.options(
        **_PARQUET_WRITE_OPTIONS, **bloom_filter_options(table.found_by)
    )
    return writer.partitionBy(table.month) if table.month else writer
