"""Merge-on-read for versioned tables, with rows split into compacted rows and rows appended since compaction.

Compaction leaves one row per key and records which files it wrote and the height range of each month. A compacted row
is current unless an appended row has the same key, so only the few overlapping keys need to be shuffled again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import BloomKeyFilter, LookupFilter
from ledgerloom.operators.spans import Span
from ledgerloom.operators.versions import (
    VERSION_COLUMNS,
    get_latest_rows,
    get_latest_rows_where,
)
from ledgerloom.sources.folders import Location
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Table

COMPACTION_FILE = "_compaction.json"

# Spark includes the same random UUID in the name of every file produced by a single write.
_WRITE_ID_EXPR = (
    "regexp_substr(_metadata.file_name, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')"
)


@dataclass(frozen=True)
class VersionedRows:
    """All versions of a table's rows. ``months`` lists each compacted month with its minimum and maximum height."""

    table: Table
    later: DataFrame
    compacted: DataFrame | None = None
    months: Sequence[Sequence[int]] = ()

    @classmethod
    def in_folder(
        cls, table: Table, table_dir: Location, df: DataFrame
    ) -> VersionedRows:
        """Split a raw scan into compacted and appended rows by file name, so each side reads only its own files."""
        if table_dir.is_file() or not (table_dir / COMPACTION_FILE).exists():
            return cls(table, df)
        metadata = json.loads((table_dir / COMPACTION_FILE).read_text())
        is_compacted = col("_metadata.file_name").contains(metadata["write_id"])
        return cls(
            table, df.filter(~is_compacted), df.filter(is_compacted), metadata["months"]
        )

    def all(self) -> DataFrame:
        return (
            self.later if self.compacted is None else self.compacted.union(self.later)
        )

    def narrowed(self, key_filter: Callable[[DataFrame], DataFrame]) -> VersionedRows:
        """Apply a filter to both compacted and appended rows. The filter must depend only on key columns."""
        compacted_df = None if self.compacted is None else key_filter(self.compacted)
        return replace(self, later=key_filter(self.later), compacted=compacted_df)

    def near_heights(self, height_ranges: Sequence[Span]) -> DataFrame:
        """Return all rows, pruning compacted month partitions that overlap none of the height ranges."""
        if self.compacted is None:
            return self.later
        months = [
            month
            for month, *bounds in self.months
            if any(Span(*bounds).meets(span) for span in height_ranges)
        ]
        return self.compacted.filter(col(self.table.month).isin(months)).union(
            self.later
        )

    def current(self, where: str | None = None, sifted: bool = False) -> DataFrame:
        """Return the latest row for each key, deduplicating across all rows before applying ``where``.

        If ``sifted`` is set and the table was never compacted, use extra scans to shuffle only the duplicate keys.
        """
        key, sifted = self.table.key, sifted and self.compacted is None

        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                get_latest_rows(df, key, sifted)
                if where is None
                else get_latest_rows_where(df, key, where, sifted)
            )

        if self.compacted is None:
            return deduplicate(self.later)
        filtered_df = self.compacted.filter(where or "true")
        if self.later.isEmpty():
            return filtered_df
        appended_key_filter = BloomKeyFilter(self.later, key[0])
        candidates_df = union_all(
            appended_key_filter.passing(self.compacted), self.later
        )
        return union_all(
            appended_key_filter.failing(filtered_df), deduplicate(candidates_df)
        )

    def current_among(self, candidates_df: DataFrame) -> DataFrame:
        """Filter stored rows, which must be backed by files, to those that are the latest version of their key.

        A newer version may be in any month partition, so the key and version columns are looked up across all
        appended rows. Compacted rows are searched only for keys that also have appended rows.
        """
        key = self.table.key
        join_columns = [*self.table.key, *VERSION_COLUMNS]
        versions_df = (
            LookupFilter(candidates_df, key[0])
            .passing(self.later)
            .select(*join_columns)
        )
        if self.compacted is not None:
            versions_df = materialize(versions_df)
            versions_df = union_all(
                candidates_df,
                versions_df,
                LookupFilter(versions_df, key[0]).passing(self.compacted),
            ).select(*join_columns)
        return candidates_df.join(
            get_latest_rows(versions_df, key), join_columns, "left_semi"
        )


def write_compaction_marker(table: Table, table_dir: Location) -> None:
    """Record compaction metadata for a directory that a single write has just populated with one row per key."""
    aggregations = aliased_columns(
        lowest=f"min({table.height})",
        highest=f"max({table.height})",
        write_id=f"max({_WRITE_ID_EXPR})",
    )
    month_stats = (
        table_dir.spark.read.schema(table.schema)
        .parquet(table_dir.path)
        .groupBy(table.month)
        .agg(*aggregations)
        .collect()
    )
    if month_stats and month_stats[0].write_id:
        metadata = {
            "write_id": month_stats[0].write_id,
            "months": [row[:3] for row in month_stats if row.lowest is not None],
        }
        (table_dir / COMPACTION_FILE).write_text(json.dumps(metadata))
