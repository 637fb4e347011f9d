"""A log of the upserts into a table since its last full rewrite.

Each upsert is an ``upsert=N`` segment. A streaming job appends one per batch indefinitely, so segments are merged in
tiers: every 16 upserts into a ``merged-M-N`` segment, every 16 of those into a larger one, and so on. After n upserts
a reader opens O(log n) segments, each row has been rewritten O(log n) times, and the base table is never rewritten.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader

from ledgerloom.operators.frames import empty_frame, union_all
from ledgerloom.operators.versions import first_per_key
from ledgerloom.sources.folders import Location, publishing
from ledgerloom.sources.tables import BOOLEAN, LONG, Table

UPSERTS_PER_MERGE = 16

_SEGMENT_NAME_PATTERN = re.compile(r"(?:upsert=|merged-(?P<first>\d+)-)(?P<last>\d+)")


class _LogSegment(NamedTuple):
    """A directory containing the upserts numbered ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            f"upsert={self.last}"
            if self.first == self.last
            else f"merged-{self.first}-{self.last}"
        )


class LogOffset(NamedTuple):
    """A position in a log: an upsert number and one of that upsert's file names, which uniquely identifies the log."""

    number: int
    file: str | None


@dataclass(frozen=True)
class UpsertLog:
    """The sequentially numbered upserts into ``table``, stored in ``folder`` under the warehouse ``root``."""

    root: Location
    table: Table

    @property
    def folder(self) -> str:
        return f"{self.table.name}.upserts"

    def last_number(self) -> int:
        """Return the latest upsert number, or 0 if there are no upserts."""
        return (
            0
            if self.table.versioned
            else max((segment.last for segment in self._parts()), default=0)
        )

    def next_name(self) -> str:
        """Return the path for the next upsert, relative to the root."""
        number = self.last_number() + 1
        return f"{self.folder}/{_LogSegment(number, number).name}"

    def bookmark(self) -> LogOffset:
        """Return the current end offset of the log."""
        number = self.last_number()
        return LogOffset(number, self._a_file_of(number))

    def continues(self, offset: LogOffset) -> bool:
        """Return whether the offset belongs to this log. If a merge archived its file, only the number is checked."""
        return self.last_number() >= offset.number and self._a_file_of(
            offset.number
        ) in (offset.file, None)

    def rows(self, after: int = 0) -> DataFrame:
        """Return the upserted rows, each with its ``upsert`` number and a ``removed`` tombstone flag.

        Only upserts numbered higher than ``after`` are returned, and at least one must exist. Segments that
        contain only earlier upserts are not read.
        """
        reader = self.root.spark.read.schema(self._stored.schema)
        segments = [
            segment
            for segment in _get_active_segments(self._parts())
            if segment.last > after
        ]
        df = self._scan(reader, segments).select(*self._stored.columns)
        return df.filter(f"upsert > {after:d}") if after else df

    def contenders(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the rows that can still determine a key's final state, regardless of earlier or later upserts.

        This keeps the latest row per key. For a ranked table it keeps each key's highest-precedence row and its
        latest row with a null precedence.
        """
        if self.table.ranked:
            return first_per_key(
                df,
                [*self.table.key, "precedence IS NULL"],
                ["precedence DESC", "upsert DESC"],
            )
        return first_per_key(df, self.table.key, ["upsert DESC"])

    def merge_if_due(self) -> None:
        """Merge the segments of a tier if the latest upsert has filled it.

        The source segments stay in place until the next merge archives them, so in-flight reads can finish.
        """
        segments = self._parts()
        active_segments = _get_active_segments(segments)
        last_upsert = active_segments[-1].last
        segments_to_merge = [
            segment
            for segment in active_segments
            if segment.last > last_upsert - _get_merge_size(last_upsert)
        ]
        if len(segments_to_merge) < 2:
            return
        # Merge the file schemas, since other jobs may have upserted columns that are not in this job's schema.
        reader = self.root.spark.read.option("mergeSchema", "true")
        upserts_df = self._scan(reader, segments_to_merge)
        merged_df = self.contenders(
            union_all(empty_frame(self.root.spark, self._stored.schema), upserts_df)
        )
        with publishing(self.root) as output:
            staged_path = output.staging / "rows"
            merged_df.sortWithinPartitions(
                *(self.table.sorted_by or self.table.key)
            ).write.parquet(staged_path.path)
            staged_path.move_to(
                self.root
                / self.folder
                / _LogSegment(segments_to_merge[0].first, last_upsert).name
            )
            for segment in set(segments) - set(active_segments):
                output.withdraw(f"{self.folder}/{segment.name}")

    @property
    def _stored(self) -> Table:
        return self.table.with_columns(removed=BOOLEAN, upsert=LONG)

    def _a_file_of(self, number: int) -> str | None:
        return max(
            (self.root / self.folder / _LogSegment(number, number).name).names(),
            default=None,
        )

    def _parts(self) -> list[_LogSegment]:
        matches = map(
            _SEGMENT_NAME_PATTERN.fullmatch, (self.root / self.folder).names()
        )
        return [
            _LogSegment(int(match["first"] or match["last"]), int(match["last"]))
            for match in matches
            if match
        ]

    def _scan(self, reader: DataFrameReader, parts: Sequence[_LogSegment]) -> DataFrame:
        """Read segments. Merged ones store ``upsert`` as a data column; unmerged ones use partition discovery."""
        log_dir, dfs = self.root / self.folder, []
        if merged_paths := [
            (log_dir / segment.name).path
            for segment in parts
            if segment.first < segment.last
        ]:
            dfs.append(reader.parquet(*merged_paths))
        if unmerged_paths := [
            (log_dir / segment.name).path
            for segment in parts
            if segment.first == segment.last
        ]:
            dfs.append(reader.option("basePath", log_dir.path).parquet(*unmerged_paths))
        return union_all(*dfs)


def compact_ranked_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compact a ranked table to one row per key without changing the outcome of any later upsert.

    Keeps each key's current row, even if it is a ``removed`` tombstone, and assigns it the key's maximum
    ``precedence``. Rows with a null ``upsert`` number are treated as older than all numbered rows.
    """
    ranked_df = df.selectExpr(
        "*", f"max(precedence) OVER (PARTITION BY {', '.join(key)}) AS _greatest"
    )
    current_df = first_per_key(
        ranked_df.filter("precedence IS NULL OR precedence = _greatest"),
        key,
        ["upsert DESC"],
    )
    return current_df.drop("precedence", "upsert").withColumnRenamed(
        "_greatest", "precedence"
    )


def _get_merge_size(number: int) -> int:
    """Return how many upserts to merge: the highest power of ``UPSERTS_PER_MERGE`` that divides ``number``."""
    size = 1
    while number % (size * UPSERTS_PER_MERGE) == 0:
        size *= UPSERTS_PER_MERGE
    return size


def _get_active_segments(parts: Sequence[_LogSegment]) -> list[_LogSegment]:
    """Return the segments that are not superseded by a larger merged segment, oldest first."""
    active_segments: list[_LogSegment] = []
    for segment in sorted(parts, key=lambda segment: (segment.first, -segment.last)):
        if not active_segments or segment.first > active_segments[-1].last:
            active_segments.append(segment)
    return active_segments
