"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and notices.

Line counts are stored as leveled runs of line hashes. Each run is bucketed and sorted by hash, so a new batch can be
sort-merge joined to the history, and runs can be compacted, without shuffling any stored run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    md5,
    pmod,
    sequence,
    size,
    split,
    transform,
    trim,
    unhex,
    when,
)

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.columns import (
    WHITESPACE_CHARS,
    ascii_lower,
    let,
    select_exact_columns,
    isolate_input_columns,
    row_key,
    text_or_empty,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import session_settings
from ledgerloom.sources.folders import Location, get_or_init_setting, publishing
from ledgerloom.sources.scratch import materialize, materialized, create_scratch_folder

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 3
BATCHES = 4


class SortedRun(NamedTuple):
    """A run of line counts for batches ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"run-{self.first:06d}-{self.last:06d}-level{self.level}"


class LineCountStore:
    """A folder-backed store of each line's document frequency, persisted across batches and applications.

    A line is *common* once it has appeared in ``min_documents`` documents, and is not counted further. That threshold
    and the bucket count, taken from the session's shuffle partitions, are fixed when the store is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = RUNS_PER_LEVEL,
    ) -> None:
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "a common line takes at least one document, and a level at least two runs"
            )
        self.spark = spark
        self.root = Location(spark, folder)
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        layout = get_or_init_setting(
            self.root,
            "layout.json",
            lambda: {"buckets": partitions, "min_documents": min_documents},
        )
        if layout["min_documents"] != min_documents:
            raise ValueError(
                f"{folder} counts lines up to {layout['min_documents']} documents, not {min_documents}"
            )
        self.buckets = layout["buckets"]

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first. Runs superseded by compaction are skipped, even if still on disk."""
        matches = (
            re.fullmatch(r"run-(\d+)-(\d+)-level(\d+)", name)
            for name in self.root.names()
        )
        all_runs = [SortedRun(*map(int, match.groups())) for match in matches if match]
        active_runs: list[SortedRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, line_hashes: DataFrame, batch: int) -> None:
        """Count a batch from ``hash_lines``. Batch numbers must increase; a replayed batch is ignored."""
        runs = self.runs()
        if not runs or batch > runs[-1].last:
            lines = line_hashes.selectExpr(
                "explode(array_distinct(hashes)) AS line"
            ).filter("line IS NOT NULL")
            counts = lines.groupBy(*aliased_columns(line_hash="unhex(line)")).agg(
                *aliased_columns(documents="count(*)")
            )
            for run in runs:
                already_common = self._read(run).filter(
                    col("documents") >= self.min_documents
                )
                counts = counts.join(
                    already_common.hint("merge"), "line_hash", "left_anti"
                )
            self._write(SortedRun(batch, batch, 0), counts, replaces=[])
        self._compact()

    def common(self) -> DataFrame:
        """Return the ``line_hash`` of every common line."""
        runs = self.runs()
        if not runs:
            return self.spark.range(0).selectExpr("CAST(NULL AS BINARY) AS line_hash")
        return (
            self._merge(runs)
            .filter(col("documents") >= self.min_documents)
            .select("line_hash")
        )

    def _compact(self) -> None:
        """Merge each full level into one run at the next level, so that n batches leave O(log n) runs."""
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < self.runs_per_level:
                return
            self._write(
                SortedRun(
                    level_runs[0].first, level_runs[-1].last, level_runs[0].level + 1
                ),
                self._merge(level_runs),
                replaces=level_runs,
            )

    def _merge(self, runs: list[SortedRun]) -> DataFrame:
        # The filter drops no rows. Without it, Spark 4.1 wrongly treats a union of bare scans as co-partitioned.
        counts = union_all(*(self._read(run).filter("documents > 0") for run in runs))
        return counts.groupBy("line_hash").agg(
            *aliased_columns(documents="sum(documents)")
        )

    def _read(self, run: SortedRun) -> DataFrame:
        path = re.sub(r"(['\\])", r"\\\1", (self.root / run.name).uri)
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, documents BIGINT) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets:d} BUCKETS LOCATION '{path}'"
            )
            return self.spark.table(table)

    def _write(
        self, run: SortedRun, counts: DataFrame, replaces: list[SortedRun]
    ) -> None:
        task_per_bucket = session_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(self.buckets)}
        )
        with publishing(self.root) as publication:
            with task_per_bucket, self._table_name() as table:
                writer = (
                    counts.write.format("parquet")
                    .bucketBy(self.buckets, "line_hash")
                    .sortBy("line_hash")
                )
                writer.saveAsTable(table, path=(publication.staging / run.name).uri)
            publication.publish(run.name)
            for old_run in replaces:
                publication.withdraw(old_run.name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a temporary external table, since Spark only tracks bucketing through its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and the 128-bit ``hashes`` of its lines, with null for blank lines.

    Lines are trimmed of whitespace and lowercased (A-Z only) before hashing.
    """
    trimmed = transform(_split_lines(), lambda line: trim(line, lit(WHITESPACE_CHARS)))
    hashes = transform(trimmed, lambda line: when(line != "", md5(ascii_lower(line))))
    return select_exact_columns(docs, "doc_id", "text").select(
        row_key().alias("key"), hashes.alias("hashes")
    )


@isolate_input_columns("doc_id", "text")
def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove from every ``text`` the lines that appear in at least ``min_documents`` documents.

    The corpus is counted in ``batches`` to limit each aggregation's shuffle to one batch's distinct lines; the batch
    count does not affect the result. Adds or overwrites ``n_lines`` (before removal) and ``n_dropped``.

    Every row is kept and counts as a document, even if it is a duplicate or has a null or repeated ``doc_id``.
    With ``copies_count_once``, identical texts count once, so a text is not emptied just because it is duplicated.
    A line counts once per document, and blank lines are always kept. A null text is treated as one empty line and
    returned empty, as is a text that loses all its lines. Texts may have any length. Empty input gives empty output.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    spark = docs.sparkSession
    with create_scratch_folder(spark) as folder:
        line_hashes = hash_lines(docs).withColumn(
            "batch", pmod("key.text_hash", lit(batches))
        )
        line_hashes.write.partitionBy("batch").parquet((folder / "hashed").path)
        line_hashes = spark.read.schema(line_hashes.schema).parquet(
            (folder / "hashed").path
        )
        store = LineCountStore(spark, (folder / "runs").path, min_documents)
        for batch in range(batches):
            batch_df = line_hashes.filter(col("batch") == batch)
            store.add(
                (
                    first_per_key(batch_df, ["key.text_hash"], ["key"])
                    if copies_count_once
                    else batch_df
                ),
                batch,
            )
        return _remove_common_lines(docs, line_hashes, store.common())


@isolate_input_columns("doc_id", "text")
def drop_common_lines_so_far(
    docs: DataFrame, runs: LineCountStore, batch: int
) -> DataFrame:
    """Add a batch to a persistent store and remove from the batch all lines that are common so far.

    This is the incremental version of ``drop_common_lines``. Earlier batches are not reprocessed.
    """
    with materialized(hash_lines(docs)) as line_hashes:
        runs.add(line_hashes, batch)
        return _remove_common_lines(docs, line_hashes, runs.common())


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _remove_common_lines(
    docs: DataFrame, line_hashes: DataFrame, common_lines: DataFrame
) -> DataFrame:
    line_positions = line_hashes.selectExpr(
        "key", "posexplode(hashes) AS (place, line)"
    ).withColumn("line_hash", unhex("line"))
    with materialized(common_lines) as common_hashes:
        matches = skew_join(
            line_positions,
            broadcast_if_small(common_hashes),
            ["line_hash"],
            "left_semi",
        )
        dropped_positions = materialize(
            matches.groupBy("key").agg(*aliased_columns(dropped="collect_set(place)"))
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = when(isnull("dropped"), text_or_empty()).otherwise(
        let(_split_lines(), join_remaining_lines)
    )
    return skew_join(
        docs.withColumn("key", row_key()),
        broadcast_if_small(dropped_positions),
        ["key"],
        "left",
    ).select(
        *(
            cleaned_text.alias(name) if name == "text" else name
            for name in docs.columns
        ),
        size(_split_lines()).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
