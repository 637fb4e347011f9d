"""Join strategies for selective lookups in large tables, skewed keys and many-to-many keys with high fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.frames import estimated_bytes, collect_scalar, union_all
from ledgerloom.sources.scratch import materialize

# Parquet data can be tens of times larger in memory than on disk, so this is well below Spark's own threshold.
BROADCAST_BYTES = 2 << 20

ROWS_PER_TILE_SIDE = 500

# Bloom filter size in 64-bit words. Gives a false positive rate of about 1% at five million keys.
SIEVE_WORDS = 1 << 20

# Maximum number of values pushed down to a scan as an IN list. More would match nearly every row group anyway.
NAMED_VALUES = 256


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's source files are small enough to broadcast."""
    return estimated_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's source files are small; otherwise leave it to a shuffle join.

    Shuffle-joining a few lookup keys would put all rows of a hot key in one partition, so this does not
    rely on the session's auto-broadcast threshold.
    """
    return broadcast(df) if is_broadcastable(df) else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a broadcastable DataFrame to one partition, so that aggregating it needs no shuffle."""
    return df.coalesce(1) if is_broadcastable(df) else df


class BloomKeyFilter:
    """A blocked Bloom filter over a set of keys, stored as a table of at most ``SIEVE_WORDS`` (index, bitmask) rows.

    Its size is bounded, so it can be broadcast for any number of keys and filters rows in the scan stage without a
    shuffle. The false positive rate grows with the number of keys.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._key = key
        grouped_by_word = coalesce_if_small(df).groupBy(
            *aliased_columns(_word=self._word(key))
        )
        self._words = broadcast(
            materialize(
                grouped_by_word.agg(
                    *aliased_columns(_bits=f"bit_or({self._bits(key)})")
                )
            )
        )

    def passing(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Return all rows whose key is in the set, plus a few false positives."""
        return df.join(self._words, self._holds(key or self._key), "left_semi")

    def failing(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Return the rows rejected by the filter, whose keys are definitely not in the set."""
        return df.join(self._words, self._holds(key or self._key), "left_anti")

    def _holds(self, key: str) -> Column:
        return expr(f"{self._word(key)} = _word AND ({self._bits(key)}) & ~_bits = 0")

    @staticmethod
    def _word(key: str) -> str:
        return f"pmod(xxhash64({key}), {SIEVE_WORDS})"

    @staticmethod
    def _bits(key: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 48, 56)
        )


class LookupFilter:
    """Filters a column by a set of lookup values. Like ``BloomKeyFilter``, but a small set is pushed down as an IN
    list, so that Parquet statistics, dictionaries and Bloom filters can skip whole row groups. Nulls are excluded
    from the set.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        values = coalesce_if_small(df).select(column).dropna()
        # Collecting the first distinct values shuffles all of them, so skip it when there are clearly too many.
        is_high_cardinality = (
            not is_broadcastable(values)
            and collect_scalar(values, f"approx_count_distinct({column})")
            > 2 * NAMED_VALUES
        )
        first_rows = (
            []
            if is_high_cardinality
            else values.distinct().orderBy(column).limit(NAMED_VALUES + 1).collect()
        )
        self._column = column
        self._first = [value for (value,) in first_rows]
        self._sieve = (
            BloomKeyFilter(values, column)
            if is_high_cardinality or len(first_rows) > NAMED_VALUES
            else None
        )

    def passing(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Return all rows that match a lookup value, possibly with a few false positives."""
        if self._sieve:
            return self._sieve.passing(df, column)
        return df.filter(col(column or self._column).isin(self._first))

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, none of which matches a lookup value."""
        if self._sieve:
            return self._sieve.failing(df)
        return df.filter(~col(self._column).isin(self._first).eqNullSafe(True))


def bloom_prefilter(
    df: DataFrame, key: str, lookup_df: DataFrame, lookup_key: str | None = None
) -> DataFrame:
    """Prefilter rows with a ``BloomKeyFilter`` of the lookup keys. The caller must remove any false positives."""
    return BloomKeyFilter(lookup_df, lookup_key or key).passing(df, key)


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames on a potentially skewed key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case when one side was just aggregated by the key. Adding the key's hash to the join key
    gives each side its own shuffle, and sorts by an integer instead of by IDs with a common prefix.
    """
    key_hash = f"xxhash64({', '.join(key)}) AS _key_hash"
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), ["_key_hash", *key], how
    )
    return joined.drop("_key_hash")


def lookup_join(
    table: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner-join a large table to a file-backed lookup DataFrame without shuffling the whole table.

    A small lookup is broadcast, so the table is only scanned. Otherwise only rows that may match are shuffled.
    """
    if is_broadcastable(lookup_df):
        return broadcast(lookup_df).join(table, list(key))
    return skew_join(lookup_df, bloom_prefilter(table, ", ".join(key), lookup_df), key)


def lookup_anti_join(
    table: DataFrame, exclude_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join a large table to ``exclude_df``. As in ``lookup_join``, only rows that may match are shuffled."""
    if is_broadcastable(exclude_df):
        return table.join(broadcast(exclude_df), list(key), "left_anti")
    bloom_filter = BloomKeyFilter(exclude_df, ", ".join(key))
    return union_all(
        bloom_filter.failing(table),
        skew_join(bloom_filter.passing(table), exclude_df, key, "left_anti"),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tile_side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Inner-join deduplicated DataFrames in which a key may have many rows on both sides.

    Such a key has a small input but a large output, so AQE does not detect the skew. Its matches are split
    into tiles of about ``tile_side`` rows from each side, and the tiles are distributed across all tasks.
    """

    def tile_count_sql(side_col: str) -> str:
        return f"CAST(count({side_col}) DIV {tile_side} + 1 AS INT)"

    hot_keys = materialize(
        union_all(
            left.selectExpr(*key, "1 AS _left"), right.selectExpr(*key, "1 AS _right")
        )
        .groupBy(*key)
        .agg(
            *aliased_columns(
                _rows=tile_count_sql("_left"), _columns=tile_count_sql("_right")
            )
        )
        .filter("_rows * _columns > 1")
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return skew_join(df, broadcast_if_small(hot_keys), key, "left").selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )

    tile_key = [*key, "_row", "_column"]
    tiled_left = repartition_evenly(assign_tiles(left, "_row", "_column"), tile_key)
    return tiled_left.join(assign_tiles(right, "_column", "_row"), tile_key).drop(
        "_row", "_column"
    )


def repartition_evenly(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition across all shuffle partitions, without AQE coalescing. Use before a step that multiplies rows."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )
