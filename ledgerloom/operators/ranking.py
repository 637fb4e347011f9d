"""Top-N queries, row numbers and running aggregates that never process a large group in a single task.

A sort order is a list of column names, each optionally followed by `` DESC``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns, sort_columns
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.scratch import materialize

# Up to this many rows per group, Spark's window group limit optimization prunes each task's rows before the shuffle.
BUILT_IN_GROUP_LIMIT = 1000
TOP_LIST_SALTS = 512
POSITIONS_PER_SPAN = 4096


def _over_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)})"


def top_n_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*sort_columns(order_by)).limit(limit)
    return top_rows.selectExpr(
        f"row_number() {_over_clause([], order_by)} AS place", "*"
    )


def top_n_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``place``."""

    def take_top_n(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        ranked = candidates.selectExpr(
            "*", f"row_number() {_over_clause(partition_by, order_by)} AS place"
        )
        return ranked.filter(f"place <= {limit:d}")

    if limit > BUILT_IN_GROUP_LIMIT:
        order_cols_sql = ", ".join(term.removesuffix(" DESC") for term in order_by)
        df = take_top_n(
            df, [*group_by, f"pmod(xxhash64({order_cols_sql}), {TOP_LIST_SALTS})"]
        ).drop("place")
    return take_top_n(df, group_by)


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``group_by`` and ``keep`` columns with a 1-based row number per group in ``place``.

    Range partitioning splits the groups into evenly sized partitions, even across runs of equal rows. The
    partitions are materialized so that a task retry cannot change their boundaries, and each is then offset
    by the number of rows before it.
    """
    sort_key = sort_columns([*group_by, *order_by])
    partitioned = materialize(
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*sort_key, "_origin")
        .sortWithinPartitions(*sort_key)
        .selectExpr(
            *group_by,
            *keep,
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    offsets = materialize(
        partitioned.groupBy(*group_by, "_slice")
        .agg(*aliased_columns(_rows="count(*)", _last_id="max(_id)"))
        .selectExpr(
            *group_by,
            "_slice",
            f"sum(_rows) {_over_clause(group_by, ['_slice'])} - _last_id AS _shift",
        )
    )
    with_offsets = partitioned.join(broadcast_if_small(offsets), [*group_by, "_slice"])
    return with_offsets.selectExpr(*group_by, *keep, "_id + _shift AS place")


def add_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    position_col: str,
    value_col: str,
    name: str,
    agg_func: str = "sum",
) -> DataFrame:
    """Add a running ``sum``, ``min`` or ``max`` of ``value_col`` per group, ordered by the integer ``position_col``.

    ``df`` has one row per group and position. Positions are bucketed into fixed-length spans, and each span is
    aggregated independently, seeded with an extra row that carries the aggregate of all preceding spans.
    """
    bucketed = df.selectExpr("*", f"{position_col} DIV {POSITIONS_PER_SPAN} AS _span")
    preceding_window = _over_clause(
        group_by, ["_span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"]
    )
    carry_forward_rows = (
        bucketed.groupBy(*group_by, "_span")
        .agg(*aliased_columns(_span_total=f"{agg_func}({value_col})"))
        .selectExpr(
            *group_by,
            "_span",
            f"{agg_func}(_span_total) {preceding_window} AS {value_col}",
        )
    )
    running_window = _over_clause([*group_by, "_span"], [f"{position_col} NULLS FIRST"])
    return (
        bucketed.unionByName(carry_forward_rows, allowMissingColumns=True)
        .selectExpr(*df.columns, f"{agg_func}({value_col}) {running_window} AS {name}")
        .filter(f"{position_col} IS NOT NULL")
    )
