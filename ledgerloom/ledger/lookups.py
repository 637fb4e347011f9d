"""Batch lookups by transaction ID, block hash, height range and time range, driven by a request table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from operator import ge, le
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from ledgerloom.functions.expressions import case_when_label, aliased_columns
from ledgerloom.functions.ids import tx_vid
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import (
    LookupFilter,
    broadcast_if_small,
    coalesce_if_small,
)
from ledgerloom.operators.spans import (
    GREATEST,
    LEAST,
    Span,
    compute_covering_spans,
    build_span_predicate,
)
from ledgerloom.operators.versions import (
    LATEST_FIRST_ORDER,
    VERSION_COLUMNS,
    first_per_key,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.stored import VersionedRows

# Maps each filterable column to the request's lower and upper bound columns, most selective first.
LOOKUP_DIMENSIONS = {
    "txid": ("txid", "txid"),
    "block_hash": ("block_hash", "block_hash"),
    "block_height": ("height_from", "height_to"),
    "block_time": ("time_from", "time_to"),
}

# Range joins split the interval between the requests' minimum and maximum bounds into about 2**10 bins.
RANGE_BIN_BITS = 10

_REQUEST_MATCH_CONDITION = """
    (request.txid IS NULL OR txid = request.txid)
    AND (request.block_hash IS NULL OR block_hash = request.block_hash)
    AND (request.height_from IS NULL OR block_height >= request.height_from)
    AND (request.height_to IS NULL OR block_height <= request.height_to)
    AND (request.time_from IS NULL OR block_time >= request.time_from)
    AND (request.time_to IS NULL OR block_time <= request.time_to)
"""


class LookupScope(NamedTuple):
    """Values requested for the column ``axis``: either ``ids`` (in a column of the same name) or ``spans``."""

    axis: str
    ids: DataFrame | None = None
    spans: Sequence[Span] = ()


def match_requests(
    df: DataFrame,
    requests: DataFrame,
    month_column: str | None = None,
    near: Callable[[LookupScope], DataFrame] | None = None,
) -> DataFrame:
    """Join each row to the ``request_id`` of every request whose conditions it fully satisfies.

    ``df`` must have the columns in ``LOOKUP_DIMENSIONS``. Requests are grouped by their most selective condition.
    Each group runs as one equi-join over a scan filtered by the group's IDs or merged ranges. If given,
    ``month_column`` must hold the month of ``block_time`` and is used for partition pruning. The optional ``near``
    callback returns a subset of ``df`` containing every row in a scope. A request with no conditions matches nothing.
    """
    kind_expr = case_when_label(
        **{
            dim: f"coalesce({low}, {high}) IS NOT NULL"
            for dim, (low, high) in LOOKUP_DIMENSIONS.items()
        }
    )
    requests = requests.selectExpr(
        "*", "struct(*) AS request", f"{kind_expr} AS kind"
    ).filter("kind IS NOT NULL")
    bounds_exprs = {
        dim: f"struct(min(least({low}, {high})) AS lowest, max(greatest({low}, {high})) AS highest, "
        f"bool_or({low} IS NULL) AS open_below, bool_or({high} IS NULL) AS open_above)"
        for dim, (low, high) in LOOKUP_DIMENSIONS.items()
    }

    def match_group(group: Row) -> DataFrame:
        dim, (low, high) = group.kind, LOOKUP_DIMENSIONS[group.kind]
        group_requests = requests.filter(col("kind") == dim)
        scope = (
            LookupScope(dim, ids=group_requests.select(dim))
            if low == high
            else LookupScope(
                dim, spans=compute_covering_spans(group_requests, low, high)
            )
        )
        candidates = filter_to_scope(
            near(scope) if near else df, scope, month_column
        ).filter(_build_bounds_filter(group, month_column))
        join_key, keyed_requests = _file(group_requests, dim, group[dim])
        matches = candidates.join(
            broadcast_if_small(keyed_requests),
            expr(f"{join_key} = slot AND {_REQUEST_MATCH_CONDITION}"),
        )
        return matches.selectExpr("request.request_id", *df.columns)

    groups = (
        coalesce_if_small(requests)
        .groupBy("kind")
        .agg(*aliased_columns(**bounds_exprs))
        .collect()
    )
    group_matches = run_concurrently(df.sparkSession, match_group, groups)
    return union_all(
        df.limit(0).selectExpr("bigint(NULL) AS request_id", "*"), *group_matches
    )


def filter_to_scope(
    df: DataFrame, scope: LookupScope, month_column: str | None = None
) -> DataFrame:
    """Filter rows to a scope using predicate pushdown. The result may include a few false positives."""
    if scope.ids is not None:
        return LookupFilter(scope.ids, scope.axis).passing(df)
    if month_column and scope.axis == "block_time":
        df = df.filter(
            build_span_predicate(
                month_column,
                (Span(*map(_seconds_to_month, span)) for span in scope.spans),
            )
        )
    return df.filter(build_span_predicate(scope.axis, scope.spans))


def _build_bounds_filter(group_bounds: Row, month_column: str | None) -> Column:
    """Build a predicate from a request group's overall bounds on the other dimensions, using literals."""
    condition = lit(True)
    for dim in (dim for dim in LOOKUP_DIMENSIONS if dim != group_bounds.kind):
        lowest, highest, open_below, open_above = group_bounds[dim]
        for bound, is_unbounded, compare in (
            (lowest, open_below, ge),
            (highest, open_above, le),
        ):
            if is_unbounded:
                continue
            condition &= compare(col(dim), bound)
            if month_column and dim == "block_time":
                condition &= compare(col(month_column), _seconds_to_month(bound))
    return condition


def _seconds_to_month(second: int) -> int:
    """Convert epoch seconds to a UTC ``yyyyMM`` month, or to ``LEAST`` or ``GREATEST`` outside years 1 to 9999."""
    try:
        timestamp = datetime(1970, 1, 1) + timedelta(seconds=second)
    except OverflowError:
        return LEAST if second < 0 else GREATEST
    return timestamp.year * 100 + timestamp.month


def _file(requests: DataFrame, dim: str, bounds: Row) -> tuple[str, DataFrame]:
    """Return the row-side join key expression and the requests keyed by ``slot``: their ID or each bin they overlap."""
    low, high = LOOKUP_DIMENSIONS[dim]
    if low == high:
        return dim, requests.selectExpr("request", f"{dim} AS slot")

    def bin_expr(value: str) -> str:
        shift = max((bounds.highest - bounds.lowest).bit_length() - RANGE_BIN_BITS, 0)
        return f"shiftright(least(greatest({value}, {bounds.lowest:d}L), {bounds.highest:d}L), {shift})"

    first_bin = bin_expr(f"coalesce({low}, {bounds.lowest:d}L)")
    last_bin = bin_expr(f"coalesce({high}, {bounds.highest:d}L)")
    binned_requests = requests.filter(f"{first_bin} <= {last_bin}").selectExpr(
        "request", f"explode(sequence({first_bin}, {last_bin})) AS slot"
    )
    # A range can explode into many bins, so materialize the result to get an accurate size estimate.
    return bin_expr(dim), materialize(binned_requests)


def match_current_rows(
    stored: VersionedRows, requests: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Match requests against the latest version of each stored row, returning ``columns`` (all by default)."""
    table = stored.table
    columns = list(columns or table.columns)
    required_columns = list(
        dict.fromkeys(
            [*columns, *table.key, *VERSION_COLUMNS, *LOOKUP_DIMENSIONS, table.month]
        )
    )

    def read_candidates(scope: LookupScope) -> DataFrame:
        return (
            stored.near_heights(scope.spans)
            if scope.axis == "block_height"
            else stored.all()
        ).select(*required_columns)

    matches = match_requests(
        stored.all().select(*required_columns), requests, table.month, read_candidates
    )
    matches = materialize(
        first_per_key(matches, ["request_id", *table.key], LATEST_FIRST_ORDER)
    )
    return stored.current_among(matches).select("request_id", *columns)


def add_in_graph_flag(transactions: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add an ``in_graph`` column indicating whether the transaction's vertex exists in the graph."""
    tx_with_vid = materialize(transactions.selectExpr("*", f"{tx_vid('txid')} AS vid"))
    existing_vertices = (
        LookupFilter(tx_with_vid, "vid")
        .passing(vertices)
        .selectExpr("vid", "true AS present")
    )
    return tx_with_vid.join(existing_vertices, "vid", "left").selectExpr(
        *transactions.columns, "present IS NOT NULL AS in_graph"
    )
