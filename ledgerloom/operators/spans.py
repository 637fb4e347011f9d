"""Merge any number of ranges into a bounded set of spans that can be used as a single scan filter."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.joins import coalesce_if_small

MAX_SPANS_PER_SCAN = 64
LEAST, GREATEST = -(2**63), 2**63 - 1

# Ranges are pre-aggregated by lower bound into about 2**12 equal-width bins.
_CELL_BITS = 12


class Span(NamedTuple):
    """An inclusive integer interval from ``lowest`` to ``highest``."""

    lowest: int
    highest: int

    def meets(self, other: Span) -> bool:
        return self.lowest <= other.highest and other.lowest <= self.highest


def compute_covering_spans(
    ranges: DataFrame, low_col: str, high_col: str, limit: int = MAX_SPANS_PER_SCAN
) -> list[Span]:
    """Return at most ``limit`` disjoint spans that cover every row's range. A null bound is treated as unbounded.

    Spans are merged across the smallest gaps first, so covering an old block and the tip does not require scanning
    everything in between.
    """
    ranges = coalesce_if_small(ranges)
    min_low, max_low = ranges.selectExpr(
        f"coalesce(min({low_col}), 0)", f"coalesce(max({low_col}), 0)"
    ).first()
    shift = max((max_low - min_low).bit_length() - _CELL_BITS, 0)
    bounds = aliased_columns(
        low=f"min(coalesce({low_col}, {LEAST}L))",
        high=f"max(coalesce({high_col}, {GREATEST}L))",
    )
    bins = ranges.filter(f"({low_col} > {high_col}) IS NOT TRUE").groupBy(
        *aliased_columns(cell=f"shiftright({low_col}, {shift})")
    )

    spans: list[Span] = []
    for low, high in sorted(map(tuple, bins.agg(*bounds).drop("cell").collect())):
        if spans and low <= spans[-1].highest + 1:
            spans[-1] = Span(spans[-1].lowest, max(high, spans[-1].highest))
        else:
            spans.append(Span(low, high))
    if len(spans) <= limit:
        return spans
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1].highest - spans[i].lowest
    )
    splits = sorted(indices_by_gap[: limit - 1])
    return [
        Span(spans[start].lowest, spans[end - 1].highest)
        for start, end in zip([0, *splits], [*splits, len(spans)])
    ]


def build_span_predicate(column: str, spans: Iterable[Span]) -> str:
    """Build a SQL predicate that is true when ``column`` falls within any of the spans."""
    conditions = [
        f"{column} >= {low:d}L AND {column} <= {high:d}L" for low, high in spans
    ]
    return f"({' OR '.join(conditions) or 'false'})"
