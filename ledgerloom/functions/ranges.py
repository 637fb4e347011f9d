"""Validated inclusive ranges of months and block heights."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Month of the genesis block.
FIRST_MONTH = 200901


class InvalidRange(ValueError):
    """Raised when a month, block height or range is invalid."""


def parse_month(month: int | str) -> int:
    """Validate a YYYYMM month and return it as an integer."""
    if not re.fullmatch(r"[1-9][0-9]{3}(0[1-9]|1[0-2])", str(month)):
        raise InvalidRange(f"{month!r} is not a month of the form YYYYMM")
    return int(month)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months from ``first`` to ``last``, both YYYYMM."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if parse_month(self.first) > parse_month(self.last):
            raise InvalidRange(f"month {self.first} lies after month {self.last}")

    def __iter__(self) -> Iterator[int]:
        return (
            month
            for month in range(self.first, self.last + 1)
            if 1 <= month % 100 <= 12
        )

    def covers(self, column: str) -> str:
        """Build a SQL predicate that checks whether a month column is in the range."""
        return f"({column} BETWEEN {self.first:d} AND {self.last:d})"


@dataclass(frozen=True)
class HeightRange:
    """An inclusive range of block heights from ``start`` to ``stop``. None means unbounded."""

    start: int | None = None
    stop: int | None = None

    def __post_init__(self) -> None:
        bounds = [bound for bound in (self.start, self.stop) if bound is not None]
        if any(bound < 0 for bound in bounds):
            raise InvalidRange("a height cannot be negative")
        if bounds != sorted(bounds):
            raise InvalidRange(f"height {self.start} lies above height {self.stop}")

    def covers(self, column: str) -> str:
        """Build a SQL predicate that checks whether a height column is in the range."""
        return between(column, self.start, self.stop)


ALL_HEIGHTS = HeightRange()


def between(column: str, low: int | None, high: int | None) -> str:
    """Build an inclusive range predicate for a numeric column. None means unbounded."""
    lower_condition = "true" if low is None else f"{column} >= {low:d}"
    upper_condition = "true" if high is None else f"{column} <= {high:d}"
    return f"({lower_condition} AND {upper_condition})"
