"""SQL expressions for UTC calendar columns derived from Unix seconds, independent of the session time zone."""

from __future__ import annotations

SECONDS_PER_DAY = 86_400


def epoch_day(seconds: str) -> str:
    """Return the number of days since 1970-01-01, using floor division so that earlier dates round down."""
    return f"(({seconds} - pmod({seconds}, {SECONDS_PER_DAY})) DIV {SECONDS_PER_DAY})"


def utc_date(seconds: str) -> str:
    """Return the UTC date of a Unix timestamp."""
    return f"date_from_unix_date(CAST({epoch_day(seconds)} AS INT))"


def utc_month(seconds: str) -> str:
    """Return the UTC month of a Unix timestamp as a YYYYMM integer."""
    return f"(year({utc_date(seconds)}) * 100 + month({utc_date(seconds)}))"


def calendar_columns(prefix: str, seconds: str) -> dict[str, str]:
    """Return expressions for the datetime, date and month columns common to all warehouse tables."""
    return {
        f"{prefix}_datetime": f"timestamp_seconds({seconds})",
        f"{prefix}_date": utc_date(seconds),
        f"{prefix}_month": utc_month(seconds),
    }
