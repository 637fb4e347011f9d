"""Parse numbers and timestamps from untrusted strings. Invalid input yields null regardless of session settings.

Spark's built-in casts are too permissive: they accept ``1d`` as a number and ``2023-01`` as a timestamp, and they
discard time zones.
"""

from __future__ import annotations

from ledgerloom.functions.amounts import string_to_amount

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_TIMESTAMP_PATTERN = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME_PATTERN}|T{_TIME_PATTERN}(?:[.][0-9]+)?Z)?"


def try_parse_integer(text: str) -> str:
    """Parse an optionally signed integer as a long."""
    return f"try_cast({_extract_full_match(text, _INTEGER_PATTERN)} AS BIGINT)"


def try_parse_double(text: str) -> str:
    """Parse a finite decimal number as a double."""
    number = f"try_cast({_extract_full_match(text, _NUMBER_PATTERN)} AS DOUBLE)"
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def try_parse_amount(text: str) -> str:
    """Parse a decimal number as an exact amount."""
    return string_to_amount(_extract_full_match(text, _NUMBER_PATTERN))


def try_parse_unix_seconds(text: str) -> str:
    """Parse an integer, ``YYYY-MM-DD``, ``YYYY-MM-DD hh:mm:ss`` or ``YYYY-MM-DDThh:mm:ss.fffZ`` (UTC) to Unix seconds.

    Fractional seconds are stripped before casting so that timestamps before 1970 also round down.
    """
    timestamp = f"try_cast(left({_extract_full_match(text, _UTC_TIMESTAMP_PATTERN)}, 19) AS TIMESTAMP_NTZ)"
    return f"coalesce({try_parse_integer(text)}, timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp}))"


def _extract_full_match(text: str, pattern: str) -> str:
    """Return the trimmed string if it fully matches the pattern, otherwise ``''``."""
    return rf"regexp_extract({text}, r'\A\s*({pattern})\s*\z')"
