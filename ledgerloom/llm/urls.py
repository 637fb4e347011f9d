"""URL canonicalization, so that a list entry cannot be bypassed with an equivalent form of the same URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    try_reflect,
    url_decode,
    when,
)

from ledgerloom.llm.columns import let

# Optional scheme and userinfo, host (group 1), optional port, path (group 2) and query (group 3).
URL = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?)?+(\[[0-9a-f:.]+\]|[^\s/?#:@]+)(?::\d*)?(?=[/?#]|\s*$)"
    r"([^?#]*)\??([^#]*)"
)

# Matches a percent sign that starts no valid escape, or that encodes a character which affects parsing: # % & ?
_PRESERVED_PERCENT_PATTERN = "%(?![0-9a-f]{2})|%(?=23|25|26|3f)"


def canonicalize_url(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` (empty if missing), ``path`` segments and query ``parameters``.

    All parts are lowercased and percent-decoded. The host is Punycode-encoded, ``.`` and ``..`` path segments are
    resolved, and query parameters are deduplicated and sorted. Scheme, userinfo, port and fragment are dropped.
    """

    def parse_url(normalized_url: Column) -> Column:
        host, path, query = (
            let(regexp_extract(normalized_url, URL, group), _percent_decode)
            for group in (1, 2, 3)
        )
        segments = array_remove(array_remove(split(path, "/"), ""), ".")
        return struct(
            trim(let(trim(host, lit("*.")), _to_ascii_host), lit(".")).alias("host"),
            let(segments, _resolve_dot_segments).alias("path"),
            sort_array(array_distinct(array_remove(split(query, "&"), ""))).alias(
                "parameters"
            ),
        )

    return let(
        lower(replace(trim(coalesce(url, lit(""))), lit("\\"), lit("/"))), parse_url
    )


def _percent_decode(text: Column) -> Column:
    # url_decode expects form encoding and would turn a plus sign into a space.
    escaped = replace(
        regexp_replace(text, _PRESERVED_PERCENT_PATTERN, "%25"), lit("+"), lit("%2b")
    )
    return when(text.contains("%"), lower(url_decode(escaped))).otherwise(text)


def _to_ascii_host(host: Column) -> Column:
    encoded = coalesce(try_reflect(lit("java.net.IDN"), lit("toASCII"), host), host)
    return when(octet_length(host) == length(host), host).otherwise(encoded)


def _resolve_dot_segments(segments: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent_path = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent_path).otherwise(array_append(path, segment))

    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return when(array_contains(segments, ".."), resolved).otherwise(segments)
