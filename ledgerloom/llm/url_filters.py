"""Point-in-time filtering of captured URLs against blocklists and allowlists.

Domains change ownership: a page fetched before its site became malicious is fine, while one fetched before the
site was cleaned up is not. Each list is therefore a changelog of timestamped additions and removals, and a capture
is matched only against the entries that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from ledgerloom.functions.calendar import epoch_day
from ledgerloom.functions.expressions import case_when_label, aliased_columns
from ledgerloom.llm.columns import (
    expand_struct,
    select_exact_columns,
    isolate_input_columns,
)
from ledgerloom.llm.urls import canonicalize_url
from ledgerloom.operators.joins import (
    broadcast_if_small,
    bloom_prefilter,
    skew_join,
    repartition_evenly,
)
from ledgerloom.sources.scratch import materialize

IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"

ENTRY_KEY = ("list_name", "kind", "pattern")


def build_validity_intervals(log: DataFrame) -> DataFrame:
    """Return each entry's validity intervals as [``valid_from``, ``valid_to``), with a null end if still active.

    Each log row has a ``list_name``, a ``kind`` (``block`` or ``allow``), a ``pattern``, an ``action``
    (``add`` or ``remove``) and a ``dated_at`` timestamp. A pattern is a domain, which also matches its subdomains,
    optionally followed by a path, which also matches its subpaths. A pattern with a query matches only that exact
    path, and only if the URL has all of its parameters. Returned patterns are normalized by ``canonicalize_url``.

    Adding a listed entry or removing an unlisted one is a no-op. If an addition and a removal share a timestamp,
    the removal wins. A null list name is valid; rows with any other null or unknown value are ignored.
    """
    query = "nullif(array_join(parameters, '&'), '')"
    normalized_cols = aliased_columns(
        pattern=f"concat_ws('?', concat_ws('/', host, path), {query})",
        dated_at="timestamp(dated_at)",
    )
    changes = (
        _add_url_parts(
            select_exact_columns(log, *ENTRY_KEY, "action", "dated_at"), "pattern"
        )
        .filter(
            "kind IN ('block', 'allow') AND action IN ('add', 'remove') AND dated_at IS NOT NULL AND host <> ''"
        )
        .groupBy("list_name", "kind", *normalized_cols)
        .agg(*aliased_columns(listed="bool_and(action = 'add')"))
    )
    entry_key_sql = ", ".join(ENTRY_KEY)
    # Drop no-op changes within each day first, so the per-entry window task sees little more than real state changes.
    for partition_by in (
        f"{entry_key_sql}, {_epoch_day_sql('dated_at')}",
        entry_key_sql,
    ):
        previous_state = f"lag(listed) OVER (PARTITION BY {partition_by} ORDER BY dated_at) AS before"
        changes = (
            changes.selectExpr("*", previous_state)
            .filter("NOT listed <=> before")
            .drop("before")
        )
    valid_to = f"lead(dated_at) OVER (PARTITION BY {entry_key_sql} ORDER BY dated_at) AS valid_to"
    return (
        changes.selectExpr(*ENTRY_KEY, "dated_at AS valid_from", valid_to, "listed")
        .filter("listed")
        .drop("listed")
    )


@isolate_input_columns("url", "fetched_at")
def judge_captures(captures: DataFrame, log: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each capture by matching its ``url`` against the lists as of ``fetched_at``.

    The verdict is ``blocked``, ``allowed`` or ``unlisted``; ``invalid`` for a null URL or one without a host; and
    ``undated`` for a null timestamp. The winning entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``
    are also added, and all five columns overwrite existing ones of the same name. Precedence goes to the longest
    domain, then the longest path, then the most parameters; ties prefer a block, then the first list by name.
    URLs are normalized with ``canonicalize_url`` before comparison.

    All rows are preserved, including duplicates, and URLs may be any length. With an empty log, nothing is listed.
    """
    intervals = materialize(_add_index_keys(materialize(build_validity_intervals(log))))
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(size(split(regexp_extract(pattern, '^[^/?]*', 0), '[.]'))), 1)",
        "coalesce(max(size(split(substring_index(pattern, '?', 1), '/'))) - 1, 0)",
    ).first()
    join_key = ["host", "path", "parameters", "moment"]
    parsed_captures = _add_url_parts(captures, "url").select(
        *captures.columns,
        "host",
        *aliased_columns(
            path=f"slice(path, 1, {max_segments:d})", moment="timestamp(fetched_at)"
        ),
        *aliased_columns(
            parameters=f"IF(size(path) <= {max_segments:d}, parameters, array())"
        ),
    )
    distinct_keys = (
        parsed_captures.select(*join_key)
        .filter("host <> '' AND moment IS NOT NULL")
        .distinct()
    )
    candidates = repartition_evenly(distinct_keys, join_key[::-1]).select(
        "*", inline(_candidate_patterns(max_labels))
    )
    candidates = materialize(bloom_prefilter(candidates, "filed_under", intervals))

    precedence = "struct(-labels, -segments, -size(required), kind = 'allow', list_name, pattern)"
    best_matches = (
        _as_of_join(candidates, intervals)
        .groupBy(*join_key)
        .agg(
            *aliased_columns(
                entry=f"min_by(struct({', '.join(ENTRY_KEY)}, valid_from, valid_to), {precedence})"
            )
        )
    )
    verdict = case_when_label(
        "unlisted",
        invalid="host = ''",
        undated="moment IS NULL",
        blocked="entry.kind = 'block'",
        allowed="entry.kind = 'allow'",
    )
    entry_cols = (
        f"entry.{name}" for name in ("list_name", "pattern", "valid_from", "valid_to")
    )
    return skew_join(parsed_captures, best_matches, join_key, "left").selectExpr(
        *captures.columns, f"{verdict} AS verdict", *entry_cols
    )


@isolate_input_columns("url", "fetched_at")
def drop_blocked(captures: DataFrame, log: DataFrame) -> DataFrame:
    """Filter out the captures that ``judge_captures`` marks as blocked, leaving the schema unchanged."""
    return (
        judge_captures(captures, log)
        .filter("verdict <> 'blocked'")
        .select(*captures.columns)
    )


def _add_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Parse a URL column and add its ``host``, ``path`` and ``parameters``."""
    return df.withColumn("parts", canonicalize_url(col(url_col))).select(
        *df.columns, expand_struct(col("parts"))
    )


def _add_index_keys(intervals: DataFrame) -> DataFrame:
    """Add ``required`` parameters and the index key ``filed_under``: the pattern with only its rarest parameter."""
    required_params = (
        "array_remove(split(regexp_extract(pattern, '(?s)[?](.*)'), '&'), '')"
    )
    candidate_keys = (
        intervals.select("pattern")
        .distinct()
        .selectExpr("pattern", f"explode({required_params}) AS parameter")
    )
    candidate_keys = candidate_keys.selectExpr(
        "pattern", "concat(substring_index(pattern, '?', 1), '?', parameter) AS option"
    )
    key_counts = skew_join(
        candidate_keys,
        candidate_keys.groupBy("option").agg(*aliased_columns(patterns="count(*)")),
        ["option"],
    )
    rarest_keys = key_counts.groupBy("pattern").agg(
        *aliased_columns(rarest="min(struct(patterns, option)).option")
    )
    return skew_join(intervals, rarest_keys, ["pattern"], "left").selectExpr(
        *intervals.columns,
        f"{required_params} AS required",
        "coalesce(rarest, pattern) AS filed_under",
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the intervals that share its index key, contain its ``moment`` and match its parameters.

    Intervals are first joined to the distinct days on which each key is looked up. This spreads a hot host's
    captures across days, and each capture joins only that day's intervals instead of the entry's full history.
    """
    candidates = candidates.selectExpr("*", f"{_epoch_day_sql('moment')} AS day")
    daily_intervals = skew_join(
        candidates.select("filed_under", "day").distinct(),
        broadcast_if_small(intervals),
        ["filed_under"],
    )
    daily_intervals = daily_intervals.filter(
        f"day >= {_epoch_day_sql('valid_from')} AND (valid_to IS NULL OR day <= {_epoch_day_sql('valid_to')})"
    )
    matches = skew_join(candidates, daily_intervals, ["filed_under", "day"]).filter(
        "size(array_except(required, parameters)) = 0"
    )
    return matches.filter(
        "moment >= valid_from AND (valid_to IS NULL OR moment < valid_to)"
    )


def _epoch_day_sql(timestamp_col: str) -> str:
    return epoch_day(f"unix_seconds({timestamp_col})")


def _candidate_patterns(max_labels: int) -> Column:
    """Return every ``filed_under`` key that could match a URL, with its ``labels`` and ``segments`` counts."""
    host, path = col("host"), col("path")
    host_labels = when(host.rlike(IP_ADDRESS_PATTERN), array(host)).otherwise(
        split(host, r"\.")
    )

    def build_candidate(
        num_labels: Column, num_segments: Column, *parameter: Column
    ) -> Column:
        host_and_path = concat_ws(
            "/",
            array_join(F.slice(host_labels, -num_labels, num_labels), "."),
            F.slice(path, 1, num_segments),
        )
        index_key = concat_ws("?", host_and_path, *parameter)
        return struct(
            index_key.alias("filed_under"),
            num_labels.alias("labels"),
            num_segments.alias("segments"),
        )

    def build_domain_candidates(num_labels: Column) -> Column:
        path_prefixes = transform(
            sequence(lit(0), size(path)),
            lambda num_segments: build_candidate(num_labels, num_segments),
        )
        return concat(
            path_prefixes,
            transform(
                "parameters",
                lambda parameter: build_candidate(num_labels, size(path), parameter),
            ),
        )

    return flatten(
        transform(
            sequence(lit(1), least(size(host_labels), lit(max_labels))),
            build_domain_candidates,
        )
    )
