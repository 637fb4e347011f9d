"""Quality rules with adaptive thresholds for each language and source.

German words are longer than English ones, and tabular sources contain more symbols than prose. Instead of fixed
cutoffs, documents are therefore checked against outlier thresholds (*Tukey fences*) set well outside the quartiles of
their own language and source. Unlike a percentile cutoff, fences reject nothing from a source that has no outliers.

Quartiles are estimated with DDSketches (Masson, Rim and Lee, 2019), which count values in equal-width buckets on a
logarithmic scale. A sketch is a few rows that can be persisted and merged with those of later crawls by summing counts.
The estimates are within ``RELATIVE_ERROR`` of the true quartiles and do not depend on partitioning or merge order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ledgerloom.functions.expressions import (
    case_when_label,
    aliased_columns,
    struct_expr,
    inline_structs,
)
from ledgerloom.llm.columns import (
    expand_struct,
    let,
    isolate_input_columns,
    text_or_empty,
)
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
ALL_CAPS_PATTERN = r"\p{Lu}{2,}"
WINDOW_WORDS = 3

# Documents that are too short to evaluate or mostly repetitive fail regardless of language or source.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

RELATIVE_ERROR = 0.001
IQR_MULTIPLIER = 4.0

# Ratio of a bucket's upper bound to its lower bound.
_BUCKET_GROWTH_SQL = f"{(1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)!r}D"


class QualitySignal(NamedTuple):
    """A ratio of counts. Most ratios are 0 in most documents, so the IQR is floored at ``least_spread``."""

    value: str
    least_spread: float
    two_sided: bool = False


COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_worded_lines",
    "n_shouts",
)
SIGNALS = {
    "symbols": QualitySignal("n_symbols / greatest(n_words, 1)", 0.04),
    "shouting": QualitySignal("n_shouts / greatest(n_words, 1)", 0.04),
    "repeated_words": QualitySignal("n_repeat_words / greatest(n_words, 1)", 0.08),
    "repeated_lines": QualitySignal("n_dup_lines / greatest(n_worded_lines, 1)", 0.125),
    "word_length": QualitySignal(
        "word_chars / greatest(n_words, 1)", 0.5, two_sided=True
    ),
}


@isolate_input_columns("text")
def measure(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full text, replacing columns with those names. A null text has zero counts.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an earlier line,
    ``n_repeat_words`` words in trigrams that occur more than once, and ``n_shouts`` runs of uppercase letters.
    """
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_worded_lines": size(lines),
            "n_shouts": regexp_count(text, lit(ALL_CAPS_PATTERN)),
        }
        return struct(
            *(count_exprs[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts_struct = let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )
    return docs.select("*", expand_struct(counts_struct))


def sketch_signals(measured: DataFrame) -> DataFrame:
    """Count ``documents`` with words per ``lang``, ``source``, ``signal`` and ``bucket``. Zero maps to a null bucket."""
    signal_values = inline_structs(
        struct_expr(signal=f"'{name}'", value=signal.value)
        for name, signal in SIGNALS.items()
    )
    return (
        measured.filter("n_words > 0")
        .selectExpr("lang", "source", signal_values)
        .groupBy(
            "lang",
            "source",
            "signal",
            *aliased_columns(bucket=f"ceil(log({_BUCKET_GROWTH_SQL}, value))"),
        )
        .agg(*aliased_columns(documents="count(*)"))
    )


def fit_outlier_thresholds(
    sketches: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``, ``iqr_multiplier`` interquartile ranges outside the quartiles.

    ``sketches`` may be a union of several ``sketch_signals`` results. Each group is fitted to its own documents,
    however few there are, so the only document in a group is never an outlier.
    """

    def quartile_sql(name: str, quartile: int) -> str:
        bucket_value = f"coalesce(2 * pow({_BUCKET_GROWTH_SQL}, bucket) / ({_BUCKET_GROWTH_SQL} + 1), 0D)"
        return f"min(IF(signal = '{name}' AND 4 * so_far >= {quartile} * total, {bucket_value}, NULL))"

    def thresholds_sql(name: str) -> str:
        q1 = quartile_sql(name, 1)
        q3 = quartile_sql(name, 3)
        margin = f"{iqr_multiplier:f}D * greatest({q3} - {q1}, {SIGNALS[name].least_spread}D)"
        return struct_expr(
            low=f"{q1} - {margin}" if SIGNALS[name].two_sided else "0D",
            high=f"{q3} + {margin}",
        )

    partition_by = "PARTITION BY lang, source, signal"
    rank_columns = aliased_columns(
        so_far=f"sum(documents) OVER ({partition_by} ORDER BY bucket)",
        total=f"sum(documents) OVER ({partition_by})",
    )
    return (
        sketches.groupBy("lang", "source", "signal", "bucket")
        .agg(*aliased_columns(documents="sum(documents)"))
        .select("*", *rank_columns)
        .groupBy("lang", "source")
        .agg(
            *aliased_columns(
                documents="max(total)",
                fences=struct_expr(**{name: thresholds_sql(name) for name in SIGNALS}),
            )
        )
    )


@isolate_input_columns("lang", "source", *COUNT_COLUMNS)
def judge(measured: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the rejection ``reason``, replacing columns with those names.

    If ``fences`` is omitted, thresholds are fitted to the input, which materializes it once, so drop unneeded
    columns first. Thresholds are inclusive. A null language or source is a regular grouping key, and a group
    without thresholds is checked against the base rule only. Null and empty texts fail the base rule. Duplicate
    rows are each counted and evaluated; ``doc_id`` is not read. Empty input returns an empty result.
    """
    if fences is None:
        measured = materialize(measured)
        fences = fit_outlier_thresholds(sketch_signals(measured))
    fences = materialize(fences.selectExpr("struct(lang, source) AS peers", "fences"))
    outlier_conditions = {
        name: f"{signal.value} NOT BETWEEN fences.{name}.low AND fences.{name}.high"
        for name, signal in SIGNALS.items()
    }
    keyed_df = measured.selectExpr(
        "*", "struct(lang, source) AS peers", f"{BASE_FAILURE_CONDITION} AS base_failed"
    )
    return (
        skew_join(keyed_df, broadcast_if_small(fences), ["peers"], "left")
        .selectExpr(
            "*",
            f"{case_when_label(base='base_failed', **outlier_conditions)} AS reason",
        )
        .selectExpr(
            *measured.columns, "base_failed", "reason IS NULL AS kept", "reason"
        )
    )


@isolate_input_columns("text", "lang", "source")
def drop_low_quality(docs: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Return the documents that pass ``judge``, with their columns unchanged."""
    return judge(measure(docs), fences).filter("kept").select(*docs.columns)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are sorted as integers, with a hash in the high bits and the position in the low bits. The few with a
    duplicate hash are sorted again by their words, so the count is exact despite hash collisions.
    """

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: key(entry).isin(
                    key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
                ),
            )

        return let(sort_array(entries), keep_adjacent_duplicates)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    first_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    hashed_ngrams = transform(
        first_words,
        lambda _, start: shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start),
    )
    candidates = find_duplicates(hashed_ngrams, lambda entry: shiftright(entry, 32))
    candidate_starts = transform(
        candidates, lambda entry: entry.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    candidate_ngrams = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        ),
    )
    repeated_ngrams = find_duplicates(candidate_ngrams, lambda entry: entry["words"])
    covered_positions = transform(
        repeated_ngrams,
        lambda entry: array(
            *(entry["start"] + offset for offset in range(WINDOW_WORDS))
        ),
    )
    return size(array_distinct(flatten(covered_positions)))
