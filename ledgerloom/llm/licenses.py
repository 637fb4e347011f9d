"""License notice detection using a positional index of each template's rarest words.

Each text is scanned once to build an *outline*, which keeps template words at their positions and blanks all others.
The outlines provide each template word's inverse document frequency (IDF). A template is indexed by its *anchors*,
the few words of its first key phrase that are rarest in the corpus, so words like "the" are never looked up. Wherever
all anchors occur at the expected relative offsets, the full template is matched against the outline. Every notice
must contain all of its anchors, so the index produces no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    explode,
    forall,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.columns import (
    ascii_lower,
    expand_struct,
    let,
    select_exact_columns,
    text_or_empty,
)
from ledgerloom.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from ledgerloom.sources.scratch import materialize

ANCHORS_PER_TEMPLATE = 3

# A later key phrase may start anywhere from the end of the first to this many words past its offset in the template.
MAX_GAP_WORDS = 4


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and its license ``notices``, sorted by start position.

    Each notice has a ``start`` (0-based word offset), a ``label``, its template's ``base`` flag, and a ``score``: the
    IDF-weighted fraction of the template's words found at their expected positions relative to the key phrases.
    A match requires all key phrases and nothing else, so other documents can affect its score but never its label.
    Notices may overlap, and all are returned. Case (A-Z) and ASCII punctuation are ignored.

    Null and empty texts have no words; other texts are scanned in full. Each row is a separate document, even if it is
    a duplicate or its ``doc_id`` is null. Other columns are not read. Empty input gives empty output. Everything that
    is broadcast without a size check is bounded by the number of template words.
    """
    vocabulary = sorted(
        {word for template in templates for word, *_ in template.words()}
    )
    outlines = materialize(
        _build_outlines(select_exact_columns(docs, "doc_id", "text"), vocabulary)
    )
    candidates = _find_candidates(
        outlines, materialize(_build_postings(outlines, templates))
    )

    def match_notices(words: Column) -> Column:
        scored = transform(
            "candidates", lambda candidate: _score_candidate(words, candidate)
        )
        return sort_array(F.filter(scored, lambda notice: notice["score"].isNotNull()))

    notices = when(
        isnotnull("candidates"), let(_split_outline(), match_notices)
    ).otherwise(array())
    return outlines.join(candidates, "number", "left").select(
        "doc_id", "n_words", notices.alias("notices")
    )


def _split_outline() -> Column:
    return split("outline", " ")


def _build_outlines(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    def to_outline(words: Column) -> Column:
        masked_words = transform(
            words, lambda word: when(word.isin(*vocabulary), word).otherwise("")
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            array_join(masked_words, " ").alias("outline"),
        )

    all_words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    outlines = docs.select("doc_id", expand_struct(let(all_words, to_outline)))
    return outlines.withColumn("number", monotonically_increasing_id())


def _build_postings(
    outlines: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per word of each template, with its ``offset`` in the template, ``idf`` and ``anchor`` flag."""
    rows = [
        dict(
            template=template_id,
            label=template.label,
            base=template.base,
            offset=offset,
        )
        | dict(word=word, mandatory=mandatory, part=part)
        for template_id, template in enumerate(templates)
        for offset, (word, mandatory, part) in enumerate(template.words())
    ]
    fields = "template int, label string, base boolean, offset int, word string, mandatory boolean, part int"
    schema = f"array<struct<{fields}>>"
    template_words = outlines.sparkSession.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )
    doc_words = outlines.select(
        explode(array_distinct(split("outline", " +"))).alias("word")
    )
    doc_frequencies = doc_words.groupBy("word").agg(
        *aliased_columns(documents="count(*)")
    )
    idf_rank = "row_number() OVER (PARTITION BY template ORDER BY mandatory DESC, part, idf DESC, offset)"
    return (
        template_words.join(broadcast(doc_frequencies), "word", "left")
        .selectExpr(
            *template_words.columns,
            f"ln(1 + {outlines.count() + 1:d} / (coalesce(documents, 0) + 1)) AS idf",
        )
        .selectExpr(
            "*",
            f"mandatory AND part = 0 AND {idf_rank} <= {ANCHORS_PER_TEMPLATE} AS anchor",
        )
    )


def _find_candidates(outlines: DataFrame, postings: DataFrame) -> DataFrame:
    """Collect, per document, the templates and start offsets where all anchors match. Documents with none are omitted."""
    templates = postings.groupBy("template", "label", "base").agg(
        *aliased_columns(
            anchors="count_if(anchor)",
            first_end="max(IF(mandatory AND part = 0, offset + 1, NULL))",
        ),
        *aliased_columns(
            words="sort_array(collect_list(struct(offset, word, mandatory, part, idf)))"
        ),
    )
    return (
        outlines.select("number", posexplode(_split_outline()).alias("place", "word"))
        .filter("word <> ''")
        .join(broadcast(postings.filter("anchor")), "word")
        .groupBy("number", "template", *aliased_columns(start="place - offset"))
        .agg(*aliased_columns(anchors="count(*)"))
        .join(broadcast(templates), ["template", "anchors"])
        .groupBy("number")
        .agg(
            *aliased_columns(
                candidates="collect_list(struct(start, label, base, first_end, words))"
            )
        )
    )


def _score_candidate(words: Column, candidate: Column) -> Column:
    """Score a candidate against a document's words. The score is null if a key phrase is missing."""

    def sum_idf(entries: Column) -> Column:
        return aggregate(entries, lit(0.0), lambda acc, entry: acc + entry["idf"])

    def score_at_shift(entries: Column, shift: Column) -> Column:
        def is_match(expected: Column) -> Column:
            return get(
                words, candidate["start"] + expected["offset"] + shift
            ).eqNullSafe(expected["word"])

        has_key_phrase = forall(
            entries, lambda expected: is_match(expected) | ~expected["mandatory"]
        )
        return when(has_key_phrase, sum_idf(F.filter(entries, is_match)))

    def score_part(entries: Column) -> Column:
        phrase_start = F.filter(entries, lambda entry: entry["mandatory"])[0]["offset"]
        later_part_shifts = sequence(
            candidate["first_end"] - phrase_start, lit(MAX_GAP_WORDS)
        )
        shifts = when(entries[0]["part"] == 0, array(lit(0))).otherwise(
            later_part_shifts
        )
        return array_max(
            transform(shifts, lambda shift: score_at_shift(entries, shift))
        )

    def add_part_score(acc: Column, part: Column) -> Column:
        return acc + let(
            F.filter(candidate["words"], lambda entry: entry["part"] == part),
            score_part,
        )

    matched_idf = aggregate(
        array_distinct(candidate["words"]["part"]), lit(0.0), add_part_score
    )
    score = F.round(matched_idf / sum_idf(candidate["words"]), 12)
    return struct(
        greatest(candidate["start"], lit(0)).cast("long").alias("start"),
        candidate["label"].alias("label"),
        candidate["base"].alias("base"),
        score.alias("score"),
    )
