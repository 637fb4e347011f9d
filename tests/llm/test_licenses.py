from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.license_templates import TEMPLATES, LicenseTemplate
from ledgerloom.llm.licenses import MAX_GAP_WORDS, scan_licenses
from ledgerloom.llm.tables import read_table
from tests.llm.corpus import (
    split_normalised_words,
    frame,
    generate_text,
    to_multiset,
    with_extra_columns,
)


def reference_labels(docs: list) -> Counter:
    """Compute the expected label rows by matching every template at every position of every document."""
    tokenized_docs = [split_normalised_words(doc.text) for doc in docs]
    doc_frequencies = Counter(word for words in tokenized_docs for word in set(words))
    expected = Counter()

    def sum_idf(words: list[str]) -> float:
        return sum(
            math.log(1 + (len(docs) + 1) / (doc_frequencies[word] + 1))
            for word in words
        )

    def score_match(
        template_words: list[tuple], word_by_pos: dict[int, str], start: int
    ) -> float | None:
        parts, matched_weight = defaultdict(list), 0
        for offset, (word, mandatory, part) in enumerate(template_words):
            parts[part].append((start + offset, word, mandatory))
        for part, entries in parts.items():
            key_phrase = [(pos, word) for pos, word, mandatory in entries if mandatory]
            first_phrase_end = max(
                pos + 1 for pos, _, mandatory in parts[0] if mandatory
            )
            shifts = (
                range(first_phrase_end - key_phrase[0][0], MAX_GAP_WORDS + 1)
                if part
                else [0]
            )
            shifts = [
                shift
                for shift in shifts
                if all(word_by_pos.get(pos + shift) == word for pos, word in key_phrase)
            ]
            if not shifts:
                return None
            matched_weight += max(
                sum_idf(
                    [
                        word
                        for pos, word, _ in entries
                        if word_by_pos.get(pos + shift) == word
                    ]
                )
                for shift in shifts
            )
        return matched_weight / sum_idf([word for word, *_ in template_words])

    tokenized_templates = [(template, template.words()) for template in TEMPLATES]
    for doc, words in zip(docs, tokenized_docs):
        word_by_pos, vocabulary, notices = dict(enumerate(words)), set(words), []
        for template, template_words in tokenized_templates:
            if all(
                word in vocabulary for word, mandatory, _ in template_words if mandatory
            ):
                notices += [
                    (start, template, score_match(template_words, word_by_pos, start))
                    for start in range(-len(template_words), len(words))
                ]
        notices = [notice for notice in notices if notice[2]]
        base_notices = [notice for notice in notices if notice[1].base]
        starts = [start for start, _, _ in base_notices]
        labels = (
            ",".join(sorted({template.label for _, template, _ in group}))
            for group in (base_notices, notices)
        )
        best_score = round(max((score for _, _, score in notices), default=0), 9)
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        expected[
            doc.doc_id,
            len(words),
            len(base_notices),
            first_start,
            last_start,
            *labels,
            best_score,
        ] += 1
    return expected


@pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
def test_indexed_scan_matches_brute_force(spark, request, tables):
    root = request.getfixturevalue(tables)
    actual_df = queries.license_labels(spark, root)
    expected = reference_labels(read_table(spark, root, "documents").collect())
    assert (
        to_multiset(actual_df.selectExpr(*actual_df.columns[:-1], "round(score, 9)"))
        == expected
    )


def test_fuzzy_match_requires_exact_key_phrases(spark):
    templates = [
        LicenseTemplate("toy", "shared under the [Toy Licence] as of [version 2]"),
        LicenseTemplate("echo", "[la la]"),
    ]
    texts = [
        f"{generate_text(1, 7)} Shared under the TOY licence, as of version 2.",
        "under the toy licence as of version 2",
        "shared under the toy licence as of version 3",
        "shared under the toy licence (new) as of version 2",
        "la la la",
        "toy licence version 2",
        "toy licence, and then a good many other words, version 2",
    ]
    scanned_df = scan_licenses(
        with_extra_columns(frame(spark, enumerate(texts)), "outline", "number", "Text"),
        templates,
    )
    notices = {
        row.doc_id: [
            (notice.start, notice.label, notice.score == 1) for notice in row.notices
        ]
        for row in scanned_df.collect()
    }
    overlapping = [(0, "echo", True), (1, "echo", True)]
    full_match = [(0, "toy", True)]
    partial_match = [(0, "toy", False)]
    assert notices == {
        0: [(7, "toy", True)],
        1: partial_match,
        2: [],
        3: full_match,
        4: overlapping,
        5: partial_match,
        6: [],
    }


def test_common_notices_are_labelled_despite_high_document_frequency(spark):
    expected = {
        "Licensed under the Apache License 2.0": {"apache-2.0"},
        "SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "MIT Licence": {"mit"},
        "MIT License Copyright (c) 2020 Somebody": {"mit"},
        "the GNU General Public License (GPL), version 2": {"gpl", "gpl-2.0"},
        "GNU Lesser General Public Licence version 2.1": {"lgpl", "lgpl-2.1"},
        "CC BY-NC-SA 4.0": {"cc-by", "cc-by-nc", "cc-by-nc-sa"},
        "An Apache helicopter needs a license, version 2.0": set(),
    }
    texts = [*expected, *["MIT License"] * 50]
    labels = {
        row.doc_id: {notice.label for notice in row.notices}
        for row in scan_licenses(frame(spark, enumerate(texts))).collect()
    }
    assert {text: labels[doc_id] for doc_id, text in enumerate(expected)} == expected


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        LicenseTemplate("vague", "some rights").words()
