"""Compare full query results with brute-force reference implementations in pure Python."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from tests.llm.chats import sha256
from tests.llm.corpus import split_normalised_words, to_multiset


@pytest.fixture(params=["sample_root", "odd_root"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def read_key_text_pairs(
    root: str, table_name: str, key_col: str, text_col: str = "text"
) -> list[tuple]:
    return [
        (row[key_col], row[text_col] or "")
        for row in pq.read_table(f"{root}/{table_name}.parquet").to_pylist()
    ]


def test_line_dedup(spark, root):
    def normalise_line(line: str) -> bytes:
        return line.encode().strip().lower()

    docs = [
        (doc_id, text.split("\n"))
        for doc_id, text in read_key_text_pairs(root, "documents", "doc_id")
    ]
    doc_frequencies = Counter(
        line for _, lines in docs for line in set(map(normalise_line, lines)) if line
    )
    expected = Counter()
    for doc_id, lines in docs:
        retained_lines = [
            line for line in lines if doc_frequencies[normalise_line(line)] < 10
        ]
        expected[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            sha256("\n".join(retained_lines)),
        ] += 1
    assert to_multiset(queries.dedup_lines(spark, root)) == expected


def test_archived_pages(spark, root):
    first_id_by_html, expected = {}, Counter()
    for page_id, html in sorted(
        read_key_text_pairs(root, "pages", "page_id", "html"),
        key=lambda page: (page[0] is None, page[0]),
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected[
            page_id,
            len(html.encode()),
            digest,
            "revisit" if html in first_id_by_html else "response",
            first_id_by_html.get(html),
        ] += 1
        first_id_by_html.setdefault(html, page_id)
    assert (
        Counter(tuple(row)[:5] for row in queries.archived_pages(spark, root).collect())
        == expected
    )


def test_benchmark_overlap(spark, root):
    item_ids_by_ngram = defaultdict(set)
    expected = Counter()
    for item_id, text in read_key_text_pairs(root, "benchmark", "item_id"):
        words = split_normalised_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in read_key_text_pairs(root, "documents", "doc_id"):
        words, matched_positions, matched_items = (
            split_normalised_words(text),
            set(),
            set(),
        )
        for start, end in (
            (start, start + length)
            for length in ngram_lengths
            for start in range(len(words) - length + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                matched_positions.update(range(start, end))
                matched_items.update(map(str, item_ids - {None}))
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_items),
            sha256(",".join(sorted(matched_items))),
            bool(matched_positions),
        ] += 1
    assert to_multiset(queries.benchmark_overlap(spark, root)) == expected
