from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.arrays import lengths_to_offsets, sort_with_indices
from ledgerloom.llm.decontamination import drop_contaminated, find_contamination
from ledgerloom.llm.fm_index import FMIndex, build_suffix_array
from ledgerloom.llm.workers import ship_library
from ledgerloom.sources.scratch import get_shared_folder
from tests.comparing import column, get_executed_plan, rows
from tests.llm.corpus import (
    LONG_TEXT,
    QUESTION,
    frame,
    generate_text,
    with_extra_columns,
)


@pytest.mark.parametrize(
    "length, alphabet", [(1, 1), (63, 1), (64, 2), (500, 3), (500, 300)]
)
def test_fm_index_locates_all_occurrences(length, alphabet):
    rng = random.Random(length)
    symbols = [*rng.choices(range(1, alphabet + 1), k=length - 1), alphabet]
    with_sentinel = [*symbols, 0]
    assert build_suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(length + 1), key=lambda start: with_sentinel[start:]
    )

    patterns = [
        rng.choices(range(alphabet + 1), k=rng.randint(1, 4)) for _ in range(30)
    ]
    patterns += [symbols[start : start + 10] for start in (0, length // 2, length - 1)]
    index = FMIndex(np.array(symbols))
    lengths = np.array([len(pattern) for pattern in patterns])
    for pattern, (low, high) in zip(
        patterns,
        index.search(
            np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
        ),
    ):
        expected = [
            start
            for start in range(length)
            if symbols[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("highest", [9, 1 << 62])
def test_sort_with_indices_handles_any_key_width(highest):
    keys, indices = sort_with_indices(np.array([highest, 3, highest, 0]))
    assert keys.tolist() == [0, 3, highest, highest] and indices.tolist() == [
        3,
        1,
        0,
        2,
    ]


@pytest.mark.parametrize("block_bytes", [1, 1000])
def test_overlapping_matches_are_merged_and_removed(spark, block_bytes):
    docs_df = frame(
        spark,
        [
            (1, "é: One two, THREE four five. Keep six"),
            (2, "one two"),
            (3, "three four"),
            (4, None),
        ],
    )
    benchmark_df = frame(
        spark,
        [(10, "one two three four"), (9, "three four five"), (8, "six")],
        "benchmark",
    )
    annotated_df = find_contamination(
        with_extra_columns(docs_df, "spans", "remainder"), benchmark_df, 3, block_bytes
    ).orderBy("doc_id")
    assert [
        (row.n_hit, row["items"], row.spans, row.clean_text, row.remainder)
        for row in annotated_df.collect()
    ] == [
        (
            6,
            ["10", "8", "9"],
            [(1, 6, 4, 28), (7, 8, 35, 38)],
            "é: . Keep ",
            "remainder",
        ),
        (0, [], [], "one two", "remainder"),
        (0, [], [], "three four", "remainder"),
        (0, [], [], None, "remainder"),
    ]


def test_text_longer_than_shard_is_fully_searched_without_shuffle(spark):
    docs_df = with_extra_columns(
        frame(spark, [(1, f"{LONG_TEXT * 11} {QUESTION}"), (2, "clean")]).coalesce(1),
        "contaminated",
    )
    clean_df = drop_contaminated(docs_df, frame(spark, [(1, QUESTION)], "benchmark"))
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and clean_df.columns == docs_df.columns
    )
    assert rows(clean_df, "doc_id", "contaminated") == [(2, "contaminated")]


def test_multi_block_benchmark_uses_single_pass_and_writes_only_benchmark(spark):
    words = ["one", "two", "three", "four", "five"]
    docs_df = frame(spark, [(1, " and ".join(words)), (2, "clean")])
    ship_library(spark)
    entries_before = set(get_shared_folder(spark).names())
    annotated_df = find_contamination(
        docs_df, frame(spark, list(enumerate(words)), "benchmark"), block_bytes=1
    )
    assert len(set(get_shared_folder(spark).names()) - entries_before) == 1
    assert rows(annotated_df, "doc_id", "n_hit", "size(items)") == [
        (1, 5, 5),
        (2, 0, 0),
    ]
    assert get_executed_plan(annotated_df).count("ArrowEvalPython") == 1


def test_shard_is_indexed_once_for_all_blocks(spark, monkeypatch):
    benchmark_df = frame(
        spark,
        [(item_id, generate_text(item_id, 12)) for item_id in range(9)],
        "benchmark",
    ).coalesce(1)
    blocks = decontamination.write_benchmark_blocks(benchmark_df, block_bytes=200)
    built_indexes = []
    monkeypatch.setattr(
        decontamination,
        "FMIndex",
        lambda symbols: built_indexes.append(FMIndex(symbols)) or built_indexes[-1],
    )
    (result,) = decontamination.search_shard(
        [" ".join(generate_text(item_id, 12) for item_id in range(9)).encode()],
        blocks,
        10,
    )
    assert (
        len(blocks) > 3
        and len(built_indexes) == 1
        and result["items"].as_py() == list("012345678")
    )


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        frame(spark, [(1, QUESTION), (2, "")]), frame(spark, [], "benchmark")
    )
    assert column(clean_df, "doc_id") == [1, 2]
