"""Find and remove passages in training documents that overlap with a benchmark.

Each task processes its documents in shards of a few megabytes. It builds an FM-index over a shard's words and
searches it for every benchmark window (word n-gram), reading the benchmark from shared storage one block at a time.
The corpus is therefore read and indexed once and never shuffled, regardless of benchmark size. Words are compared
exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from ledgerloom.llm.columns import (
    expand_struct,
    select_exact_columns,
    isolate_input_columns,
)
from ledgerloom.llm.fm_index import FMIndex
from ledgerloom.llm.task_files import open_file
from ledgerloom.llm.words import NORMALIZING_TABLE, TokenizedTexts, split_words
from ledgerloom.llm.workers import map_text_batches, text_bytes
from ledgerloom.sources.scratch import materialize

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

SPANS_SCHEMA = (
    "array<struct<first_word long, end_word long, first_byte long, end_byte long>>"
)

# In a shard's index, symbol 1 terminates each document and word ids start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The windows of one benchmark block, each with its start offset in ``word_ids``, length and item index."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


@lru_cache(maxsize=2)
def _read_windows(uri: str, window_words: int) -> _BenchmarkWindows:
    with open_file(uri) as file:
        items = pq.ParquetFile(file).read(use_threads=False)
    words = split_words(
        to_bytes_list(items["text"].combine_chunks()), NORMALIZING_TABLE
    )
    lengths = np.minimum(words.counts, window_words)
    window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    item_indices = lengths_to_parent_indices(window_counts)
    return _BenchmarkWindows(
        words.vocabulary,
        words.ids,
        starts,
        lengths[item_indices],
        item_indices,
        items["item_id"].to_pylist(),
    )


@isolate_input_columns("text")
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag the word spans in each document's ``text`` that match a window of a benchmark item's ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Case (A-Z) and ASCII
    punctuation are ignored. Adds these columns, replacing any with the same names: ``n_words``; ``n_hit``;
    ``contaminated``; ``items``, the sorted distinct ``item_id`` values that matched, as strings; ``spans``, the merged
    ranges of matched words, with exclusive ends; and ``clean_text``, the text with those spans removed.

    The benchmark is written in blocks of about ``block_bytes``, and each worker caches two blocks at a time.

    Null and empty texts have no words, in either input. An item with a null id still matches but is omitted from
    ``items``. Each document row, including duplicates, is searched independently and in full; ``doc_id`` is not read.
    An empty benchmark matches nothing, and empty ``docs`` produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = write_benchmark_blocks(benchmark, block_bytes)
    matches = map_text_batches(
        docs.sparkSession,
        lambda texts: search_shard(texts, blocks, window_words),
        f"n_words long, spans {SPANS_SCHEMA}, items array<string>, remainder binary",
    )
    return docs.select("*", expand_struct(matches)).selectExpr(
        *docs.columns,
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit",
        "size(spans) > 0 AS contaminated",
        "items",
        "spans",
        "coalesce(string(remainder), text) AS clean_text",
    )


@isolate_input_columns("text")
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that ``find_contamination`` does not flag, with their columns unchanged.

    This is safer than using ``clean_text``, since a page that quotes a question often includes its answer too.
    """
    return (
        find_contamination(docs, benchmark, window_words)
        .filter("NOT contaminated")
        .select(*docs.columns)
    )


def write_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Write the benchmark items to files of roughly equal size and return their URIs."""
    items = select_exact_columns(benchmark, "item_id", "text").select(
        col("item_id").cast("string"), text_bytes().alias("text")
    )
    item_count, total_bytes = items.selectExpr(
        "count(*)", "coalesce(sum(length(text)), 0)"
    ).first()
    materialized = materialize(
        items.repartition(min(total_bytes // block_bytes, item_count) + 1)
    )
    return sorted(map(unquote, materialized.inputFiles()))


def search_shard(
    texts: list[bytes], blocks: Sequence[str], window_words: int
) -> pa.Array:
    """Index a shard of texts once and search it for the windows in each benchmark block."""
    words = split_words(texts, NORMALIZING_TABLE)
    text_offsets = lengths_to_offsets(words.counts + 1)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    hit_starts = hit_ends = np.empty(0, np.int64)
    matched_item_ids: list[set[str | None]] = [set() for _ in texts]
    for block in blocks:
        windows = _read_windows(block, window_words)
        matched_windows, row_ranges = _find_matching_windows(
            windows, index, words.vocabulary
        )

        # Identical windows share a row range, so deduplicate them into phrases and locate each phrase once.
        phrases, window_to_phrase = np.unique(
            np.column_stack([row_ranges, windows.lengths[matched_windows]]),
            axis=0,
            return_inverse=True,
        )
        hit_counts = phrases[:, 1] - phrases[:, 0]
        phrase_indices = lengths_to_parent_indices(hit_counts)
        starts = index.locate(concat_ranges(phrases[:, 0], hit_counts))
        hit_starts, hit_ends = _merge_intervals(
            np.append(hit_starts, starts),
            np.append(hit_ends, starts + phrases[phrase_indices, 2]),
        )

        text_phrases = pa.table(
            {
                "phrase": phrase_indices,
                "text": np.searchsorted(text_offsets, starts, side="right") - 1,
            }
        )
        for pair in _match_texts_to_items(
            text_phrases,
            pa.table(
                {
                    "phrase": window_to_phrase.ravel(),
                    "item": windows.items[matched_windows],
                }
            ),
        ):
            matched_item_ids[pair["text"]].add(windows.item_ids[pair["item"]])

    spans = _spans(words, text_offsets, hit_starts, hit_ends)
    item_id_lists = pa.array(
        [sorted(ids - {None}) for ids in matched_item_ids], pa.list_(pa.string())
    )
    columns = [
        pa.array(words.counts),
        spans,
        item_id_lists,
        _remove_spans(texts, spans),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "spans", "items", "remainder"]
    )


def _find_matching_windows(
    windows: _BenchmarkWindows, index: FMIndex, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and FM-index row ranges of the windows that occur in a shard.

    Windows containing an out-of-vocabulary (OOV) word are skipped without searching.
    """
    shard_word_ids = (
        pc.index_in(windows.vocabulary, value_set=vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
    )
    symbols = shard_word_ids[windows.word_ids] + _FIRST_WORD
    oov_prefix_sums = lengths_to_offsets(symbols == 0)
    candidates = np.flatnonzero(
        oov_prefix_sums[windows.starts]
        == oov_prefix_sums[windows.starts + windows.lengths]
    )
    row_ranges = index.search(
        symbols, windows.starts[candidates], windows.lengths[candidates]
    )
    has_match = row_ranges[:, 0] < row_ranges[:, 1]
    return candidates[has_match], row_ranges[has_match]


def _match_texts_to_items(
    text_phrases: pa.Table, item_phrases: pa.Table
) -> Iterable[dict]:
    """Join on ``phrase`` and return the distinct (``text``, ``item``) pairs."""

    def distinct(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    joined = distinct(text_phrases).join(
        distinct(item_phrases), "phrase", join_type="inner", use_threads=False
    )
    return distinct(joined.select(["text", "item"])).to_pylist()


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _spans(
    words: TokenizedTexts,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Convert shard-level intervals to a list of spans per text, with word and byte offsets relative to that text."""
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    fields = {
        "first_word": starts - text_offsets[text_indices],
        "end_word": ends - text_offsets[text_indices],
        "first_byte": words.extents[starts - text_indices, 0]
        - words.origins[text_indices],
        "end_byte": words.extents[ends - text_indices - 1, 1]
        - words.origins[text_indices],
    }
    list_offsets = np.searchsorted(starts, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    """Remove each text's spans. Texts without spans become null to avoid sending them back to the JVM unchanged."""

    def clean_text(text: bytes, text_spans: list[dict]) -> bytes:
        clean_ranges = zip(
            [0, *(span["end_byte"] for span in text_spans)],
            [*(span["first_byte"] for span in text_spans), len(text)],
        )
        return b"".join(text[start:end] for start, end in clean_ranges)

    cleaned = [
        clean_text(text, text_spans) if text_spans else None
        for text, text_spans in zip(texts, spans.to_pylist())
    ]
    return pa.array(cleaned, pa.binary())
