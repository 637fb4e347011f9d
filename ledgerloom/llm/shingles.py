"""Represent texts as multisets of word shingles and compute their exact weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    low_bits,
    mix64,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    run_lengths,
)
from ledgerloom.llm.words import NORMALIZING_TABLE, split_words

MAX_MATRIX_CELLS = 1 << 22


class Shingles(NamedTuple):
    """Shingles in CSR layout: text i has the distinct ``hashes[bounds[i]:bounds[i + 1]]``, with frequencies in ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the number of shingles in each text, including duplicates."""
        return np.add.reduceat(self.counts, self.bounds[:-1])

    def elements(self) -> np.ndarray:
        """Expand the multisets into concatenated plain sets, with a distinct element for each occurrence of a shingle."""
        return mix64(
            np.repeat(self.hashes, self.counts)
            + concat_ranges(0, self.counts).view(np.uint64)
        ).view(np.int64)


def compute_shingles(texts: Sequence[bytes], size: int) -> Shingles:
    """Hash every n-gram of ``size`` normalized words.

    A shorter text yields one shingle, and a text without words is hashed from its raw bytes.
    """
    words = split_words(texts, NORMALIZING_TABLE)
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = (
        words.vocabulary_hashes().take(words.ids)
    )
    for text_index in np.flatnonzero(words.counts == 0):
        padded_hashes[padded_offsets[text_index]] = xxhash.xxh3_64_intdigest(
            texts[text_index]
        )

    rolling_hashes = padded_hashes
    for step in range(1, size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded_hashes[step:]
    totals = np.diff(padded_offsets) - size + 1
    hashes = mix64(rolling_hashes.take(concat_ranges(padded_offsets[:-1], totals)))
    bounds = lengths_to_offsets(totals)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[bounds[:-1]] = True
    return Shingles(
        hashes.compress(is_run_start),
        run_lengths(is_run_start),
        np.searchsorted(np.flatnonzero(is_run_start), bounds),
    )


def weighted_jaccard_matrix(shingles: Shingles) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarities: the sum of minimum counts over the sum of maximum counts.

    Intersections are computed as a product of binary matrices, which only need columns for elements in multiple texts.
    """
    totals = shingles.totals()
    num_texts = len(totals)
    text_bits = len(totals).bit_length()
    entries = np.sort(
        (shingles.elements() << text_bits) | lengths_to_parent_indices(totals)
    )
    doc_freqs = run_lengths(run_start_mask(entries >> text_bits))
    row_indices = low_bits(
        entries.compress(np.repeat(doc_freqs > 1, doc_freqs)), text_bits
    )
    doc_freqs = doc_freqs[doc_freqs > 1]

    overlap = np.zeros((num_texts, num_texts))
    block_width = MAX_MATRIX_CELLS // num_texts
    bounds = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), block_width):
        block_freqs = doc_freqs[start : start + block_width]
        incidence = np.zeros((num_texts, len(block_freqs)), np.float32)
        incidence[
            row_indices[bounds[start] : bounds[start + len(block_freqs)]],
            lengths_to_parent_indices(block_freqs),
        ] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, totals)
    union_sizes = np.add.outer(totals.astype(float), totals)
    union_sizes -= overlap
    overlap /= union_sizes
    return overlap
