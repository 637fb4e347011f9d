"""An FM-index (Ferragina and Manzini, 2000) over a sequence of word ids, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    low_bits,
    run_start_mask,
    sort_with_indices,
)

# Every 16th position of the sequence is sampled.
SAMPLE_BITS = 4

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._words.take(positions >> 6) >> (positions & 63).view(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )

    def descend(self, positions: np.ndarray, is_one: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, a stable partition with all zeros before all ones."""
        ranks = self.rank(positions)
        return np.where(is_one, self.zeros + ranks, positions - ranks)


class FMIndex:
    """The Burrows-Wheeler transform (BWT) of a sequence of positive integers, with a sampled suffix array.

    The BWT is stored as a wavelet matrix with one bit vector per level, least significant bit first. This leaves the
    last level sorted by symbol, so descending from a row along a symbol's bits gives the symbol's rank at that row
    plus the number of smaller symbols. That is the LF mapping, one step of backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = low_bits(suffix_array, SAMPLE_BITS) == 0
        self._rows = len(terminated)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)
        self._levels = []
        bwt = terminated.take(suffix_array - 1)
        for level in range(int(terminated.max()).bit_length()):
            is_one = (bwt & (1 << level)) != 0
            self._levels.append(_RankBitVector(is_one))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows matching each phrase, given as a slice of ``symbols``.

        A 0 in ``symbols`` marks an out-of-vocabulary word. No symbol may exceed the largest one in the index.
        """
        row_ranges = np.tile(np.array([0, self._rows]), (len(starts), 1))
        active = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[
                (lengths[active] >= step)
                & (row_ranges[active, 0] < row_ranges[active, 1])
            ]
            symbol = symbols[starts[active] + lengths[active] - step, None]
            next_ranges = row_ranges[active]
            for level, bits in enumerate(self._levels):
                next_ranges = bits.descend(next_ranges, (symbol >> level) & 1)
            row_ranges[active] = np.where(symbol > 0, next_ranges, 0)
        return row_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the sequence by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(1 << SAMPLE_BITS):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    ranks = symbols.astype(np.int64)
    suffix_array = np.empty(len(symbols), np.int64)
    rows = suffixes = np.arange(len(symbols))
    rank_bits = max(len(symbols), int(symbols.max())).bit_length()
    prefix_length = 1
    while len(rows):
        keys, sort_order = sort_with_indices(
            (ranks.take(suffixes) << rank_bits)
            | ranks.take(suffixes + prefix_length, mode="clip")
        )
        suffix_array[rows] = suffixes = suffixes.take(sort_order)
        is_run_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        prefix_length = 2 * prefix_length
    return suffix_array
