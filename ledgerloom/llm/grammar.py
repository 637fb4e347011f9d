"""Re-Pair grammar compression of token ids, after Larsson and Moffat, "Off-line dictionary-based compression" (2000).

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. Non-overlapping pairs can be replaced
independently, so each pass here replaces every pair that is more frequent than the two pairs overlapping it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    low_bits,
    run_start_mask,
    concat_ranges,
    run_lengths,
    sort_with_indices,
)

# A rule costs about three symbols of storage and saves one symbol per occurrence.
MIN_PAIR_FREQUENCY = 4
MIN_GAIN = 0.02


class Grammar(NamedTuple):
    """A Re-Pair grammar. The lowest symbols map to the token ids in ``terminals``, the rest to the pairs in ``rules``.

    ``lengths`` holds the number of token ids that each symbol expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode a symbol sequence into token ids. Each distinct symbol is expanded once and then copied."""
        is_used = np.bincount(symbols, minlength=len(self.lengths)) > 0
        offsets = lengths_to_offsets(self.lengths * is_used)
        expansions = np.empty(offsets[-1], self.terminals.dtype)
        pending = np.flatnonzero(is_used)
        positions = offsets.take(pending)
        while len(pending):
            is_terminal = pending < len(self.terminals)
            expansions[positions[is_terminal]] = self.terminals.take(
                pending[is_terminal]
            )
            positions, (left, right) = (
                positions[~is_terminal],
                self.rules[pending[~is_terminal] - len(self.terminals)].T,
            )
            pending = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return expansions.take(
            concat_ranges(offsets.take(symbols), self.lengths.take(symbols))
        )


def compress(ids: np.ndarray, min_gain: float = MIN_GAIN) -> tuple[Grammar, np.ndarray]:
    """Compress token ids into a grammar and the symbol sequence that expands back to them.

    Stops after the first pass that shortens the sequence by a fraction of at most ``min_gain``. With 0, passes
    continue until no pair qualifies.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(terminals), np.int64)
    while len(symbols) > 1:
        previous_length = len(symbols)
        symbols, pairs = _replace_frequent_pairs(symbols, len(lengths))
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if len(symbols) >= (1 - min_gain) * previous_length:
            break
    return Grammar(terminals, rules, lengths), symbols


def _replace_frequent_pairs(
    symbols: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the selected pairs that meet the minimum frequency; return the new sequence and the new rules."""
    symbol_bits = next_symbol.bit_length()
    positions = _select_pair_positions(symbols, seed=next_symbol)
    pairs, order = sort_with_indices(
        (symbols.take(positions).astype(np.int64) << symbol_bits)
        | symbols[1:].take(positions)
    )
    is_run_start = run_start_mask(pairs)
    counts = run_lengths(is_run_start)
    is_frequent = counts >= MIN_PAIR_FREQUENCY
    positions = positions.take(order.compress(np.repeat(is_frequent, counts)))
    pairs = pairs.compress(is_run_start).compress(is_frequent)

    symbols[positions] = np.repeat(
        np.arange(len(pairs), dtype=np.int32) + next_symbol,
        counts.compress(is_frequent),
    )
    symbols[1:][positions] = -1
    return symbols.compress(symbols >= 0), np.stack(
        [pairs >> symbol_bits, low_bits(pairs, symbol_bits)], axis=1
    )


def _select_pair_positions(symbols: np.ndarray, seed: int) -> np.ndarray:
    """Return the start positions of pairs that meet the minimum frequency and outrank both overlapping pairs.

    Pairs are counted by hash. At worst, a collision selects a pair that later proves too infrequent to replace.
    """
    slot_bits = min(len(symbols).bit_length() + 2, 19)
    multiplier = np.uint32(((int(GOLDEN_GAMMA) * seed) >> 24) & 0xFFFFFFFF | 1)
    unsigned = symbols.view(np.uint32)
    hashes = (unsigned[:-1] * multiplier + unsigned[1:]) * np.uint32(GOLDEN_GAMMA >> 32)
    slots = (hashes >> (32 - slot_bits)).astype(np.intp)
    counts = np.minimum(np.bincount(slots), 0xFFFFF)
    slot_priorities = ((counts << 12) | low_bits(np.arange(len(counts)), 12)).astype(
        np.uint32
    )
    padded_priorities = np.zeros(len(symbols) + 1, np.uint32)
    slot_priorities.take(slots, out=padded_priorities[1:-1], mode="clip")

    # All pairs in a run of one repeated symbol have equal priority, so break the tie by dropping every second pair.
    tied = np.flatnonzero(padded_priorities[1:] == padded_priorities[:-1]) + 1
    index_in_run = concat_ranges(
        0, run_lengths(run_start_mask(tied - np.arange(len(tied))))
    )
    padded_priorities[tied[index_in_run % 2 == 0]] = 0
    priorities = padded_priorities[1:-1]
    return np.flatnonzero(
        (priorities > padded_priorities[:-2])
        & (priorities > padded_priorities[2:])
        & (priorities >= MIN_PAIR_FREQUENCY << 12)
    )
