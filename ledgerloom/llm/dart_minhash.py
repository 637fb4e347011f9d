"""Weighted MinHash based on Christiani, "DartMinHash: fast sketching for weighted sets" (2020).

Each element has a (weight, rank) quarter plane in which hashing places pseudorandom points, or *darts*, at a density
of one per unit area. A dart hits a set if it lies within the weight of its element. Each dart is assigned to one
signature coordinate, which keeps the minimum rank. Two sets then match in a coordinate with probability equal to
their weighted Jaccard similarity, and k coordinates for n elements take O(n + k log k) time rather than O(nk).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    low_bits,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
)

# Even a small set generates over a thousand darts, so limit the number of sets sketched at a time.
SETS_PER_BATCH = 128

# Poisson(1) CDF scaled to uint64. The dart count of a unit-area cell is the number of entries below the cell's hash.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]) * 2.0**64
).astype(np.uint64)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of ``size`` ranks per set. Set i holds the hashes ``elements[offsets[i]:offsets[i + 1]]``.

    Every set must be non-empty, and all weights must be positive.
    """
    signatures = []
    for start in range(0, len(offsets) - 1, SETS_PER_BATCH):
        batch_offsets = offsets[start : start + SETS_PER_BATCH + 1]
        batch = slice(batch_offsets[0], batch_offsets[-1])
        signatures.append(
            _min_dart_ranks(
                elements[batch],
                weights[batch],
                lengths_to_parent_indices(np.diff(batch_offsets)),
                size,
            )
        )
    return np.concatenate(signatures)


def _min_dart_ranks(
    elements: np.ndarray, weights: np.ndarray, set_indices: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum dart rank for each set and signature coordinate.

    The initial rank limit is likely to fill every coordinate. Sets with an empty one are retried with double the limit.
    """
    total_weights = np.bincount(set_indices, weights)
    min_ranks = np.full((len(total_weights), size), np.inf)
    rank_limits = size * (math.log(size) + 2) / total_weights[set_indices]
    while len(elements):
        for element_indices, ranks, hashes in _generate_darts(
            elements, weights, rank_limits
        ):
            coordinates = ((hashes * size) >> 32).view(np.int64)
            np.minimum.at(
                min_ranks.ravel(),
                set_indices.take(element_indices) * size + coordinates,
                ranks,
            )
        retry_mask = np.isinf(min_ranks).any(axis=1)[set_indices]
        elements = elements[retry_mask]
        weights = weights[retry_mask]
        set_indices = set_indices[retry_mask]
        rank_limits = 2 * rank_limits[retry_mask]
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element indices, ranks and 32-bit hashes of the darts within each element's weight and rank limit.

    Both axes are split at 1, 3, 7, 15 and so on. Each resulting region is a grid of unit-area cells, which are
    shorter at high weights and narrower at high ranks, so that few generated darts are rejected.
    """
    for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
        weight_start = 2.0**weight_level - 1
        active = np.flatnonzero(weights > weight_start)
        for rank_level in range(math.ceil(math.log2(rank_limits[active].max() + 1))):
            rank_start = 2.0**rank_level - 1
            cell_height = 2.0 ** (rank_level - weight_level)
            active = active.compress(rank_limits.take(active) > rank_start)
            x_limits = (weights.take(active) - weight_start) * cell_height
            y_limits = (rank_limits.take(active) - rank_start) / cell_height
            column_counts = np.minimum(np.ceil(x_limits), 2**rank_level).astype(
                np.int64
            )
            cell_counts = column_counts * np.minimum(
                np.ceil(y_limits), 2**weight_level
            ).astype(np.int64)

            active_indices = lengths_to_parent_indices(cell_counts)
            row, column = np.divmod(
                concat_ranges(0, cell_counts), column_counts.take(active_indices)
            )
            cell_keys = (row << 32) | (column << 12) | (weight_level << 6 | rank_level)
            seeds = mix64(
                elements.take(active).take(active_indices)
                + cell_keys.view(np.uint64) * GOLDEN_GAMMA
            )

            dart_counts = np.searchsorted(_POISSON_CDF, seeds)
            cell_indices = lengths_to_parent_indices(dart_counts)
            first_hash = mix64(
                seeds.take(cell_indices)
                + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
            )
            second_hash = mix64(first_hash)
            active_indices = active_indices.take(cell_indices)
            y = row.take(cell_indices) + first_hash * 2.0**-64
            x = column.take(cell_indices) + second_hash * 2.0**-64
            hits = np.flatnonzero(
                (y < y_limits.take(active_indices))
                & (x < x_limits.take(active_indices))
            )
            yield active.take(active_indices.take(hits)), rank_start + y.take(
                hits
            ) * cell_height, low_bits(second_hash.take(hits), 32)
