"""Exact nearest-centroid assignment with pruning, after Newling and Fleuret, "Fast k-means with accurate bounds".

Each point stores an upper bound on the distance to its centroid, a lower bound for each group of other centroids, and
the round in which each bound was computed. A bound is loosened by the centroids' net displacement since that round:
the norm of the sum of their moves ("ns"). This never exceeds the sum of the norms, and is far smaller for a centroid
that oscillates. Points and centroids are integers, and every distance that determines an assignment is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from ledgerloom.llm.arrays import lengths_to_parent_indices

# Bounds are stored as 32-bit floats. Widening them by this fraction absorbs that and all other rounding error.
_BOUND_TOLERANCE = 1e-6


class CentroidHistory:
    """The current ``centroids`` and their displacements from their positions in every round so far."""

    def __init__(self, rounds: Sequence[np.ndarray], groups: int) -> None:
        self.now = len(rounds) - 1
        self.centroids = rounds[-1]
        groups = min(groups, len(self.centroids))
        self.group_edges = np.arange(groups + 1) * len(self.centroids) // groups
        deltas = (np.array(rounds, object) - self.centroids.astype(object)).astype(
            float
        )
        self.displacements = np.linalg.norm(deltas, axis=2) * (1 + _BOUND_TOLERANCE)
        self.group_displacements = np.maximum.reduceat(
            self.displacements, self.group_edges[:-1], axis=1
        )
        bound_fields = [("value", "<f4"), ("round", "<u2")]
        self.bounds_type = np.dtype(
            [
                ("cluster", "<i4"),
                ("upper", bound_fields),
                ("lower", bound_fields, (groups,)),
            ]
        )

    def no_bounds(self, num_points: int) -> np.ndarray:
        """Return initial bounds (upper infinite, lower zero) for points not yet assigned to a centroid."""
        bounds = np.zeros(num_points, self.bounds_type)
        bounds["upper"]["value"] = np.inf
        return bounds

    def reassign(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Assign each point to its nearest centroid, updating ``bounds`` in place. Ties go to the lowest index.

        Returns the number of distances computed for each point.
        """
        cluster = bounds["cluster"]
        upper = bounds["upper"]
        lower = bounds["lower"]
        lower_bounds = (
            lower["value"]
            - self.group_displacements[lower["round"], np.arange(lower.shape[1])]
        )
        upper_bounds = upper["value"] + self.displacements[upper["round"], cluster]

        # Tightening the upper bound costs one distance computation and often avoids a rescan.
        is_ambiguous = lower_bounds.min(axis=1) <= upper_bounds
        upper_bounds[is_ambiguous] = _float_sqrt(
            self.own_distances(points[is_ambiguous], cluster[is_ambiguous])
        ) * (1 + _BOUND_TOLERANCE)
        upper["value"][is_ambiguous], upper["round"][is_ambiguous] = (
            upper_bounds[is_ambiguous],
            self.now,
        )

        rescan_mask = lower_bounds <= upper_bounds[:, None]
        rescan_rows = np.flatnonzero(rescan_mask.any(axis=1))
        # The lower bound for a point's own group excludes its centroid, so reassigning the point invalidates it.
        rescan_mask[
            rescan_rows,
            lengths_to_parent_indices(np.diff(self.group_edges))[cluster[rescan_rows]],
        ] = True
        bounds[rescan_rows] = self._rescan(
            points[rescan_rows], bounds[rescan_rows], rescan_mask[rescan_rows]
        )
        return is_ambiguous + rescan_mask @ np.diff(self.group_edges)

    def own_distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centroid."""
        points, centroids = _cast_to_exact_dtype(points, self.centroids)
        return ((points - centroids[clusters]) ** 2).sum(axis=1)

    def _rescan(
        self, points: np.ndarray, bounds: np.ndarray, rescan_mask: np.ndarray
    ) -> np.ndarray:
        """Recompute each point's bounds from exact distances to all centroids in the groups set in ``rescan_mask``."""
        points, centroids = _cast_to_exact_dtype(points, self.centroids)
        point_sq_norms = (points**2).sum(axis=1)
        centroid_sq_norms = (centroids**2).sum(axis=1)
        sq_distances = np.full((len(points), len(centroids)), np.inf, points.dtype)
        for rows, (start, end) in zip(rescan_mask.T, pairwise(self.group_edges)):
            dot_products = points[rows] @ centroids[start:end].T
            sq_distances[rows, start:end] = (
                point_sq_norms[rows, None]
                - 2 * dot_products
                + centroid_sq_norms[start:end]
            )

        nearest = np.arange(len(points)), sq_distances.argmin(axis=1)
        bounds["cluster"], bounds["upper"]["round"] = nearest[1], self.now
        bounds["upper"]["value"] = _float_sqrt(sq_distances[nearest]) * (
            1 + _BOUND_TOLERANCE
        )
        sq_distances[nearest] = np.inf
        lower_bounds = _float_sqrt(
            np.minimum.reduceat(sq_distances, self.group_edges[:-1], axis=1)
        ) * (1 - _BOUND_TOLERANCE)
        bounds["lower"]["value"][rescan_mask], bounds["lower"]["round"][rescan_mask] = (
            lower_bounds[rescan_mask],
            self.now,
        )
        return bounds


def cluster_sums(
    points: np.ndarray, clusters: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the exact sum of the points in each cluster, as Python integers."""
    order = np.argsort(clusters, kind="stable")
    nonempty_clusters, starts = np.unique(clusters[order], return_index=True)
    fits_int64 = _max_abs(points) * len(points) < 2**63
    sums = np.zeros((num_clusters, points.shape[1]), object)
    sums[nonempty_clusters] = np.add.reduceat(
        points[order].astype(np.int64 if fits_int64 else object), starts
    ).astype(object)
    return sums


def _cast_to_exact_dtype(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to float64 for speed, or to Python integers if a squared distance could lose precision."""
    fits_float64 = (
        points.shape[1] * (_max_abs(points) + _max_abs(centroids)) ** 2 < 2**53
    )
    return points.astype(float if fits_float64 else object), centroids.astype(
        float if fits_float64 else object
    )


def _max_abs(values: np.ndarray) -> int:
    return max(-int(values.min(initial=0)), int(values.max(initial=0)))


def _float_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(values.astype(float))
