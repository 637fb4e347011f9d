"""K-means over all embeddings, using integer arithmetic so that results do not depend on partitioning.

Each round is a single pass with no shuffle: every task assigns its vectors to their nearest centroids, using
``ns_bounds`` to skip most distance computations, and writes the vectors and their bounds to the shared folder. A failed
task is recomputed from the previous round's files. Only one partial sum per task and cluster is aggregated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import build_binary_array, get_binary_buffers
from ledgerloom.llm.columns import select_exact_columns
from ledgerloom.llm.ns_bounds import CentroidHistory, cluster_sums
from ledgerloom.llm.workers import ship_library
from ledgerloom.sources.scratch import ScratchScope, materialize

# Approximate number of distances a task holds in memory at once.
DISTANCES_PER_BLOCK = 1 << 21

# Each task also writes one row per cluster whose ``total`` holds the sum of its vectors followed by their count.
_STATE_COLUMN_TYPES = dict(
    bounds="binary",
    cluster="int",
    distance="long",
    evaluations="long",
    total="array<decimal(38, 0)>",
)


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings. Each component x is quantized to the integer ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each vector stores
    ``bound_groups`` lower bounds of six bytes each. More bounds skip more distance computations but do not affect
    the result.
    """

    clusters: int
    dimensions: int
    rounds: int = 5
    scale: int = 256
    seed: int = 0
    bound_groups: int = 40

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions, self.scale, self.bound_groups) < 1
            or not 0 <= self.rounds < 2**16
        ):
            raise ValueError("sizes must be positive, and rounds between 0 and 65,535")


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has one row per vector: ``vec_id``, ``cluster``, squared ``distance`` and the total number of distance
    ``evaluations``. ``clusters`` has one row per ``cluster``: ``centroid``, ``size`` and ``inertia``.
    """

    members: DataFrame
    clusters: DataFrame

    def described_members(self) -> DataFrame:
        """Return the members with their cluster's inertia, the total inertia and a hash of their centroid."""
        total_inertia = "IF(count(inertia) OVER () = count(*) OVER (), try_sum(inertia) OVER (), NULL)"
        metrics = aliased_columns(
            cluster_inertia="inertia",
            inertia=total_inertia,
            centroid_sha256="sha2(array_join(centroid, ','), 256)",
        )
        # Safe to broadcast: there is one row per cluster, and the caller controls the cluster count.
        enriched_df = self.members.join(
            broadcast(self.clusters.select("cluster", *metrics)), "cluster"
        )
        return enriched_df.select(
            "vec_id",
            "cluster",
            "distance",
            "cluster_inertia",
            "inertia",
            "centroid_sha256",
        )


def cluster_embeddings(
    df: DataFrame, config: KMeansConfig, initial_df: DataFrame | None = None
) -> ClusteringResult:
    """Cluster the ``embedding`` column by squared Euclidean distance. Ties go to the lowest cluster id.

    Each round assigns every vector and updates each non-empty cluster's centroid to the floor of its mean. A final
    assignment pass follows. Iteration stops early only if no centroid changes, which does not affect the result.

    To warm-start from an earlier run, pass its ``clusters`` as ``initial_df``. With zero rounds, this assigns new
    vectors to the existing centroids.

    Rows are skipped if the vector is null, has the wrong length, or contains a null or non-finite component. Scaled
    components are clamped to the range of a long, and a distance or inertia that overflows it is null. Rows with a
    null or duplicate ``vec_id`` are all included. When sampling initial centroids, null ids sort last and ties are
    broken by vector. With fewer vectors than ``clusters``, the cluster count equals the vector count, and empty input
    produces empty output. Other columns are ignored.
    """
    spark = df.sparkSession
    points_df = _quantize_embeddings(df, config)
    seeds = (
        _sample_initial_centroids(points_df, config)
        if initial_df is None
        else _load_initial_centroids(initial_df, config)
    )
    rounds = [np.array(seeds, np.int64)]

    state_df = points_df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _STATE_COLUMN_TYPES.items()
        ),
    )
    with ScratchScope() as scratch:
        while seeds and len(rounds) <= config.rounds:
            checkpoint_df = scratch.write(
                _assign_clusters(
                    state_df,
                    CentroidHistory(rounds, config.bound_groups),
                    is_last=False,
                )
            )
            scratch.keep_only(checkpoint_df)
            state_df = checkpoint_df.where("total IS NULL")
            rounds.append(
                _update_centroids(checkpoint_df.where("total IS NOT NULL"), rounds[-1])
            )
            if np.array_equal(*rounds[-2:]):
                break
        if seeds:
            state_df = _assign_clusters(
                state_df, CentroidHistory(rounds, config.bound_groups), is_last=True
            )
        members_df = materialize(
            state_df.select("vec_id", "cluster", "distance", "evaluations")
        )

    centroids = pa.array(list(rounds[-1]), pa.list_(pa.int64()))
    centroid_columns = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": centroids,
    }
    inertia = "IF(count(distance) = count(*), try_sum(distance), NULL)"
    stats_df = members_df.groupBy("cluster").agg(
        *aliased_columns(size="count(*)", inertia=inertia)
    )
    clusters_df = spark.createDataFrame(pa.table(centroid_columns)).join(
        broadcast(stats_df), "cluster", "left"
    )
    metrics = aliased_columns(
        size="coalesce(size, 0)", inertia="IF(size IS NULL, 0, inertia)"
    )
    return ClusteringResult(
        members_df, clusters_df.select("cluster", "centroid", *metrics)
    )


def _quantize_embeddings(df: DataFrame, config: KMeansConfig) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of each valid embedding.

    Spark orders NaN above infinity, so the finiteness check also rejects NaN.
    """
    is_finite = "(abs(double(x)) < double('Infinity')) IS TRUE"
    is_valid = f"size(embedding) = {config.dimensions:d} AND forall(embedding, x -> {is_finite})"
    vector = (
        f"transform(embedding, x -> floor({config.scale:d}D * double(x))) AS vector"
    )
    return (
        select_exact_columns(df, "vec_id", "embedding")
        .where(is_valid)
        .selectExpr("vec_id", vector)
    )


def _sample_initial_centroids(
    points_df: DataFrame, config: KMeansConfig
) -> list[list[int]]:
    sample_order = expr(
        f"sha2(concat('{config.seed:d}:', vec_id), 256)"
    ).asc_nulls_last()
    return [
        row.vector
        for row in points_df.orderBy(sample_order, "vector")
        .limit(config.clusters)
        .collect()
    ]


def _load_initial_centroids(
    clusters_df: DataFrame, config: KMeansConfig
) -> list[list[int]]:
    rows = (
        select_exact_columns(clusters_df, "cluster", "centroid")
        .orderBy("cluster")
        .limit(config.clusters + 1)
        .collect()
    )
    if not 0 < len(rows) <= config.clusters or [row.cluster for row in rows] != list(
        range(len(rows))
    ):
        raise ValueError(
            f"a start has 1 to {config.clusters} clusters, numbered from 0 without a gap"
        )
    if any(
        len(row.centroid or ()) != config.dimensions or None in row.centroid
        for row in rows
    ):
        raise ValueError(
            f"every centroid of a start has {config.dimensions} components"
        )
    return [row.centroid for row in rows]


def _assign_clusters(
    state_df: DataFrame, history: CentroidHistory, is_last: bool
) -> DataFrame:
    """Assign each vector to its nearest centroid. The last pass adds exact distances; others add per-task sums."""
    ship_library(state_df.sparkSession)
    schema = state_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    return state_df.mapInArrow(
        lambda batches: _assign_partition(batches, history, is_last, arrow_schema),
        schema,
    )


def _assign_partition(
    batches: Iterator[pa.RecordBatch],
    history: CentroidHistory,
    is_last: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    num_clusters, dimensions = history.centroids.shape
    totals, block_rows = (
        np.zeros((num_clusters, dimensions + 1), object),
        DISTANCES_PER_BLOCK // num_clusters + 1,
    )
    for block in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        points = block["vector"].flatten().to_numpy().reshape(-1, dimensions)
        bounds = _decode_bounds(block, history)
        evaluations = block["evaluations"].fill_null(0).to_numpy() + history.reassign(
            points, bounds
        )
        packed_bounds = build_binary_array(
            np.arange(len(block) + 1) * bounds.itemsize, bounds.tobytes()
        )
        updates = {
            "bounds": packed_bounds,
            "cluster": bounds["cluster"].copy(),
            "evaluations": evaluations,
        }
        if is_last:
            distances = history.own_distances(points, bounds["cluster"]).tolist()
            updates["distance"] = [
                int(distance) if distance < 2**63 else None for distance in distances
            ]
        else:
            totals += cluster_sums(
                np.insert(points, dimensions, 1, axis=1),
                bounds["cluster"],
                num_clusters,
            )
        yield pa.RecordBatch.from_pydict(
            dict(zip(schema.names, block.columns)) | updates, schema
        )
    partial_sums = [
        {"cluster": cluster, "total": total}
        for cluster, total in enumerate(totals.tolist())
        if total[-1]
    ]
    yield pa.RecordBatch.from_pylist(partial_sums, schema)


def _decode_bounds(block: pa.RecordBatch, history: CentroidHistory) -> np.ndarray:
    if block["bounds"].null_count:
        return history.no_bounds(len(block))
    offsets, data = get_binary_buffers(block["bounds"].cast(pa.large_binary()))
    return np.frombuffer(data, history.bounds_type, len(block), offsets[0]).copy()


def _update_centroids(partial_sums_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the floor of each cluster's mean. Empty clusters keep their previous centroid."""
    totals_df = (
        partial_sums_df.selectExpr("cluster", "posexplode(total) AS (axis, total)")
        .groupBy("cluster", "axis")
        .sum("total")
    )
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cluster, axis, total in totals_df.collect():
        totals[cluster, axis] = int(total)
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(np.int64)
