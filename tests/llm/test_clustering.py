"""Tests comparing bounds-accelerated k-means with a brute-force reference that computes every distance."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.clustering import KMeansConfig, cluster_embeddings
from ledgerloom.llm.ns_bounds import CentroidHistory
from ledgerloom.llm.queries import TOPIC_KMEANS_CONFIG, embedding_clusters
from tests.comparing import column, rows
from tests.llm.chats import sha256
from tests.llm.corpus import frame, to_multiset, with_extra_columns

SMALL_KMEANS = KMeansConfig(clusters=7, dimensions=3, rounds=6, scale=4, seed=5)


def reference_clusters(embeddings: list[tuple], settings: KMeansConfig) -> Counter:
    def is_valid(vector: list | None) -> bool:
        return len(vector or ()) == settings.dimensions and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), cluster)
            for cluster, centroid in enumerate(centroids)
        )

    def try_cast_long(value: int) -> int | None:
        return value if value < 2**63 else None

    def quantize(vector: list[float]) -> list[int]:
        return [
            max(
                min(math.floor(settings.scale * float(np.float32(x))), 2**63 - 1),
                -(2**63),
            )
            for x in vector
        ]

    points = [
        (vec_id, quantize(vector)) for vec_id, vector in embeddings if is_valid(vector)
    ]
    shuffled = sorted(
        (vec_id is None, sha256(f"{settings.seed}:{vec_id}"), point)
        for vec_id, point in points
    )
    centroids = [point for *_, point in shuffled[: settings.clusters]]
    for _ in range(settings.rounds):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [sum(axis) // len(members) for axis in zip(*members)]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertias = Counter()
    for _, distance, cluster in assignments:
        inertias[cluster] += distance
    centroid_hashes = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return Counter(
        (
            vec_id,
            cluster,
            *map(try_cast_long, (distance, inertias[cluster], inertias.total())),
            centroid_hashes[cluster],
        )
        for vec_id, distance, cluster in assignments
    )


def make_grid_points(count: int, seed: int = 1) -> list[tuple]:
    """Generate random points that, once coarsely quantized, often coincide or are equidistant from two centroids."""
    rng = random.Random(seed)
    return [(vec_id, [rng.uniform(-1, 1) for _ in range(3)]) for vec_id in range(count)]


def test_query_matches_reference_kmeans(spark, sample_root):
    table = pq.read_table(f"{sample_root}/embeddings.parquet")
    embeddings = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert to_multiset(embedding_clusters(spark, sample_root)) == reference_clusters(
        embeddings, TOPIC_KMEANS_CONFIG
    )


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_KMEANS,
        replace(SMALL_KMEANS, bound_groups=1),
        replace(SMALL_KMEANS, rounds=0),
        replace(SMALL_KMEANS, rounds=60, bound_groups=3),
    ],
)
def test_edge_cases_and_ties_match_reference_kmeans(spark, settings):
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [0.0, -math.inf, 0.0],
    ]
    embeddings = (
        make_grid_points(300)
        + make_grid_points(20)
        + make_grid_points(20, seed=2)
        + [(None, [0.5, -0.0, 9.0])] * 2
    )
    embeddings += list(enumerate(invalid_vectors))
    embeddings_df = with_extra_columns(
        frame(spark, embeddings, "embeddings"),
        "cluster",
        "vector",
        "EMBEDDING",
        "total",
    ).repartition(3)
    assert to_multiset(
        cluster_embeddings(embeddings_df, settings).described_members()
    ) == reference_clusters(embeddings, settings)


@pytest.mark.parametrize("size", [1e8, 3e38])
def test_distances_stay_exact_beyond_double_precision(spark, size):
    embeddings = [
        (vec_id, [size * x, y, z]) for vec_id, (x, y, z) in make_grid_points(40)
    ]
    settings = replace(SMALL_KMEANS, rounds=2)
    actual_df = cluster_embeddings(
        frame(spark, embeddings, "embeddings"), settings
    ).described_members()
    assert to_multiset(actual_df) == reference_clusters(embeddings, settings)


def test_cluster_count_is_capped_by_vector_count_and_empty_cluster_keeps_centroid(
    spark,
):
    clustering = cluster_embeddings(
        frame(spark, [(1, [1.0] * 3), (2, [1.0] * 3)], "embeddings"), SMALL_KMEANS
    )
    assert rows(clustering.clusters) == [(0, [4, 4, 4], 2, 0), (1, [4, 4, 4], 0, 0)]
    empty_clustering = cluster_embeddings(
        frame(spark, [(1, None)], "embeddings"), SMALL_KMEANS
    )
    assert (
        empty_clustering.described_members().isEmpty()
        and empty_clustering.clusters.isEmpty()
    )


def test_resumes_from_saved_clusters_and_assigns_new_vectors(spark, tmp_path):
    embeddings = make_grid_points(300)
    embeddings_df = frame(spark, embeddings, "embeddings")
    settings = replace(SMALL_KMEANS, rounds=3, scale=100)
    cluster_embeddings(
        embeddings_df, replace(settings, rounds=1)
    ).clusters.write.parquet(str(tmp_path / "clusters"))
    resumed = cluster_embeddings(
        embeddings_df,
        replace(settings, rounds=2),
        spark.read.parquet(str(tmp_path / "clusters")),
    )
    assert to_multiset(resumed.described_members()) == reference_clusters(
        embeddings, settings
    )

    copies_df = embeddings_df.filter("vec_id < 3").selectExpr(
        "vec_id + 1000 AS vec_id", "embedding"
    )
    assigned = cluster_embeddings(
        copies_df, replace(settings, rounds=0), resumed.clusters
    )
    expected = rows(
        resumed.members.filter("vec_id < 3"), "vec_id + 1000", "cluster", "distance"
    )
    assert rows(assigned.members, "vec_id", "cluster", "distance") == expected
    assert rows(assigned.clusters, "cluster", "centroid") == rows(
        resumed.clusters, "cluster", "centroid"
    )


@pytest.mark.parametrize(
    ("count", "cluster", "centroid"),
    [
        (0, "id", "1, 2, 3"),
        (8, "id", "1, 2, 3"),
        (2, "2 * id", "1, 2, 3"),
        (2, "id", "1, 2"),
        (2, "id", "1, NULL, 3"),
    ],
)
def test_rejects_initial_centroids_incompatible_with_config(
    spark, count, cluster, centroid
):
    initial_centroids_df = spark.range(count).selectExpr(
        f"{cluster} AS cluster", f"array({centroid}) AS centroid"
    )
    with pytest.raises(ValueError, match="a start has"):
        cluster_embeddings(
            frame(spark, make_grid_points(5), "embeddings"),
            SMALL_KMEANS,
            initial_centroids_df,
        )


def test_bounds_skip_most_distance_computations(spark):
    settings = KMeansConfig(clusters=20, dimensions=3, rounds=10, scale=1000)
    members_df = cluster_embeddings(
        frame(spark, make_grid_points(2000), "embeddings"), settings
    ).members
    assert np.mean(column(members_df, "evaluations")) < 0.25 * settings.clusters * (
        settings.rounds + 1
    )


def test_oscillating_centroid_does_not_trigger_distance_recomputation():
    """The centroid's total movement (200) far exceeds the margin (80), but its net displacement never exceeds 10."""
    history = [np.array([[10], [90 + 10 * (iteration % 2)]]) for iteration in range(21)]
    point = np.array([[0]])
    bounds = CentroidHistory(history[:1], groups=2).no_bounds(1)
    evaluations = [
        CentroidHistory(history[: iteration + 1], groups=2).reassign(point, bounds)[0]
        for iteration in range(21)
    ]
    assert evaluations == [3] + [0] * 20


@pytest.mark.parametrize("groups", [1, 4, 9])
def test_assignments_stay_correct_when_centroids_move_randomly(groups):
    rng = np.random.default_rng(1)
    points = rng.integers(-9, 9, (400, 2))
    history = [rng.integers(-9, 9, (9, 2))]
    bounds = CentroidHistory(history, groups).no_bounds(len(points))
    for _ in range(40):
        CentroidHistory(history, groups).reassign(points, bounds)
        assert np.array_equal(
            bounds["cluster"],
            ((points[:, None] - history[-1]) ** 2).sum(axis=2).argmin(axis=1),
        )
        history.append(
            history[-1] + rng.integers(-2, 3, (9, 2)) * (rng.random((9, 1)) < 0.3)
        )
