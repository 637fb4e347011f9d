from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import near_dedup, queries
from ledgerloom.llm.arrays import lengths_to_offsets, mix64
from ledgerloom.llm.dart_minhash import compute_signatures
from ledgerloom.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ledgerloom.llm.shingles import compute_shingles, weighted_jaccard_matrix
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    split_normalised_words,
    frame,
    generate_text,
    to_multiset,
    with_extra_columns,
)


def reference_shingles(text: str | None) -> Counter:
    words = split_normalised_words(text)
    return Counter(
        tuple(words[start : start + 5]) or text or ""
        for start in range(max(len(words) - 4, 1))
    )


def reference_similarity(left: Counter, right: Counter) -> float:
    intersection_size = (min(left, right, key=len) & max(right, left, key=len)).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def reference_duplicate_clusters(docs: list[tuple]) -> Counter:
    """Compute each document's ID, cluster ID and cluster size by all-pairs comparison."""
    shingles, labels = [reference_shingles(doc[1]) for doc in docs], list(
        range(len(docs))
    )
    for left, right in combinations(range(len(docs)), 2):
        if reference_similarity(shingles[left], shingles[right]) >= 0.8:
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    member_ids = {
        label: [doc[0] for doc, doc_label in zip(docs, labels) if doc_label == label]
        for label in labels
    }
    cluster_ids = {
        label: min(
            (doc_id for doc_id in member_ids[label] if doc_id is not None), default=None
        )
        for label in labels
    }
    return Counter(
        (doc[0], cluster_ids[label], len(member_ids[label]))
        for doc, label in zip(docs, labels)
    )


@pytest.mark.parametrize(
    "elements, scale", [(1, 3.0), (7, 0.01), (50, 1000.0), (5000, 2.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    hashes = np.tile(mix64(np.arange(1, elements + 1, dtype=np.uint64)), 2)
    left, right = compute_signatures(
        hashes, weights.ravel(), lengths_to_offsets(np.array([elements] * 2)), size=4096
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        generate_text(seed, num_words).encode()
        for seed, num_words in enumerate([0, 1, 6, 3000] * 40)
    ]
    batch_signatures = compute_signatures(*compute_shingles(texts, 5), size=125)
    for index in (0, 1, 2, 3, 158, 159):
        assert (
            compute_signatures(*compute_shingles([texts[index]], 5), size=125)[0]
            == batch_signatures[index]
        ).all()


def test_weighted_jaccard_matrix_is_exact():
    texts = [
        generate_text(1),
        replace_random_words(generate_text(1), 1, 3),
        generate_text(1) + "\n" + generate_text(1),
        "a " * 20,
        "a " * 24,
        "a a",
        "",
        "!",
    ]
    shingles = [reference_shingles(text) for text in texts]
    expected = [
        [reference_similarity(left, right) for right in shingles] for left in shingles
    ]
    assert (
        weighted_jaccard_matrix(
            compute_shingles([text.encode() for text in texts], 5)
        ).tolist()
        == expected
    )


def test_edge_case_clusters_match_all_pairs_reference(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (30, "a " * 20),
        (31, "A, " * 24),
        (32, "b " * 20),
        (33, "b " * 25),
        (34, "ONE."),
    ]
    clusters_df = cluster_near_duplicates(
        with_extra_columns(
            frame(spark, docs), "key", "digest", "class_id", "Text", "doc_id"
        )
    )
    assert to_multiset(clusters_df.drop("kept")) == reference_duplicate_clusters(docs)
    assert rows(
        clusters_df.filter("doc_id IN (19, 20, 31, 33)"), "doc_id", "class_id", "kept"
    ) == [
        (19, 19, True),
        (20, 19, False),
        (31, 30, False),
        (33, 33, True),
    ]


def test_splitting_buckets_into_many_slices_preserves_clusters(spark):
    # With one row per band, nearly all texts hash to the same buckets, and few similar pairs share a slice.
    variants = [
        replace_random_words(generate_text(1, 200), seed, edits=4) for seed in range(40)
    ]
    docs = list(
        enumerate(
            [
                *variants,
                *(f"{text} end" for text in variants[:20]),
                *[generate_text(1, 200)] * 30,
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        frame(spark, docs), NearDedupConfig(bands=6, band_rows=1, slice_places=4)
    )
    assert to_multiset(clusters_df.drop("kept")) == reference_duplicate_clusters(docs)


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    """All page pairs have a similarity of 0.73, except for ten injected near-duplicate pairs."""
    tile_row_counts = Counter()
    original_merges = near_dedup._merges
    for num_pages in (150, 300):
        texts = [
            f"{generate_text(0, 200)} {generate_text(1 + page, 36)}"
            for page in range(num_pages)
        ]
        docs = list(enumerate([*texts, *(f"{text} and more" for text in texts[:10])]))

        def merges_spy(tiles_df, *args, num_pages=num_pages):
            tile_row_counts[num_pages] += tiles_df.count()
            return original_merges(tiles_df, *args)

        monkeypatch.setattr(near_dedup, "_merges", merges_spy)
        clusters_df = cluster_near_duplicates(
            frame(spark, docs), NearDedupConfig(bands=4, band_rows=1, slice_places=8)
        )
        assert rows(clusters_df.filter("NOT kept"), "doc_id", "class_id") == [
            (num_pages + page, page) for page in range(10)
        ]
    assert (
        tile_row_counts[300] < 2.2 * tile_row_counts[150]
        and tile_row_counts[300] < 10 * 300
    )


def test_all_similar_pairs_in_sample_share_a_cluster(spark, sample_root):
    docs = pq.read_table(f"{sample_root}/documents.parquet").to_pylist()
    shingles = {doc["doc_id"]: reference_shingles(doc["text"]) for doc in docs}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    similar_pairs = [
        (left, right)
        for left, right in candidate_pairs
        if reference_similarity(shingles[left], shingles[right]) >= 0.8
    ]
    cluster_ids = dict(
        rows(queries.near_duplicates(spark, sample_root), "doc_id", "class_id")
    )
    assert similar_pairs and all(
        cluster_ids[left] == cluster_ids[right] for left, right in similar_pairs
    )
    assert {doc_id for doc_id in cluster_ids if cluster_ids[doc_id] != doc_id} <= {
        doc_id for pair in similar_pairs for doc_id in pair
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = frame(
        spark,
        [(2, "same"), (2, "same"), (3, "same"), (None, None), (None, ""), (4, "other")],
    )
    docs_df = with_extra_columns(docs_df, "key")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and rows(
        deduped_df, "doc_id", "key"
    ) == [(2, "key"), (4, "key"), (None, "key")]
