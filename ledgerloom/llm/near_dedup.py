"""Near-duplicate clustering using LSH banding of DartMinHash signatures, followed by exact verification.

Exact duplicates are collapsed first. Texts whose signatures match in a band share a *bucket*, and each bucket is
split into *slices* of bounded size. A task compares the full texts in a *tile* of one or two slices and returns only
the edges needed to connect the similar ones, so no stage materializes all pairs of a cluster.

Pages generated from one template collide in the same buckets without being near duplicates. They are re-bucketed by
each text's rarest shingles (prefix filtering), which excludes the template while still co-locating every similar pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import lengths_to_offsets, mix64
from ledgerloom.llm.columns import (
    expand_struct,
    select_exact_columns,
    isolate_input_columns,
    row_key,
    text_or_empty,
)
from ledgerloom.llm.dart_minhash import compute_signatures
from ledgerloom.llm.shingles import compute_shingles, weighted_jaccard_matrix
from ledgerloom.llm.workers import single_block_batches, map_text_batches, text_bytes
from ledgerloom.operators.components import label_components
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.operators.versions import first_per_key
from ledgerloom.sources.scratch import ScratchScope, materialize, materialized

# When sizing slices, each text counts as at least this many shingles, since comparison cost also grows with text count.
SHINGLES_PER_SLOT = 1024


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingle counts is at least ``threshold``.
    A pair with similarity s is missed with probability (1 - s ** band_rows) ** bands: by default one in 20,000
    at 0.8 and one in five billion at 0.9. There are no false positives. ``slice_places`` bounds a task's memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    slice_places: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.slice_places) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )


def cluster_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, its cluster's ``class_id`` and ``class_size``, and a ``kept`` flag.

    A cluster is a connected component of matching documents. Its id is its lowest ``doc_id``, null only if all are
    null, and that document is kept; ties are broken by text hash. Rows with the same id and text get the same result.

    Case (A-Z) and ASCII punctuation are ignored. A text shorter than one shingle matches only texts with the same
    words, and a text with no words matches only identical texts, with null treated as empty. Texts of any length are
    compared in full. Other columns are not read. Empty input gives empty output.
    """
    clusters = _assign_duplicate_clusters(docs, nearness)
    return clusters.selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "class_size", "key = leader AS kept"
    )


@isolate_input_columns("doc_id", "text")
def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return exactly one row per cluster, the one that ``cluster_near_duplicates`` keeps, with all its columns."""
    duplicates = (
        _assign_duplicate_clusters(docs, nearness)
        .filter("class_size > 1")
        .selectExpr("key", "key = leader AS leads")
    )
    duplicates = broadcast_if_small(materialize(duplicates.distinct()))
    flagged = skew_join(docs.withColumn("key", row_key()), duplicates, ["key"], "left")
    representatives = first_per_key(flagged.filter("leads"), ["key"], ["doc_id"])
    return flagged.filter("leads IS NULL").union(representatives).select(*docs.columns)


def _assign_duplicate_clusters(docs: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Return each row's ``key``, the key of its cluster's representative (``leader``), and the ``class_size``."""
    docs = select_exact_columns(docs, "doc_id", "text").select(
        row_key().alias("key"), "text"
    )
    sketch = map_text_batches(
        docs.sparkSession,
        partial(_compute_lsh_buckets, nearness),
        "shingles long, buckets array<long>",
    )
    with ScratchScope() as scratch:
        with single_block_batches(docs.sparkSession):
            sketches = scratch.write(
                docs.select(
                    "key",
                    unhex(md5(text_or_empty())).alias("digest"),
                    expand_struct(sketch),
                )
            )
        texts = scratch.write(
            sketches.groupBy("digest")
            .agg(
                *aliased_columns(
                    key="min(key)",
                    copies="count(*)",
                    shingles="first(shingles)",
                    buckets="first(buckets)",
                )
            )
            .withColumn("vertex", monotonically_increasing_id())
        )
        members = scratch.write(_get_candidate_buckets(texts, nearness))
        candidate_keys = scratch.write(
            texts.join(members, "vertex", "left_semi").select("key", "vertex")
        )
        candidate_docs = skew_join(
            docs, broadcast_if_small(candidate_keys), ["key"]
        ).select("vertex", text_bytes().alias("text"))
        bodies = scratch.write(candidate_docs.dropDuplicates(["vertex"]))

        # Each bucket slices a cluster differently, so intra-slice edges already connect nearly all of it.
        members = members.withColumn("label", col("vertex"))
        intra_slice_merges = _merges(
            _build_intra_slice_tiles(members), bodies, nearness
        )
        multi_slice_members = scratch.write(
            _relabel(members.filter("slices > 1"), intra_slice_merges)
        )
        cross_slice_merges = _merges(
            _build_cross_slice_tiles(scratch, multi_slice_members, bodies, nearness),
            bodies,
            nearness,
        )

        labeled = texts.selectExpr("digest", "key", "copies", "vertex AS label")
        labeled = _relabel(_relabel(labeled, intra_slice_merges), cross_slice_merges)
        representatives = labeled.groupBy("label").agg(
            *aliased_columns(leader="min(key)", class_size="sum(copies)")
        )
        clusters = skew_join(labeled, representatives, ["label"]).select(
            "digest", "leader", "class_size"
        )
        return materialize(
            skew_join(sketches.select("key", "digest"), clusters, ["digest"]).drop(
                "digest"
            )
        )


def _compute_lsh_buckets(nearness: NearDedupConfig, texts: list[bytes]) -> pa.Array:
    """Return each text's shingle count and one LSH bucket per signature band."""
    shingles = compute_shingles(texts, nearness.shingle_words)
    signatures = compute_signatures(*shingles, size=nearness.bands * nearness.band_rows)
    buckets = (
        mix64(signatures.view(np.uint64))
        .reshape(-1, nearness.band_rows)
        .sum(axis=1)
        .view(np.int64)
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * nearness.bands
    columns = [pa.array(shingles.totals()), pa.ListArray.from_arrays(offsets, buckets)]
    return pa.StructArray.from_arrays(columns, ["shingles", "buckets"])


def _get_candidate_buckets(texts: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Return the members of every bucket with more than one text, deduplicating buckets with identical members."""
    slots_expr = f"greatest(shingles / {SHINGLES_PER_SLOT}, 1D) AS places"
    postings = texts.selectExpr("vertex", slots_expr, "explode(buckets) AS bucket")
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(
            *aliased_columns(
                texts="count(*)",
                room="sum(places)",
                lowest="min(vertex)",
                content="bit_xor(xxhash64(vertex))",
            )
        )
        .filter("texts > 1")
        .groupBy("lowest", "content")
        .agg(
            *aliased_columns(
                bucket="min(bucket)",
                slices=f"ceil(max(room) / {nearness.slice_places:d})",
            )
        )
    )
    return skew_join(postings, shared_buckets.select("bucket", "slices"), ["bucket"])


def _build_intra_slice_tiles(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "struct(bucket, pmod(xxhash64(bucket, vertex), slices)) AS tile",
        "vertex",
        "label",
    )


def _build_cross_slice_tiles(
    scratch: ScratchScope,
    members: DataFrame,
    bodies: DataFrame,
    nearness: NearDedupConfig,
) -> DataFrame:
    """Build tiles for the comparisons still missing from multi-slice buckets.

    Texts outside a bucket's largest cluster form its left side, and must be compared with that cluster and with each
    other. The sides are sliced separately, so no tile holds only texts already known to share a cluster. If the left
    side fits in one slice, its texts are compared with each other in every tile of the bucket.
    """
    layout = (
        members.groupBy("bucket", "label")
        .agg(*aliased_columns(room="sum(ceil(places))"))
        .groupBy("bucket")
        .agg(*aliased_columns(largest="max(struct(room, label))", room="sum(room)"))
        .filter("room > largest.room")
        .select(
            "bucket",
            *aliased_columns(main_label="largest.label"),
            *_slice_count_columns("room - largest.room", "largest.room", nearness),
        )
    )
    members_with_side = scratch.write(
        skew_join(members, layout, ["bucket"]).selectExpr(
            "*", "label <> main_label AS is_left"
        )
    )
    oversized_left = (
        members_with_side.filter("is_left AND left_slices > 1")
        .select("vertex", "label", "places")
        .distinct()
    )
    tiles = _cross_join_slices(members_with_side, left_with_left=False)
    if oversized_left.isEmpty():
        return tiles
    prefix_buckets = _build_prefix_filter_buckets(
        scratch, skew_join(oversized_left, bodies, ["vertex"]), nearness
    )
    return union_all(tiles, _cross_join_slices(prefix_buckets, left_with_left=True))


def _build_prefix_filter_buckets(
    scratch: ScratchScope, texts: DataFrame, nearness: NearDedupConfig
) -> DataFrame:
    """Bucket texts by prefix filtering, after Xiao, Wang, Lin and Yu, "Efficient similarity joins" (2008).

    With elements sorted rarest first, two texts with similarity t share an element in the first 1 - t of the longer
    text and the first (1 - t) / (1 + t) of the shorter one. Postings in the latter prefix form the bucket's left side.
    """

    def extract_elements(batch: list[bytes]) -> pa.Array:
        shingles = compute_shingles(batch, nearness.shingle_words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(shingles.totals()).astype(np.int32), shingles.elements()
        )

    elements_struct = struct(
        map_text_batches(texts.sparkSession, extract_elements, "array<long>").alias(
            "elements"
        )
    )
    texts = texts.withColumn("text", col("text").cast("string"))
    with single_block_batches(texts.sparkSession):
        element_sets = scratch.write(
            texts.select("vertex", "label", "places", expand_struct(elements_struct))
        )
    postings = element_sets.selectExpr(
        "* EXCEPT (elements)", "size(elements) AS size", "explode(elements) AS bucket"
    )
    shared_elements = (
        postings.groupBy("bucket")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )

    # Elements unique to one text sort first and are filtered out, so positions are counted from the end.
    reverse_rank = "row_number() OVER (PARTITION BY vertex ORDER BY holders DESC, bucket DESC) AS from_end"
    min_overlap = 2 * nearness.threshold / (1 + nearness.threshold)
    prefixes = scratch.write(
        skew_join(postings, shared_elements, ["bucket"])
        .selectExpr("*", reverse_rank)
        .filter(f"from_end >= floor({nearness.threshold!r}D * size)")
        .selectExpr(
            "bucket",
            "vertex",
            "label",
            "places",
            f"from_end >= floor({min_overlap!r}D * size) AS is_left",
        )
    )
    side_sizes = aliased_columns(
        left="sum(IF(is_left, ceil(places), 0))",
        right="sum(IF(is_left, 0, ceil(places)))",
    )
    layout = (
        prefixes.groupBy("bucket")
        .agg(
            *side_sizes,
            *aliased_columns(
                mixed="min(label) < max(label)",
                content="struct(min(vertex), bit_xor(xxhash64(vertex, is_left)))",
            ),
        )
        .filter("mixed AND left > 0")
        .groupBy("content", *_slice_count_columns("left", "right", nearness))
        .agg(*aliased_columns(bucket="min(bucket)"))
    )
    return skew_join(prefixes, layout.drop("content"), ["bucket"])


def _slice_count_columns(
    left_size_expr: str, right_size_expr: str, nearness: NearDedupConfig
) -> list[Column]:
    slice_size = nearness.slice_places
    return aliased_columns(
        left_slices=f"ceil(({left_size_expr}) / {slice_size:d})",
        right_slices=f"ceil(({right_size_expr}) / {slice_size:d})",
    )


def _cross_join_slices(members: DataFrame, left_with_left: bool) -> DataFrame:
    """Build tiles pairing each left slice of a bucket with each right slice and, optionally, with each left slice."""
    slice_hash = "xxhash64(vertex, bucket)"
    own_slice = f"IF(is_left, pmod({slice_hash}, left_slices), left_slices + pmod({slice_hash}, right_slices)) AS own"
    left_partner_slices = f"sequence({'0L' if left_with_left else 'left_slices'}, left_slices + right_slices - 1)"
    partner_slices = f"explode(IF(is_left, {left_partner_slices}, sequence(0L, left_slices - 1))) AS other"
    slice_pairs = members.selectExpr(
        "bucket", "vertex", "label", own_slice, partner_slices
    )
    return slice_pairs.selectExpr(
        "struct(bucket, least(own, other), greatest(own, other)) AS tile",
        "vertex",
        "label",
    )


def _merges(
    tiles: DataFrame, bodies: DataFrame, nearness: NearDedupConfig
) -> DataFrame:
    """Compare the texts in each tile and map every ``label`` that matches another to its connected ``component``."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        adjacency = (
            weighted_jaccard_matrix(
                compute_shingles(tile["text"].to_pylist(), nearness.shingle_words)
            )
            >= nearness.threshold
        )
        labels = tile["label"].to_numpy()
        roots = labels.copy()
        for neighbors in adjacency[adjacency.sum(axis=1) > 1]:
            neighbor_roots = roots[neighbors]
            if neighbor_roots.min() < neighbor_roots.max():
                roots[np.isin(roots, neighbor_roots)] = neighbor_roots.min()
        merged_labels, first_indices = np.unique(
            labels[roots < labels], return_index=True
        )
        return pa.table(
            {"low": roots[roots < labels][first_indices], "high": merged_labels}
        )

    tile_edges = (
        skew_join(tiles, bodies, ["vertex"])
        .groupBy("tile")
        .applyInArrow(find_spanning_edges, "low long, high long")
    )
    with materialized(tile_edges.distinct()) as edges:
        return label_components(edges).withColumnRenamed("vertex", "label")


def _relabel(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew_join(df, broadcast_if_small(merges), ["label"], "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
