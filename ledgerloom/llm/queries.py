"""Queries that run the corpus operators on the tables in a folder with standard settings and summarize the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import classifier, packing, quality_rules, warc
from ledgerloom.llm.clustering import KMeansConfig, cluster_embeddings
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.line_dedup import drop_common_lines
from ledgerloom.llm.near_dedup import cluster_near_duplicates
from ledgerloom.llm.tables import read_documents, read_table
from ledgerloom.llm.token_shards import read_token_shards, write_token_shards
from ledgerloom.llm.tokens import TokenizerConfig
from ledgerloom.llm.workers import materialize_by_blocks
from ledgerloom.sources.scratch import create_scratch_folder

HOLDOUT_CONDITION = "(crc32(string(doc_id)) % 5 <=> 0)"
QUALITY_SCORE_THRESHOLD = 0.3
TOPIC_KMEANS_CONFIG = KMeansConfig(
    clusters=40, dimensions=64, rounds=5, scale=256, seed=2
)


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and a hash of its remaining text."""
    deduplicated_df = drop_common_lines(read_documents(spark, root))
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return cluster_near_duplicates(read_documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality thresholds for its language and source."""
    evaluated_df = quality_rules.judge(
        quality_rules.measure(read_documents(spark, root)).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason"
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each piece."""
    pieces = packing.chunk_documents(
        read_documents(spark, root), TokenizerConfig.default()
    )
    return packing.pack(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's record."""
    folder = create_scratch_folder(spark).path
    warc.write_warc(read_table(spark, root, "pages"), folder)
    return warc.build_inventory(warc.read_warc(spark, folder))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document with a classifier trained on the labels from four of five folds."""
    train_labels = (
        read_table(spark, root, "labels")
        .filter(f"NOT {HOLDOUT_CONDITION}")
        .selectExpr("doc_id", "quality AS label")
    )
    model = classifier.train_classifier(
        read_table(spark, root, "documents"), train_labels
    )
    scored_df = classifier.score_documents(read_documents(spark, root), model)
    scored_df = materialize_by_blocks(scored_df.select("doc_id", "score"))
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {QUALITY_SCORE_THRESHOLD}D) AS predicted",
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Return the licenses each document mentions and the positions of phrases from the three base license families."""

    def labels_sql(notices_column: str) -> str:
        return f"array_join(sort_array(array_distinct({notices_column}.label)), ',')"

    scanned_df = scan_licenses(read_documents(spark, root))
    return scanned_df.selectExpr(
        "*", "filter(notices, notice -> notice.base) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        f"{labels_sql('base')} AS base_labels",
        f"{labels_sql('notices')} AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark passages, and a digest of the matched items."""
    contamination_df = find_contamination(
        read_documents(spark, root), read_table(spark, root, "benchmark")
    )
    item_exprs = (
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    )
    return materialize_by_blocks(
        contamination_df.selectExpr(
            "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
        )
    )


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus to token shards, read it back and return each document's position and checksum."""
    folder = create_scratch_folder(spark).path
    write_token_shards(
        read_table(spark, root, "documents"), folder, TokenizerConfig.default()
    )
    return read_token_shards(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with its distance and the per-cluster and overall compactness."""
    return cluster_embeddings(
        read_table(spark, root, "embeddings"), TOPIC_KMEANS_CONFIG
    ).described_members()
