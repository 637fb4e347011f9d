"""Behavioral segmentation of addresses into groups such as hubs, long-term holders and single-use addresses."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.amounts import IS_CREDIT, IS_DEBIT, TOTAL_RECEIVED_EXPR
from ledgerloom.functions.calendar import SECONDS_PER_DAY
from ledgerloom.functions.expressions import aliased_columns, all_non_empty
from ledgerloom.learning.features import (
    CONSTANT_FEATURE_EXPR,
    log1p_expr,
    standardize_features,
)
from ledgerloom.sources.scratch import materialize

BEHAVIOUR_AGGS = dict(
    credits=f"count_if({IS_CREDIT})",
    debits=f"count_if({IS_DEBIT})",
    received=TOTAL_RECEIVED_EXPR,
    active_seconds="max(block_time) - min(block_time)",
)
CLUSTERING_FEATURES = dict(
    credits=log1p_expr("credits"),
    debits=log1p_expr("debits"),
    received=log1p_expr("received"),
    active_days=log1p_expr(f"active_seconds / {SECONDS_PER_DAY}"),
)

# K-means has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def segment_addresses(
    ledger: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Compute activity metrics for each address in the current ledger and assign it a ``segment`` using k-means."""
    address_stats = materialize(
        ledger.filter(all_non_empty("address"))
        .groupBy("address")
        .agg(*aliased_columns(**BEHAVIOUR_AGGS))
    )
    feature_exprs = standardize_features(address_stats, CLUSTERING_FEATURES).values()
    if set(feature_exprs) == {CONSTANT_FEATURE_EXPR}:
        return address_stats.selectExpr("*", "0 AS segment")
    features_df = address_stats.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )
    # Use the row solver because the block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
