"""Transaction anomaly scoring, as a starting point for investigations.

The score is the Mahalanobis distance from the mean over amount, structure and neighborhood features. It
therefore also detects rare combinations of ordinary values, such as many inputs from a single sender.
An anomalous transaction is not necessarily illicit.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import IS_CREDIT, IS_DEBIT, sum_amount_array
from ledgerloom.functions.expressions import (
    case_when_label,
    aliased_columns,
    all_non_empty,
)
from ledgerloom.functions.ids import address_vid
from ledgerloom.learning.features import IS_COINBASE, log1p_expr, standardize_features
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import skew_join
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize

SATOSHIS_PER_COIN = 100_000_000

# Added to the diagonal of the correlation matrix to keep its inverse stable when features are nearly collinear.
SHRINKAGE = 0.05

_FEE_RATE = f"try_divide(double(fee) * {SATOSHIS_PER_COIN}, vsize)"
FEATURES = {
    "value": log1p_expr(
        f"double({sum_amount_array('vout.value')}) * {SATOSHIS_PER_COIN}"
    ),
    "fee_rate": f"IF(fee IS NULL, NULL, {log1p_expr(_FEE_RATE)})",
    "inputs": log1p_expr("size(vin.coinbase)"),
    "outputs": log1p_expr("size(vout.value)"),
    "equal_outputs": log1p_expr("size(vout.value) - size(array_distinct(vout.value))"),
    "senders": log1p_expr("senders"),
    "returning_share": "try_divide(on_both_sides, senders)",
    "busiest_sender": log1p_expr("sender_degree"),
    "busiest_receiver": log1p_expr("receiver_degree"),
}


def build_transaction_features(
    transactions: DataFrame, ledger: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Build one feature row per current transaction."""
    address_degrees = (
        inputs.selectExpr("src AS address_vid")
        .union(outputs.select("dst"))
        .groupBy("address_vid")
        .agg(*aliased_columns(degree="count(*)"))
    )
    address_roles = (
        ledger.filter(all_non_empty("address"))
        .groupBy("txid", *aliased_columns(address_vid=address_vid("address")))
        .agg(
            *aliased_columns(
                sends=f"bool_or({IS_DEBIT})", receives=f"bool_or({IS_CREDIT})"
            )
        )
    )
    neighborhood_stats = (
        skew_join(address_roles, address_degrees, ["address_vid"], "left")
        .groupBy("txid")
        .agg(
            *aliased_columns(
                senders="count_if(sends)",
                on_both_sides="count_if(sends AND receives)",
                sender_degree="max(IF(sends, degree, 0))",
                receiver_degree="max(IF(receives, degree, 0))",
            )
        )
    )
    enriched_df = transactions.join(neighborhood_stats, "txid", "left")
    return enriched_df.select(
        "txid", "block_height", *aliased_columns(mints=IS_COINBASE, **FEATURES)
    )


def score_transactions(features: DataFrame) -> DataFrame:
    """Compute each transaction's anomaly ``score`` (typically about 1) and its top contributing feature.

    Coinbase transactions differ greatly from regular payments, so the two groups are scored separately.
    """
    features = materialize(features)
    groups = (features.filter("mints"), features.filter("NOT mints"))
    return union_all(*run_concurrently(features.sparkSession, _score_group, groups))


def _score_group(features: DataFrame) -> DataFrame:
    id_columns = ("txid", "block_height", "mints")
    z_score_exprs = standardize_features(features, {name: name for name in FEATURES})
    scaled_df = features.select(*id_columns, *aliased_columns(**z_score_exprs))
    correlation_sql = ", ".join(
        f"coalesce(avg({left} * {right}), 0)"
        for left, right in product(FEATURES, repeat=2)
    )
    correlation_matrix = np.reshape(
        scaled_df.selectExpr(f"array({correlation_sql})").first()[0],
        (len(FEATURES), -1),
    )
    precision_matrix = np.linalg.inv(
        correlation_matrix + SHRINKAGE * np.eye(len(FEATURES))
    )

    def weighted_sum_expr(weights: np.ndarray) -> str:
        return " + ".join(
            f"({weight:e}) * {name}" for name, weight in zip(FEATURES, weights)
        )

    # The squared Mahalanobis distance is the sum of these per-feature contributions.
    contributions = {
        name: f"{name} * ({weighted_sum_expr(weights)})"
        for name, weights in zip(FEATURES, precision_matrix)
    }
    max_contribution = f"greatest({', '.join(FEATURES)})"
    return scaled_df.select(*id_columns, *aliased_columns(**contributions)).select(
        *id_columns,
        *aliased_columns(
            score=f"sqrt(greatest({' + '.join(FEATURES)}, 0D) / {len(FEATURES)})",
            main_reason=case_when_label(
                **{name: f"{name} = {max_contribution}" for name in FEATURES}
            ),
        ),
    )
