"""Numeric feature transformation and scaling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

IS_COINBASE = "exists(vin.coinbase, text -> text IS NOT NULL)"
CONSTANT_FEATURE_EXPR = "0D"

# Features with a standard deviation below this are treated as constant; any remaining variance is numerical noise.
_MIN_STDDEV = 1e-12


def log1p_expr(value_expr: str) -> str:
    """Return SQL for ln(1 + x), for values spanning many orders of magnitude. Nulls and negatives count as 0."""
    return f"log1p(greatest(CAST({value_expr} AS DOUBLE), 0D))"


def standardize_features(
    df: DataFrame, feature_exprs: Mapping[str, str]
) -> dict[str, str]:
    """Compute feature statistics on ``df`` and return SQL expressions scaled to mean 0 and variance 1.

    Constant features and null values map to 0.
    """

    def z_score_expr(feature: str, mean: float | None, stddev: float | None) -> str:
        if stddev is None or stddev < _MIN_STDDEV:
            return CONSTANT_FEATURE_EXPR
        return f"coalesce(({feature} - ({mean!r}D)) / {stddev!r}D, 0D)"

    feature_stats = df.selectExpr(
        *(f"array(avg({sql}), stddev_pop({sql}))" for sql in feature_exprs.values())
    ).first()
    return {
        name: z_score_expr(sql, *stats)
        for (name, sql), stats in zip(feature_exprs.items(), feature_stats)
    }
