"""Fee prediction from a transaction's size, structure and block time.

A fee is roughly size times the prevailing fee rate, which drifts over months and has weekly seasonality.
The log fee is therefore modelled as linear in the log sizes, plus a fixed effect for each time period and
each weekday. Ridge regression with the normal equation solver fits this in a single pass over the data.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ledgerloom.functions.calendar import SECONDS_PER_DAY, epoch_day
from ledgerloom.functions.expressions import aliased_columns, quote_literals
from ledgerloom.learning.features import IS_COINBASE, log1p_expr
from ledgerloom.sources.scratch import materialize

# Txids are hashes, so splitting on the first hex digit gives a deterministic 3/16 holdout set for evaluation.
HOLDOUT_DIGITS = ("0", "1", "2")
MIN_FEE = 1e-8
NUM_PERIODS = 48
RIDGE_PENALTY = 1e-3

_TIME_OF_DAY_RADIANS = (
    f"2 * pi() * pmod(block_time, {SECONDS_PER_DAY}) / {SECONDS_PER_DAY}"
)
FEATURES = {
    "log_size": log1p_expr("size"),
    "log_vsize": log1p_expr("vsize"),
    "log_weight": log1p_expr("weight"),
    "log_inputs": log1p_expr("size(vin.coinbase)"),
    "log_outputs": log1p_expr("size(vout.n)"),
    "is_first_version": "IF(version = 1, 1D, 0D)",
    "day_sine": f"sin({_TIME_OF_DAY_RADIANS})",
    "day_cosine": f"cos({_TIME_OF_DAY_RADIANS})",
    **{
        f"weekday_{day}": f"IF(pmod({epoch_day('block_time')}, 7) = {day}, 1D, 0D)"
        for day in range(1, 7)
    },
}


def predict_fees(transactions: DataFrame, num_periods: int = NUM_PERIODS) -> DataFrame:
    """Predict the fee of every current non-coinbase transaction, including those whose fee is unknown.

    The model is trained on positive fees that are not ``held_out``, and predictions are clipped to their range.
    Time is split into ``num_periods`` quantile buckets, each with its own fixed effect; use more for a longer history.
    """
    if num_periods < 2:
        raise ValueError("time is cut into at least two periods")
    examples = materialize(
        transactions.filter(f"NOT {IS_COINBASE}")
        .selectExpr(
            "*", f"left(txid, 1) IN ({quote_literals(HOLDOUT_DIGITS)}) AS held_out"
        )
        .select(
            "txid",
            "fee",
            "held_out",
            *aliased_columns(
                log_fee="IF(held_out, NULL, ln(fee))",
                time="CAST(block_time AS DOUBLE)",
                **FEATURES,
            ),
        )
    )
    quantile_levels = ", ".join(
        str(period / num_periods) for period in range(1, num_periods)
    )
    min_log_fee, max_log_fee, time_quantiles = (
        examples.filter("log_fee IS NOT NULL")
        .selectExpr(
            "min(log_fee)",
            "max(log_fee)",
            f"approx_percentile(time, array({quantile_levels}))",
        )
        .first()
    )
    if min_log_fee == max_log_fee:
        expected_fee_expr = (
            f"{MIN_FEE if min_log_fee is None else math.exp(min_log_fee)!r}D"
        )
    else:
        examples = _fit_predict(examples, sorted(set(time_quantiles)))
        expected_fee_expr = (
            f"exp(least(greatest(prediction, {min_log_fee!r}D), {max_log_fee!r}D))"
        )
    return examples.selectExpr(
        "txid", "fee", "held_out", f"{expected_fee_expr} AS expected_fee"
    )


def _fit_predict(examples: DataFrame, period_starts: list[float]) -> DataFrame:
    splits = [-math.inf, *period_starts, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="time", outputCol="period"
    ).transform(examples)
    encoded_df = (
        OneHotEncoder(inputCol="period", outputCol="level")
        .fit(bucketed_df)
        .transform(bucketed_df)
    )
    assembled_df = VectorAssembler(
        inputCols=[*FEATURES, "level"], outputCol="features"
    ).transform(encoded_df)
    regression = LinearRegression(
        labelCol="log_fee", solver="normal", regParam=RIDGE_PENALTY
    )
    return regression.fit(assembled_df.filter("log_fee IS NOT NULL")).transform(
        assembled_df
    )
