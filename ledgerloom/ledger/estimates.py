"""Approximate aggregations using mergeable sketches, for queries whose exact result would shuffle every address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerloom.functions.expressions import (
    aliased_columns,
    struct_expr,
    inline_structs,
)

# 2**14 registers give a standard error of 0.8% and use 16 kB per day.
DAILY_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def estimate_daily_unique_addresses(
    ledger: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate daily, rolling-window and cumulative distinct address counts.

    The ledger is scanned once to build one HyperLogLog sketch per day; the windows only merge those sketches.
    """
    # Hash the address first: the sketch ignores empty strings, which must count as an address here.
    daily_sketches = ledger.groupBy("address_date").agg(
        *aliased_columns(
            sketch=f"hll_sketch_agg(xxhash64(address), {DAILY_SKETCH_BITS})"
        )
    )

    def window_estimate_expr(lookback_days: str) -> str:
        window_spec = f"ORDER BY unix_date(address_date) RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window_spec}))"

    return daily_sketches.select(
        "address_date",
        *aliased_columns(
            day_addresses="hll_sketch_estimate(sketch)",
            window_addresses=window_estimate_expr(f"{window_days - 1:d}"),
            total_addresses=window_estimate_expr("UNBOUNDED"),
        ),
    )


def estimate_value_quantiles(
    outputs: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate monthly value quantiles of current positive outputs. Each is an actual amount from that month."""
    positive_outputs = outputs.filter("value > 0").selectExpr(
        "output_month", "value", "CAST(value AS DOUBLE) AS size"
    )
    probabilities = ", ".join(f"{per_mille / 1000}" for per_mille in per_milles)
    quantiles_expr = inline_structs(
        struct_expr(per_mille=f"{p:d}", size=f"sizes[{i}]")
        for i, p in enumerate(per_milles)
    )
    estimates = (
        positive_outputs.groupBy("output_month")
        .agg(
            *aliased_columns(
                output_count="count(*)",
                sizes=f"approx_percentile(size, array({probabilities}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr("output_month", "output_count", quantiles_expr)
    )
    # The sketch stores doubles, so join the few estimates per month back to the outputs to recover exact amounts.
    return (
        positive_outputs.join(broadcast(estimates), ["output_month", "size"])
        .groupBy("output_month", "per_mille", "output_count")
        .agg(*aliased_columns(threshold="min(value)"))
    )


def find_hub_addresses(ledger: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return addresses that account for at least ``min_share`` of all ledger rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives. A second scan
    counts only those candidates, which avoids shuffling every address.
    """
    candidates = ledger.stat.freqItems(["address"], min_share / 2).selectExpr(
        "explode(address_freqItems) AS hub"
    )
    return (
        ledger.join(broadcast(candidates), expr("address = hub"), "left")
        .groupBy("hub")
        .agg(*aliased_columns(estimated_rows="count(*)"))
        .selectExpr(
            "hub AS address",
            "estimated_rows",
            "sum(estimated_rows) OVER () AS total_rows",
        )
        .filter(
            f"address IS NOT NULL AND estimated_rows >= total_rows * {min_share:.10f}"
        )
    )
