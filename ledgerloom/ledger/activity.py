"""Address activity metrics by month and by block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.amounts import BALANCE_EXPR, IS_CREDIT, IS_DEBIT
from ledgerloom.functions.expressions import case_when_label, aliased_columns
from ledgerloom.functions.ranges import parse_month
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.ranking import add_running_aggregate


def count_monthly_addresses(
    ledger: DataFrame, months: Sequence[int] | None = None, distinct_only: bool = False
) -> DataFrame:
    """Return exact counts of ledger rows and distinct addresses per month, optionally filtered to ``months``."""
    return _count_addresses(
        _filter_months(ledger, months), ["address_month"], distinct_only
    )


def addresses_by_block(
    ledger: DataFrame,
    headers: DataFrame,
    months: Sequence[int] | None = None,
    distinct_only: bool = False,
) -> DataFrame:
    """Return exact counts of ledger rows and distinct addresses per block whose month and height match a header."""
    join_keys = ["address_month", "block_height"]
    counts = _count_addresses(
        _filter_months(ledger, months), [*join_keys, "block_hash"], distinct_only
    )
    header_keys = headers.selectExpr(
        "block_month AS address_month", "height AS block_height"
    ).distinct()
    return counts.join(header_keys, join_keys)


def _filter_months(ledger: DataFrame, months: Sequence[int] | None) -> DataFrame:
    return (
        ledger.filter(col("address_month").isin(*map(parse_month, months)))
        if months
        else ledger
    )


def _count_addresses(
    ledger: DataFrame, group_by: Sequence[str], distinct_only: bool
) -> DataFrame:
    aggregations = aliased_columns(
        ledger_rows="count(*)", unique_addresses="count(DISTINCT address)"
    )
    counts = ledger.groupBy(*group_by).agg(*aggregations)
    return counts.drop("ledger_rows") if distinct_only else counts


def count_address_roles(ledger: DataFrame) -> DataFrame:
    """Aggregate credits and debits by block height and address, labelling each as input, output or both."""
    activity_expr = case_when_label(
        "both", input=f"bool_and({IS_DEBIT})", output=f"bool_and({IS_CREDIT})"
    )
    return (
        ledger.filter(f"{IS_CREDIT} OR {IS_DEBIT}")
        .groupBy("block_height", "address")
        .agg(
            *aliased_columns(
                activity=activity_expr,
                tx_count="count(DISTINCT txid)",
                net_change=BALANCE_EXPR,
            )
        )
    )


def compute_address_growth(ledger: DataFrame) -> DataFrame:
    """Count active, new and returning addresses per block height, with a running total of known addresses."""
    active_df = ledger.select("address", "block_height").distinct()
    first_seen_df = active_df.groupBy("address").agg(
        *aliased_columns(block_height="min(block_height)")
    )
    counts = (
        union_all(
            active_df.selectExpr("block_height", "1 AS visit"),
            first_seen_df.selectExpr("block_height", "1 AS debut"),
        )
        .groupBy("block_height")
        .agg(
            *aliased_columns(
                active_addresses="count(visit)",
                new_addresses="count(debut)",
                returning_addresses="count(visit) - count(debut)",
            )
        )
    )
    return add_running_aggregate(
        counts, [], "block_height", "new_addresses", name="known_addresses"
    )
