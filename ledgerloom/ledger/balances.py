"""Address balances, profiles and statements.

These functions expect the current version of each ledger row. Balances sum ``value_delta`` over all rows
regardless of direction; received and spent amounts include only credits and debits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import (
    BALANCE_EXPR,
    IS_CREDIT,
    IS_DEBIT,
    TOTAL_RECEIVED_EXPR,
    TOTAL_SPENT_EXPR,
    difference,
)
from ledgerloom.functions.expressions import aliased_columns, all_non_empty
from ledgerloom.ledger.coins import compute_holdings
from ledgerloom.operators.ranking import add_running_aggregate, top_n_rows


def balances(ledger: DataFrame) -> DataFrame:
    """Compute the balance of each address. It can be negative if a debit has no matching credit."""
    return ledger.groupBy("address").agg(*aliased_columns(balance=BALANCE_EXPR))


def compute_received_totals(ledger: DataFrame) -> DataFrame:
    """Compute the total received and the largest single output for each address with a credit."""
    return (
        ledger.filter(IS_CREDIT)
        .groupBy("address")
        .agg(
            *aliased_columns(
                total_received=TOTAL_RECEIVED_EXPR, largest_output="max(value)"
            )
        )
    )


def profiles(ledger: DataFrame) -> DataFrame:
    """Compute each address's credit and debit counts and totals, balance, and first and last activity."""
    return ledger.groupBy("address").agg(
        *aliased_columns(
            credits=f"count_if({IS_CREDIT})",
            debits=f"count_if({IS_DEBIT})",
            received=TOTAL_RECEIVED_EXPR,
            spent=TOTAL_SPENT_EXPR,
            balance=BALANCE_EXPR,
            tx_count="count(DISTINCT txid)",
            first_height="min(block_height)",
            last_height="max(block_height)",
            first_time="min(block_time)",
            last_time="max(block_time)",
        )
    )


def statements(ledger: DataFrame) -> DataFrame:
    """Compute the amounts received and spent and the running balance per address and block height."""
    block_totals = ledger.groupBy("address", "block_height").agg(
        *aliased_columns(
            received=TOTAL_RECEIVED_EXPR,
            spent=TOTAL_SPENT_EXPR,
            tx_count="count(DISTINCT txid)",
            change=BALANCE_EXPR,
        )
    )
    return add_running_aggregate(
        block_totals, ["address"], "block_height", "change", name="balance"
    ).drop("change")


def monthly_balances(ledger: DataFrame) -> DataFrame:
    """Compute the opening and closing balance per address and active month.

    The window runs over monthly aggregates, so each partition has one row per month even for high-volume addresses.
    """
    closing_balance_expr = (
        "sum(net_change) OVER (PARTITION BY address ORDER BY address_month)"
    )
    return (
        ledger.groupBy("address", "address_month")
        .agg(*aliased_columns(net_change=BALANCE_EXPR))
        .selectExpr("*", f"{closing_balance_expr} AS closing_balance")
        .selectExpr(
            "address",
            "address_month",
            f"{difference('closing_balance', 'net_change')} AS opening_balance",
            "net_change",
            "closing_balance",
        )
    )


def get_richest_addresses(ledger: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` addresses by balance, with their UTXO counts."""
    holdings = compute_holdings(ledger.filter(all_non_empty("address"))).select(
        "address", "balance", "unspent_count"
    )
    return top_n_rows(holdings, ["balance DESC", "address"], limit)
