"""UTXO tracking: find unspent outputs and link spent outputs to their spending transactions.

The input ledger must be deduplicated to the latest version of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import (
    BALANCE_EXPR,
    IS_CREDIT,
    IS_DEBIT,
    TOTAL_RECEIVED_EXPR,
    total,
)
from ledgerloom.functions.expressions import aliased_columns, all_non_empty
from ledgerloom.operators.joins import skew_join

# Join on the full UTXO key, never on the address alone, to avoid skew from high-volume addresses.
UTXO_KEY = ["utxo_txid", "utxo_vout", "address"]


def unspent_coins(ledger: DataFrame) -> DataFrame:
    """Return credits with no matching debit. Skewed UTXO keys are split across multiple tasks."""
    spent = ledger.filter(IS_DEBIT).select(*UTXO_KEY).distinct()
    unspent = skew_join(ledger.filter(IS_CREDIT), spent, UTXO_KEY, "left_anti")
    return unspent.select(
        "address",
        "txid",
        "source_index",
        "utxo_txid",
        "utxo_vout",
        "value",
        "block_height",
    )


def compute_holdings(ledger: DataFrame) -> DataFrame:
    """Compute each address's balance, UTXO count and value, and number of debits with no matching credit."""
    utxo_totals = ledger.groupBy(*UTXO_KEY).agg(
        *aliased_columns(
            credits=f"count_if({IS_CREDIT})",
            debits=f"count_if({IS_DEBIT})",
            paid=TOTAL_RECEIVED_EXPR,
            net=BALANCE_EXPR,
        )
    )
    return utxo_totals.groupBy("address").agg(
        *aliased_columns(
            balance=total("net"),
            unspent_count="sum(IF(debits = 0, credits, 0))",
            unspent_value=total("paid", where="debits = 0"),
            unmatched_debits="sum(IF(credits = 0, debits, 0))",
        )
    )


def get_traceable_debits(ledger: DataFrame) -> DataFrame:
    """Return debits with a non-empty ``address``, ``txid`` and ``utxo_txid``."""
    return ledger.filter(
        f"{IS_DEBIT} AND {all_non_empty('address', 'txid', 'utxo_txid')}"
    )


def build_spend_chains(debits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each debit to every credit with the same UTXO key.

    The result has all debit columns plus the credit's ``output_index``, ``output_value``,
    ``output_height``, ``output_time`` and ``output_month``.
    """
    credits = ledger.filter(IS_CREDIT).selectExpr(
        "txid AS utxo_txid",
        "utxo_vout",
        "address",
        "source_index AS output_index",
        "value AS output_value",
        "block_height AS output_height",
        "block_time AS output_time",
        "address_month AS output_month",
    )
    return debits.join(credits, UTXO_KEY)


def build_spend_links(ledger: DataFrame) -> DataFrame:
    """Return each spent output with its funding and spending transactions and its age when spent."""
    return build_spend_chains(get_traceable_debits(ledger), ledger).selectExpr(
        "address",
        "txid AS spending_txid",
        "source_index AS input_index",
        "utxo_txid AS prev_txid",
        "output_index",
        "utxo_vout AS prev_vout",
        "value AS input_value",
        "output_value",
        "output_month",
        "block_height - output_height AS age_blocks",
        "block_time - output_time AS age_seconds",
    )
