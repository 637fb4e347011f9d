"""Consistency checks across the store's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import difference
from ledgerloom.functions.expressions import case_when_label, is_empty, aliased_columns
from ledgerloom.functions.ranges import ALL_HEIGHTS, HeightRange
from ledgerloom.ledger.blocks import get_latest_headers
from ledgerloom.ledger.coins import compute_holdings
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import bloom_prefilter, skew_join
from ledgerloom.operators.versions import get_latest_rows
from ledgerloom.sources.tables import TRANSACTIONS

FLATTEN_METRICS = (
    "tx_count",
    "tx_vin_sum",
    "tx_vout_sum",
    "inputs_count",
    "outputs_count",
    "input_null_address_count",
    "output_null_address_count",
    "ledger_count",
)

# Invariants for a block that was fully flattened exactly once, numbered from 1.
FLATTEN_INVARIANTS = (
    "ntx <=> tx_count",
    "tx_vin_sum = inputs_count",
    "tx_vout_sum = outputs_count",
    "ledger_count = inputs_count + outputs_count - input_null_address_count - output_null_address_count",
)

# Blocks and transactions both have a field named hash; this detects rows where the two were mixed up.
_HAS_TX_HASH_AS_BLOCK_HASH = "block_hash IN (hash, txid)"


def unfold_counts(
    headers: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    ledger: DataFrame,
    heights: HeightRange = ALL_HEIGHTS,
) -> DataFrame:
    """Return each table's row counts per height and the number of the first violated invariant.

    A block that was inserted twice fails when all stored rows are passed in, but not when only current rows are.
    If the range has both bounds, every height in it is expected, and a height without a header fails.
    """

    def select_metrics(df: DataFrame, **metric_exprs: str) -> DataFrame:
        metric_columns = (
            f"CAST({expr} AS INT) AS {metric}" for metric, expr in metric_exprs.items()
        )
        return df.selectExpr("block_height AS height", *metric_columns)

    metric_dfs = [
        get_latest_headers(headers).selectExpr("height", "ntx", "true AS is_expected"),
        select_metrics(
            transactions,
            tx_count="1",
            tx_vin_sum="size(vin.sequence)",
            tx_vout_sum="size(vout.n)",
        ),
        select_metrics(
            inputs,
            inputs_count="1",
            input_null_address_count=is_empty("prevout_scriptpubkey_address"),
        ),
        select_metrics(
            outputs,
            outputs_count="1",
            output_null_address_count=is_empty("scriptpubkey_address"),
        ),
        select_metrics(ledger, ledger_count="1"),
    ]
    if heights.start is not None and heights.stop is not None:
        expected_heights_df = headers.sparkSession.range(
            heights.start, heights.stop + 1
        )
        metric_dfs.append(
            expected_heights_df.selectExpr("id AS height", "true AS is_expected")
        )
    sum_exprs = {metric: f"coalesce(sum({metric}), 0)" for metric in FLATTEN_METRICS}
    when_clauses = " ".join(
        f"WHEN NOT ({rule}) THEN {number}"
        for number, rule in enumerate(FLATTEN_INVARIANTS, 1)
    )
    return (
        union_all(*metric_dfs)
        .filter(heights.covers("height"))
        .groupBy("height")
        .agg(
            *aliased_columns(
                is_expected="bool_or(is_expected)", ntx="max(ntx)", **sum_exprs
            )
        )
        .filter("is_expected")
        .selectExpr(
            "height",
            "ntx",
            *FLATTEN_METRICS,
            f"CASE {when_clauses} END AS first_failed",
        )
    )


def check_block_hashes(
    headers: DataFrame, transactions: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return three invalid-row counts over all stored rows; each is 0 if every row has its block's hash."""
    hash_counts_df = (
        union_all(
            transactions.selectExpr(
                "block_hash", f"{_HAS_TX_HASH_AS_BLOCK_HASH} AS own_hash"
            ),
            headers.selectExpr("hash AS block_hash", "true AS is_header"),
        )
        .groupBy("block_hash")
        .agg(
            *aliased_columns(
                own="count_if(own_hash)",
                orphans="IF(count(is_header) = 0, count(own_hash), 0)",
            )
        )
    )
    counts_df = union_all(
        hash_counts_df,
        ledger.filter(_HAS_TX_HASH_AS_BLOCK_HASH).selectExpr("true AS own_in_ledger"),
    ).agg(
        *aliased_columns(
            bad_block_hash_rows="coalesce(sum(own), 0)",
            bad_address_block_hash_rows="count(own_in_ledger)",
            orphan_transaction_block_hash_rows="coalesce(sum(orphans), 0)",
        )
    )
    checks_df = counts_df.unpivot([], counts_df.columns, "check_name", "bad_rows")
    return checks_df.selectExpr("*", "bad_rows = 0 AS passed")


def find_orphan_transactions(headers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Given all stored rows, return current transactions whose block hash has no header, with the likely cause."""
    header_hashes_df = headers.selectExpr("hash AS block_hash")
    unknown_hashes_df = (
        transactions.select("block_hash")
        .distinct()
        .join(header_hashes_df, "block_hash", "left_anti")
    )
    candidates_df = bloom_prefilter(
        transactions,
        "txid",
        bloom_prefilter(transactions, "block_hash", unknown_hashes_df),
    )
    unmatched_df = get_latest_rows(candidates_df, TRANSACTIONS.key).join(
        header_hashes_df, "block_hash", "left_anti"
    )
    stored_heights_df = headers.selectExpr(
        "height AS block_height", "true AS height_is_stored"
    ).distinct()
    cause_expr = case_when_label(
        "no_block", own_hash=_HAS_TX_HASH_AS_BLOCK_HASH, other_block="height_is_stored"
    )
    return skew_join(
        unmatched_df, stored_heights_df, ["block_height"], "left"
    ).selectExpr("txid", "block_hash", "block_height", f"{cause_expr} AS cause")


def find_unreconciled_balances(ledger: DataFrame) -> DataFrame:
    """Return addresses whose balance in the current ledger differs from the sum of their unspent coins."""
    diff_expr = f"{difference('balance', 'unspent_value')} AS difference"
    holdings_df = compute_holdings(ledger).selectExpr(
        "address", "balance", "unspent_value", diff_expr, "unmatched_debits"
    )
    return holdings_df.filter("difference <> 0")
