"""Aggregations of the stored tables by block, height and month.

Unless stated otherwise, inputs must be deduplicated to the latest version of each row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import AMOUNT_TYPE, total_or_zero, total
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.versions import get_latest_rows
from ledgerloom.sources.tables import (
    HEADERS,
    INPUTS,
    LEDGER,
    OUTPUTS,
    TRANSACTIONS,
    Table,
)

# Maps each table to its report label and the amount expression to sum.
TABLE_TOTAL_SPECS = {
    HEADERS: ("blocks", f"CAST(NULL AS {AMOUNT_TYPE})"),
    TRANSACTIONS: ("transactions", "fee"),
    INPUTS: ("inputs", "prevout_value"),
    OUTPUTS: ("outputs", "value"),
    LEDGER: ("ledger", "value_delta"),
}


def get_latest_headers(headers: DataFrame) -> DataFrame:
    """Return the latest header at each height, resolving heights that have competing blocks."""
    return get_latest_rows(headers, ["height"])


def get_blocks_by_height(headers: DataFrame) -> DataFrame:
    """Return the latest block at each height and the number of blocks stored at that height."""
    block_counts = headers.groupBy("height").agg(
        *aliased_columns(hashes_at_height="count(*)")
    )
    latest_blocks = get_latest_headers(headers).selectExpr(
        "height",
        "hash AS block_hash",
        "time AS block_time",
        "block_month",
        "ntx",
        "confirmations",
        "revision",
        "nullif(previousblockhash, '') AS previousblockhash",
    )
    return latest_blocks.join(block_counts, "height")


def month_boundaries(headers: DataFrame) -> DataFrame:
    """Compute each month's height range and the minimum height of any later month, using all stored headers.

    Block times are not monotonic in height, so a monthly load must resume at ``next_start``, which may be
    below ``last_height``. The unpartitioned window only processes one row per month.
    """
    later_months_window = "OVER (ORDER BY block_month DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        headers.groupBy("block_month")
        .agg(
            *aliased_columns(
                blocks="count(DISTINCT hash)",
                first_height="min(height)",
                last_height="max(height)",
            )
        )
        .selectExpr("*", f"min(first_height) {later_months_window} AS next_start")
        .selectExpr("*", "next_start IS NULL AS is_latest")
    )


def block_summaries(
    headers: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Aggregate transactions, fees, inputs, outputs and unique addresses for each height that has a header."""
    addresses = ledger.select("block_height", "address").distinct()
    metrics = (
        union_all(
            transactions.selectExpr("block_height AS height", "1 AS is_tx", "fee"),
            inputs.selectExpr(
                "block_height AS height", "1 AS is_input", "prevout_value"
            ),
            outputs.selectExpr("block_height AS height", "1 AS is_output", "value"),
            addresses.selectExpr("block_height AS height", "1 AS is_address"),
        )
        .groupBy("height")
        .agg(
            *aliased_columns(
                tx_count="count(is_tx)",
                fees="sum(fee)",
                input_count="count(is_input)",
                input_value="sum(prevout_value)",
                output_count="count(is_output)",
                output_value="sum(value)",
                largest_output="max(value)",
                unique_addresses="count(is_address)",
            )
        )
    )
    return (
        get_latest_headers(headers)
        .join(metrics, "height", "left")
        .select(
            "height",
            *aliased_columns(
                block_hash="hash",
                block_time="time",
                tx_count="coalesce(tx_count, 0)",
                fees=total_or_zero("fees"),
                input_count="coalesce(input_count, 0)",
                input_value=total_or_zero("input_value"),
                output_count="coalesce(output_count, 0)",
                output_value=total_or_zero("output_value"),
                largest_output="largest_output",
                unique_addresses="coalesce(unique_addresses, 0)",
            ),
        )
    )


def compute_table_totals(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute row counts and amount totals per table and month, for reconciling two loads."""
    labelled_dfs = []
    for table, df in tables.items():
        label, amount = TABLE_TOTAL_SPECS[table]
        labelled_dfs.append(
            df.select(
                *aliased_columns(
                    table_name=f"'{label}'", block_month=table.month, amount=amount
                )
            )
        )
    return (
        union_all(*labelled_dfs)
        .groupBy("table_name", "block_month")
        .agg(*aliased_columns(current_rows="count(*)", value_sum=total("amount")))
    )


def add_block_totals(
    blocks: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Add per-table row counts, total fees and net value for each ``block_hash``."""
    count_columns = ("tx_rows", "input_rows", "output_rows", "ledger_rows")
    sum_columns = ("fees", "net_value")
    tagged_rows = union_all(
        transactions.selectExpr("block_hash", "true AS tx_rows", "fee AS fees"),
        inputs.selectExpr("block_hash", "true AS input_rows"),
        outputs.selectExpr("block_hash", "true AS output_rows"),
        ledger.selectExpr(
            "block_hash", "true AS ledger_rows", "value_delta AS net_value"
        ),
    )
    agg_exprs = {name: f"count({name})" for name in count_columns} | {
        name: f"sum({name})" for name in sum_columns
    }
    return blocks.join(
        tagged_rows.groupBy("block_hash").agg(*aliased_columns(**agg_exprs)),
        "block_hash",
        "left",
    ).selectExpr(
        *blocks.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        *(f"{total_or_zero(name)} AS {name}" for name in sum_columns),
    )
