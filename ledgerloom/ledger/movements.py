"""Value transfer rankings and totals. Inputs must be deduplicated to the latest version of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import difference, total
from ledgerloom.functions.expressions import (
    aliased_columns,
    struct_expr,
    inline_structs,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.ranking import top_n_rows_per_group

GRAINS = {"month": "output_month", "block": "block_height", "tx": "txid"}


def get_largest_movements(outputs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top months, blocks and transactions by total output value, in a single pass over the outputs."""
    grain_keys_expr = inline_structs(
        struct_expr(grain=f"'{grain}'", subject=f"CAST({column} AS STRING)")
        for grain, column in GRAINS.items()
    )
    totals = (
        outputs.selectExpr(grain_keys_expr, "value")
        .groupBy("grain", "subject")
        .agg(
            *aliased_columns(
                total_value=total("value"),
                largest_output="max(value)",
                output_count="count(*)",
            )
        )
    )
    return top_n_rows_per_group(
        totals, ["grain"], ["total_value DESC", "subject"], limit
    ).selectExpr(
        "grain", "place", "subject", "total_value", "largest_output", "output_count"
    )


def get_largest_outputs(outputs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` outputs by value for each month."""
    ranked = top_n_rows_per_group(
        outputs, ["output_month"], ["value DESC", "txid", "vout_index"], limit
    )
    return ranked.selectExpr(
        "output_month",
        "place",
        "txid",
        "vout_index",
        "block_height",
        "scriptpubkey_address AS address",
        "value",
    )


def compute_transaction_totals(
    transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Compute input and output totals per transaction. ``unexplained`` is inputs minus outputs minus the fee."""
    key_columns = ("txid", "block_height")
    return (
        union_all(
            transactions.selectExpr(*key_columns, "true AS is_tx", "fee"),
            inputs.selectExpr(*key_columns, "true AS is_input", "prevout_value"),
            outputs.selectExpr(*key_columns, "true AS is_output", "value"),
        )
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                is_stored="bool_or(is_tx)",
                fee="max(fee)",
                input_count="count(is_input)",
                output_count="count(is_output)",
                input_value=total("prevout_value"),
                output_value=total("value"),
            )
        )
        .filter("is_stored")
        .selectExpr(
            "* EXCEPT (is_stored)",
            f"{difference('input_value', 'output_value', 'fee')} AS unexplained",
        )
    )
