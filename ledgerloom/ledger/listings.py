"""Sorted listings of stored rows, including duplicates and superseded versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import BALANCE_EXPR
from ledgerloom.functions.expressions import is_empty, aliased_columns
from ledgerloom.functions.ranges import between
from ledgerloom.operators.ranking import add_row_numbers
from ledgerloom.sources.tables import LEDGER

# Sort order a graph loader uses to paginate one month of the ledger.
LOAD_ORDER = (
    "block_height",
    "txid",
    "direction",
    "source_index",
    "address",
    "utxo_txid",
    "utxo_vout",
    "ingest_seq",
)
PAGE_SIZE = 2000

# Output columns for ledger listings: key columns first, with the month as the only calendar column.
LEDGER_LISTING_COLUMNS = (
    *LEDGER.sorted_by,
    *(
        name
        for name in LEDGER.properties
        if name not in ("address_datetime", "address_date")
    ),
)


def outputs_without_address(
    outputs: DataFrame, height: int | None = None, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` outputs with no address, optionally filtered by height."""
    return _list_rows_without_address(
        outputs, "output", "vout_index", "n", "scriptpubkey", height, limit
    )


def inputs_without_address(
    inputs: DataFrame, height: int | None = None, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` inputs with no address, including coinbase inputs, optionally filtered by height."""
    null_n_expr = "CAST(NULL AS BIGINT)"
    return _list_rows_without_address(
        inputs, "input", "vin_index", null_n_expr, "prevout_scriptpubkey", height, limit
    )


def _list_rows_without_address(
    df: DataFrame,
    side: str,
    index_column: str,
    n_expr: str,
    script_prefix: str,
    height: int | None,
    limit: int,
) -> DataFrame:
    return (
        df.filter(
            f"{is_empty(f'{script_prefix}_address')} AND {between('block_height', height, height)}"
        )
        .orderBy("block_height", "txid", index_column, "ingest_seq")
        .limit(limit)
        .selectExpr(
            f"'{side}' AS side",
            "block_height",
            "block_hash",
            "txid",
            f"{index_column} AS source_index",
            f"{n_expr} AS n",
            f"{script_prefix}_type AS script_type",
            f"{script_prefix}_address AS address",
        )
    )


def paginate_rows(
    ledger: DataFrame, columns: list[str], page_rows: int = PAGE_SIZE
) -> DataFrame:
    """Add each row's number in its month's load order (``place``) and its page's offset (``row_offset``)."""
    numbered = add_row_numbers(ledger, ["address_month"], LOAD_ORDER, keep=columns)
    return numbered.selectExpr(
        "*", f"(place - 1) DIV {page_rows:d} * {page_rows:d} AS row_offset"
    )


def summarize_ledger_pages(ledger: DataFrame, page_rows: int = PAGE_SIZE) -> DataFrame:
    """Return one row per month and page with its row count, first and last keys, and net value."""
    first_key, last_key = (
        f"{agg_func}(struct(block_height, txid))" for agg_func in ("min", "max")
    )
    return (
        paginate_rows(ledger, ["block_height", "txid", "value_delta"], page_rows)
        .groupBy("address_month", "row_offset")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                first_height=f"{first_key}.block_height",
                first_txid=f"{first_key}.txid",
                last_height=f"{last_key}.block_height",
                last_txid=f"{last_key}.txid",
                net_value=BALANCE_EXPR,
            )
        )
    )
