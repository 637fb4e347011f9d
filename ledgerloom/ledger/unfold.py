"""Flatten nested blocks into the five flat tables.

Every row inherits its block's ``revision`` and ``ingest_seq``, so re-ingesting a block simply emits
its rows again. None of these transformations shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.functions.amounts import sum_amount_array
from ledgerloom.functions.calendar import calendar_columns
from ledgerloom.functions.expressions import (
    is_empty,
    aliased_columns,
    all_non_empty,
    struct_expr,
)
from ledgerloom.sources.tables import (
    HEADERS,
    INPUTS,
    LEDGER,
    OUTPUTS,
    TRANSACTIONS,
    Table,
)

_BLOCK_CONTEXT_COLUMNS = (
    "hash AS block_hash",
    "height AS block_height",
    "time AS block_time",
    "mediantime AS block_mediantime",
    "revision",
    "ingest_seq",
)
_TX_CONTEXT_COLUMNS = ("block_hash", "block_height", "block_time", "txid", "hash")


def produces_credit(address: str) -> str:
    """Return a SQL predicate for outputs that produce a ledger credit: those with a non-empty address."""
    return all_non_empty(address)


def produces_debit(address: str, txid: str, vout: str, value: str) -> str:
    """Return a SQL predicate for inputs that produce a ledger debit: those with a known outpoint, address and value."""
    return f"({all_non_empty(address)} AND {txid} IS NOT NULL AND {vout} IS NOT NULL AND {value} IS NOT NULL)"


def header_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per block, without its transactions."""
    return blocks.drop("tx").select(
        "*", *aliased_columns(**calendar_columns("block", "time"))
    )


def transaction_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per transaction, pruning ``vin`` to coinbase, outpoint and sequence, and ``vout`` to value and n."""
    vin_struct = struct_expr(
        coinbase="i.coinbase", txid="i.txid", vout="i.vout", sequence="i.sequence"
    )
    transactions = _explode_with_block_context(blocks, "transaction", "inline(tx)")
    return transactions.selectExpr(
        "* EXCEPT (vin, vout)",
        f"transform(vin, i -> {vin_struct}) AS vin",
        f"transform(vout, o -> {struct_expr(value='o.value', n='o.n')}) AS vout",
    )


def input_rows(blocks: DataFrame) -> DataFrame:
    """Return one flat row per input, including the output it spends. ``vin_index`` is zero-based."""
    return _explode_elements(
        blocks, "vin", INPUTS, renamed={"txid": "vin_txid", "vout": "vin_vout"}
    )


def output_rows(blocks: DataFrame) -> DataFrame:
    """Return one flat row per output. ``vout_index`` is zero-based and may differ from the source field ``n``."""
    return _explode_elements(blocks, "vout", OUTPUTS, renamed={})


def build_credit_rows(outputs: DataFrame) -> DataFrame:
    """Build a ledger credit for each output with an address. The UTXO is identified by its array position."""
    return _select_ledger_columns(
        outputs.filter(produces_credit("scriptpubkey_address")),
        "output",
        address="scriptpubkey_address",
        utxo_txid="txid",
        utxo_vout="vout_index",
        source_index="vout_index",
        value_delta="value",
    )


def build_debit_rows(inputs: DataFrame) -> DataFrame:
    """Build a ledger debit for each input with a known outpoint, address and value."""
    return _select_ledger_columns(
        inputs.filter(
            produces_debit(
                "prevout_scriptpubkey_address", "vin_txid", "vin_vout", "prevout_value"
            )
        ),
        "input",
        address="prevout_scriptpubkey_address",
        utxo_txid="vin_txid",
        utxo_vout="vin_vout",
        source_index="vin_index",
        value="prevout_value",
        value_delta="-prevout_value",
    )


def ledger_rows(blocks: DataFrame) -> DataFrame:
    """Return the credit and debit rows derived from nested blocks."""
    return build_credit_rows(output_rows(blocks)).union(
        build_debit_rows(input_rows(blocks))
    )


_FLATTENERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    HEADERS.name: header_rows,
    TRANSACTIONS.name: transaction_rows,
    INPUTS.name: input_rows,
    OUTPUTS.name: output_rows,
    LEDGER.name: ledger_rows,
}


def flatten_blocks(blocks: DataFrame, table: Table) -> DataFrame:
    """Flatten nested blocks into rows for ``table``, which must be one of the five flat tables."""
    return _FLATTENERS[table.name](blocks)


def _explode_with_block_context(
    blocks: DataFrame, prefix: str, generator_expr: str
) -> DataFrame:
    """Explode transactions alongside their block context, computing calendar columns once per block."""
    calendar = calendar_columns(prefix, "time")
    return blocks.select("*", *aliased_columns(**calendar)).selectExpr(
        *_BLOCK_CONTEXT_COLUMNS, *calendar, generator_expr
    )


def _explode_elements(
    blocks: DataFrame, array_column: str, table: Table, renamed: dict[str, str]
) -> DataFrame:
    """Explode ``vin`` or ``vout`` to one row per element, flattening each nested field ``a.b`` to column ``a_b``."""
    prefix = table.month.removesuffix("_month")
    # Zip only the three required fields so nested schema pruning can skip the rest of each transaction.
    transactions = _explode_with_block_context(
        blocks, prefix, f"inline(arrays_zip(tx.txid, tx.hash, tx.{array_column}))"
    )
    paths = _get_leaf_paths(transactions.schema[array_column].dataType.elementType)
    path_by_column = {renamed.get(path, path.replace(".", "_")): path for path in paths}
    return transactions.selectExpr(
        "*", f"posexplode({array_column}) AS (position, element)"
    ).selectExpr(
        *_TX_CONTEXT_COLUMNS,
        f"CAST(position AS BIGINT) AS {array_column}_index",
        *(
            f"element.{path_by_column[column]} AS {column}"
            for column in table.columns
            if column in path_by_column
        ),
        *calendar_columns(prefix, "block_time"),
        "revision",
        "ingest_seq",
    )


def _get_leaf_paths(schema: StructType) -> list[str]:
    paths = []
    for field in schema:
        is_struct = isinstance(field.dataType, StructType)
        paths += (
            [f"{field.name}.{path}" for path in _get_leaf_paths(field.dataType)]
            if is_struct
            else [field.name]
        )
    return paths


def _select_ledger_columns(
    df: DataFrame, direction: str, **column_exprs: str
) -> DataFrame:
    """Project to the ledger schema. Columns with no mapping in ``column_exprs`` are passed through unchanged."""
    column_exprs["direction"] = f"'{direction}'"
    column_exprs.update(
        {
            f"address_{suffix}": f"{direction}_{suffix}"
            for suffix in ("datetime", "date", "month")
        }
    )
    return df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in LEDGER.columns)
    )


def _sum_per_block(per_tx_expr: str) -> str:
    return f"aggregate(tx, 0L, (so_far, t) -> so_far + {per_tx_expr})"


def _count_elements(input_condition: str, output_condition: str) -> str:
    return _sum_per_block(
        f"size(filter(t.vin, i -> {input_condition})) + size(filter(t.vout, o -> {output_condition}))"
    )


_SPENDER = "i.prevout.scriptpubkey.address"
_PAYEE = "o.scriptpubkey.address"

# Expected counts and totals for a flattened block, as SQL expressions over its nested ``tx`` array.
BLOCK_METRICS = {
    "tx_count": "CAST(array_size(tx) AS BIGINT)",
    "input_count": _sum_per_block("size(t.vin)"),
    "output_count": _sum_per_block("size(t.vout)"),
    "witness_items": _sum_per_block(
        "aggregate(t.vin, 0L, (items, i) -> items + size(i.txinwitness))"
    ),
    "null_addresses": _count_elements(is_empty(_SPENDER), is_empty(_PAYEE)),
    "ledger_count": _count_elements(
        produces_debit(_SPENDER, "i.txid", "i.vout", "i.prevout.value"),
        produces_credit(_PAYEE),
    ),
    "output_value": sum_amount_array("flatten(transform(tx, t -> t.vout.value))"),
    "prevout_value": sum_amount_array(
        "flatten(transform(tx, t -> t.vin.prevout.value))"
    ),
    "fee_value": sum_amount_array("tx.fee"),
}


def block_metric_exprs(*names: str) -> list[str]:
    """Return aliased select expressions for the given block metrics."""
    return [f"{BLOCK_METRICS[name]} AS {name}" for name in names]
