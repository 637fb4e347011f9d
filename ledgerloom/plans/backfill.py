"""Backfill prevouts omitted by the node by joining inputs to the outputs they spend."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import (
    case_when_label,
    aliased_columns,
    all_non_empty,
)
from ledgerloom.ledger.unfold import build_debit_rows, flatten_blocks
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import broadcast_if_small, bloom_prefilter, skew_join
from ledgerloom.operators.versions import LATEST_FIRST_ORDER, first_per_key
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    INPUTS,
    LEDGER,
    NESTED_BLOCKS,
    NESTED_PAYMENTS,
    OUTPUTS,
    TEXT,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

# ``status`` is null for inputs that do not reference a previous output.
COMPLETED_INPUTS = replace(INPUTS, name="completed_inputs").with_columns(status=TEXT)

_PREVOUT_ADDRESS_SQL = "nullif(prevout_scriptpubkey_address, '')"


def fill_input_prevouts(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Fill each current input's missing prevout fields from the output it spends, and add a ``status`` column.

    The status is ``no_source`` if that output is not found, ``conflict`` if the two disagree on value or address,
    ``filled`` if either field was copied from the output, and ``unchanged`` otherwise.
    """
    source_outputs = outputs.select(
        *aliased_columns(vin_txid="txid", vin_vout="vout_index"),
        *aliased_columns(
            source="struct(value, nullif(scriptpubkey_address, '') AS address)"
        ),
    )
    status = case_when_label(
        "unchanged",
        no_source="source IS NULL",
        conflict=f"prevout_value <> source.value OR {_PREVOUT_ADDRESS_SQL} <> source.address",
        filled="prevout_value IS NULL AND source.value IS NOT NULL "
        f"OR {_PREVOUT_ADDRESS_SQL} IS NULL AND source.address IS NOT NULL",
    )
    fill_exprs = {
        "prevout_value": "coalesce(prevout_value, source.value)",
        "prevout_scriptpubkey_address": f"coalesce({_PREVOUT_ADDRESS_SQL}, source.address, prevout_scriptpubkey_address)",
    }
    return (
        skew_join(inputs, source_outputs, ["vin_txid", "vin_vout"], "left")
        .selectExpr(
            "*",
            f"IF({all_non_empty('vin_txid')} AND vin_vout IS NOT NULL, {status}, NULL) AS status",
        )
        .selectExpr(
            f"* EXCEPT (source, {', '.join(fill_exprs)})",
            *(
                f"IF(status = 'filled', {expr}, {name}) AS {name}"
                for name, expr in fill_exprs.items()
            ),
        )
    )


def backfill_prevouts(store: Warehouse, target: Warehouse) -> DataFrame:
    """Write ``completed_inputs`` and append any missing debits for the filled inputs to the ledger.

    Stored rows are unioned with rows from pending nested blocks, so either can supply prevouts for the other. The
    target may be the store itself; otherwise its ledger is initialized as a copy of the store's. Returns one row per
    input that references a previous output.
    """
    target.adopt(store, [LEDGER])
    inputs = _union_latest_rows(store, INPUTS, NESTED_BLOCKS)
    outputs = _union_latest_rows(store, OUTPUTS, NESTED_PAYMENTS)
    target.replace(COMPLETED_INPUTS, fill_input_prevouts(inputs, outputs))
    completed = target.read(COMPLETED_INPUTS).filter("status IS NOT NULL")

    debits = build_debit_rows(completed.filter("status = 'filled'"))
    existing_keys = bloom_prefilter(
        target.read(LEDGER).select(*LEDGER.key), "txid", debits
    ).distinct()
    new_debits = materialize(debits.join(existing_keys, list(LEDGER.key), "left_anti"))
    with target.changing(LEDGER) as changes:
        changes.append(LEDGER, new_debits)

    added_flags = broadcast_if_small(
        new_debits.selectExpr("txid", "source_index AS vin_index", "true AS is_added")
    )
    return completed.join(added_flags, list(INPUTS.key), "left").select(
        *INPUTS.key,
        "block_height",
        "status",
        *aliased_columns(
            address=_PREVOUT_ADDRESS_SQL,
            value="prevout_value",
            debit_added="is_added IS NOT NULL",
        ),
    )


def _union_latest_rows(
    store: Warehouse, table: Table, nested_table: Table
) -> DataFrame:
    """Return the latest row per key across a table and the nested blocks.

    On a version tie, the nested block's row is preferred because it is the original.
    """
    pending = flatten_blocks(
        store.read(nested_table, missing_ok=True), table
    ).selectExpr("*", "true AS is_waiting")
    combined = union_all(store.read(table, missing_ok=True), pending)
    return first_per_key(
        combined, table.key, [*LATEST_FIRST_ORDER, "is_waiting DESC"]
    ).drop("is_waiting")
