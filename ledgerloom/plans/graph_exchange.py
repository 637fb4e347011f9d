"""Export the store as CSV files for a graph loader, and import those files into a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import IS_CREDIT, IS_DEBIT
from ledgerloom.functions.expressions import aliased_columns, all_non_empty
from ledgerloom.functions.ranges import MonthRange
from ledgerloom.graph.model import KIND_BY_TABLE
from ledgerloom.graph.projection import build_ledger_edges, transaction_vertices
from ledgerloom.graph.summaries import count_records_by_month, append_total_row
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import bloom_prefilter
from ledgerloom.plans.graph_sync import copy_missing_graph_tables
from ledgerloom.session import run_concurrently
from ledgerloom.sources.graph_csv import (
    FILE_SETS,
    INPUT_EDGE_FILES,
    OUTPUT_EDGE_FILES,
    VERTEX_FILES,
    CsvExportStore,
    FileSet,
)
from ledgerloom.sources.tables import LEDGER, LONG, TRANSACTIONS, Table
from ledgerloom.sources.warehouse import Warehouse


def export_csv(
    store: Warehouse,
    csv_store: CsvExportStore,
    months: MonthRange | None = None,
    superseded_too: bool = False,
) -> None:
    """Export vertices and edges for the given months (default: all).

    Only the store's current rows are used unless ``superseded_too`` is set.
    """

    def read_rows(table: Table) -> DataFrame:
        if superseded_too:
            return store.read(table).filter(
                months.covers(table.month) if months else "true"
            )
        return store.current_in(table, months)

    ledger = read_rows(LEDGER).filter(all_non_empty("utxo_txid"))
    records = {
        VERTEX_FILES: transaction_vertices(read_rows(TRANSACTIONS)),
        INPUT_EDGE_FILES: build_ledger_edges(ledger.filter(IS_DEBIT)),
        OUTPUT_EDGE_FILES: build_ledger_edges(
            ledger.filter(IS_CREDIT), credit_coin="utxo_txid"
        ),
    }
    csv_store.write(records, months)


def count_exported_records(
    csv_store: CsvExportStore, months: MonthRange | None = None
) -> DataFrame:
    """Count exported records per month, and append a grand total row with a null month."""
    kind_dfs = (
        csv_store.read(file_set, months).selectExpr(
            "block_month", f"'{KIND_BY_TABLE[file_set.table]}' AS kind"
        )
        for file_set in FILE_SETS
    )
    return append_total_row(count_records_by_month(union_all(*kind_dfs), months))


def read_exported_records(csv_store: CsvExportStore) -> DataFrame:
    """Read every exported record as a comma-separated string of its unquoted fields."""

    def read_records(file_set: FileSet) -> DataFrame:
        record_expr = f"concat_ws(',', {', '.join(file_set.table.columns)})"
        text_df = csv_store.read(file_set, as_text=True)
        return text_df.select(
            "block_month",
            *aliased_columns(file_name=f"'{file_set.name}'", record=record_expr),
        )

    return union_all(*map(read_records, FILE_SETS))


def import_csv(
    csv_store: CsvExportStore,
    store: Warehouse,
    target: Warehouse,
    months: MonthRange | None = None,
) -> DataFrame:
    """Upsert the CSV files for the given months (default: all) into the target's graph; return counts per kind.

    The target may be the store itself; otherwise it is initialized as a copy of the store's graph. Duplicate keys
    resolve to the record from the latest month, as if the months were loaded sequentially.
    """
    copy_missing_graph_tables(store, target)

    def load_file_set(file_set: FileSet) -> DataFrame:
        table = file_set.table
        key = list(file_set.table.key)
        existing = target.read(table, missing_ok=True)
        latest_expr = f"max(struct(block_month, {', '.join(table.properties)}))"
        deduplicated = (
            csv_store.read(file_set, months)
            .groupBy(*key)
            .agg(*aliased_columns(latest=latest_expr, records="count(*)"))
        )
        upserted = target.upsert(
            table.with_columns(records=LONG), deduplicated.selectExpr("*", "latest.*")
        )
        existing_keys = bloom_prefilter(existing, ", ".join(key), upserted).selectExpr(
            *key, "true AS was_there"
        )
        outcomes = upserted.join(existing_keys, key, "left").select(
            "records", "was_there"
        )
        return union_all(outcomes, existing.selectExpr("true AS is_stored")).select(
            *aliased_columns(
                kind=f"'{KIND_BY_TABLE[table]}'",
                records_read="coalesce(sum(records), 0)",
                replaced="count(was_there)",
                added="count(records) - count(was_there)",
                total_rows="count(is_stored) + count(records) - count(was_there)",
            )
        )

    return union_all(*run_concurrently(store.spark, load_file_set, FILE_SETS))
