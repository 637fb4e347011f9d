"""Reconcile the graph with the store, up to the graph's current tip."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import double_to_amount
from ledgerloom.functions.expressions import at_most, case_when_label, aliased_columns
from ledgerloom.graph.model import KIND_BY_TABLE, get_graph_tip
from ledgerloom.graph.projection import resolve_edge_conflicts, transaction_vertices
from ledgerloom.operators.frames import union_all
from ledgerloom.plans.repair_record import RepairJournal
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import ScratchScope, materialize
from ledgerloom.sources.tables import (
    EDGE_KEY,
    GRAPH_TABLES,
    LEDGER,
    TRANSACTIONS,
    TX_VERTICES,
    WIDE_EDGE_TABLES,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphRepairResult:
    """The vertices and edges that were added, corrected or removed, and any discrepancies that remain."""

    repairs: DataFrame
    still_differing: DataFrame


def repair_graph(store: Warehouse, target: Warehouse) -> GraphRepairResult:
    """Add missing rows up to the graph's tip, correct mismatched rows, and remove rows with no current source row.

    The target may be the store itself; otherwise it is initialized as a copy of the store's graph. Repairs are applied
    as upserts in a single commit, so rows that are already correct are not rewritten.
    """
    target.adopt(store, (TX_VERTICES, *WIDE_EDGE_TABLES))
    journal = RepairJournal(target, "graph")
    with ScratchScope() as scratch:
        expected_dfs = run_concurrently(
            store.spark,
            lambda table: scratch.write(_get_expected_rows(store, table)),
            GRAPH_TABLES,
        )

        def diff_tables(tip: int | None) -> list[DataFrame]:
            return [
                _find_discrepancies(table, df, target.read(table), tip)
                for table, df in zip(GRAPH_TABLES, expected_dfs)
            ]

        if not journal.exists():
            tip = get_graph_tip(target.read(TX_VERTICES))
            discrepancies = run_concurrently(
                store.spark, scratch.write, diff_tables(tip)
            )
            with target.changing(*GRAPH_TABLES) as changes:
                for table, rows in zip(GRAPH_TABLES, discrepancies):
                    changes.upsert(
                        table,
                        rows.selectExpr(
                            *table.key, "due.*", "action = 'removed' AS removed"
                        ),
                    )
                journal.open(
                    changes, {"repairs": _union_discrepancies(discrepancies)}, tip=tip
                )
        still_differing = materialize(
            _union_discrepancies(diff_tables(journal.fact("tip")))
        )
    journal.close()
    logger.info(
        "%d vertices and edges still differ from the store", still_differing.count()
    )
    return GraphRepairResult(journal.frame("repairs"), still_differing)


def _get_expected_rows(store: Warehouse, table: Table) -> DataFrame:
    """Derive the expected keys, block heights and properties (the ``due`` struct) from the store's current rows."""
    if table == TX_VERTICES:
        rows = transaction_vertices(store.current(TRANSACTIONS))
    else:
        rows = resolve_edge_conflicts(store.current(LEDGER), table)
    return rows.selectExpr(
        *table.key, "block_height", f"struct({', '.join(table.properties)}) AS due"
    )


def _find_discrepancies(
    table: Table, expected: DataFrame, stored: DataFrame, tip: int | None
) -> DataFrame:
    """Return the keys that need a repair ``action``, with their expected (``due``) and ``stored`` properties."""
    equality_checks = {name: f"stored.{name} = due.{name}" for name in table.properties}
    if "value" in equality_checks:
        same_amount = (
            f"{double_to_amount('stored.value')} = {double_to_amount('due.value')}"
        )
        equality_checks["value"] = f"({equality_checks['value']} OR {same_amount})"
    action = case_when_label(
        removed="due IS NULL",
        added=f"stored IS NULL AND {at_most('block_height', tip)}",
        corrected=f"stored IS NOT NULL AND ({' AND '.join(equality_checks.values())}) IS NOT TRUE",
    )
    stored = stored.selectExpr(
        *table.key, f"struct({', '.join(table.properties)}) AS stored"
    )
    joined = expected.join(stored, list(table.key), "full")
    return joined.selectExpr("*", f"{action} AS action").filter("action IS NOT NULL")


def _union_discrepancies(discrepancies: list[DataFrame]) -> DataFrame:
    """Union the discrepancies of the three graph tables into one DataFrame, with vertex ids in ``src``."""
    dfs = []
    for table, rows in zip(GRAPH_TABLES, discrepancies):
        is_vertex = table == TX_VERTICES
        key = dict(zip(EDGE_KEY, ("vid", "''", "0L") if is_vertex else EDGE_KEY))
        before, after = (
            "double(NULL)" if is_vertex else f"{side}.value"
            for side in ("stored", "due")
        )
        values = aliased_columns(value_before=before, value_after=after)
        dfs.append(
            rows.select(
                *aliased_columns(kind=f"'{KIND_BY_TABLE[table]}'", **key),
                "action",
                "block_height",
                *values,
            )
        )
    return union_all(*dfs)
