"""Commands that repair the store and the graph."""

from __future__ import annotations

from ledgerloom.cli.framework import (
    FAILURE,
    HEIGHT_OPTIONS,
    SUCCESS,
    TARGET_OPTION,
    Invocation,
    command,
    report_options,
)
from ledgerloom.plans import backfill, graph_repair, rollback, store_repair


@command(TARGET_OPTION, *HEIGHT_OPTIONS, *report_options())
def repair_store(run: Invocation) -> int:
    """Reload the heights that fail their audit against the node. Exits with 1 if any still fails afterwards."""
    heights = run.heights()
    result = store_repair.repair_store(run.store, run.target, heights)
    run.report("unaudited_heights", result.unaudited.orderBy("height"))
    run.report("still_failing", result.still_failing.orderBy("height"))
    run.report("store_repairs", result.changes.orderBy("height", "table_name"))
    return SUCCESS if result.still_failing.isEmpty() else FAILURE


@command(TARGET_OPTION, *report_options())
def roll_back(run: Invocation) -> None:
    """Remove stale blocks (those replaced by a competing block) from the five tables, and list chain breaks."""
    result = rollback.roll_back_stale_blocks(run.store, run.target)
    run.report("chain_breaks", result.breaks.orderBy("height"))
    run.report("stale_blocks", result.blocks.filter("stale").orderBy("height"))


@command(TARGET_OPTION, *report_options())
def backfill_prevouts(run: Invocation) -> None:
    """Backfill inputs from the outputs they spend, and add the missing debits to the ledger."""
    run.report(
        "backfilled",
        backfill.backfill_prevouts(run.store, run.target)
        .groupBy("status", "debit_added")
        .count(),
    )


@command(TARGET_OPTION, *report_options())
def repair_graph(run: Invocation) -> int:
    """Insert, update and delete vertices and edges to match the store. Exits with 1 if mismatches remain."""
    result = graph_repair.repair_graph(run.store, run.target)
    run.report("still_differing", result.still_differing)
    run.report("graph_repairs", result.repairs)
    return SUCCESS if result.still_differing.isEmpty() else FAILURE
