"""Removing stale blocks from the store after a chain reorganization."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import BALANCE_EXPR, difference, total_or_zero
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.ledger.blocks import add_block_totals
from ledgerloom.ledger.chain import find_chain_breaks, assign_chain_segments
from ledgerloom.plans.repair_record import RepairJournal
from ledgerloom.session import run_concurrently, sortable_splits
from ledgerloom.sources.scratch import ScratchScope, materialize
from ledgerloom.sources.tables import (
    DOWNSTREAM_TABLES,
    HEADERS,
    LEDGER,
    STORE_TABLES,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RollbackResult:
    """Every block stored before the rollback, with its chain position and current totals, plus the chain breaks."""

    blocks: DataFrame
    breaks: DataFrame


def roll_back_stale_blocks(store: Warehouse, target: Warehouse) -> RollbackResult:
    """Delete all rows of the blocks that ``assign_chain_segments`` marks as stale, in one commit.

    If a stale block had superseded the canonical block's row for a shared transaction, that row becomes current again.
    The target may be the store itself; otherwise it starts as a copy. Only the affected month partitions are rewritten.
    A rerun after an interruption completes the earlier run and reports on the blocks that it deleted.
    """
    target.adopt(store, STORE_TABLES)
    journal = RepairJournal(target, "rollback")
    if not journal.exists():
        with ScratchScope() as scratch, scratch.adopting():
            _drop_stale_blocks(target, journal)

    segments = journal.frame("segments")
    stale_count, root_count = segments.selectExpr(
        "count_if(stale)", "count_if(depth = 0)"
    ).first()
    logger.info(
        "%d blocks were stale, and %d have no stored parent", stale_count, root_count
    )
    current_rows = run_concurrently(
        target.spark,
        lambda table: target.stored(table).current(sifted=True),
        DOWNSTREAM_TABLES,
    )
    block_totals = add_block_totals(segments.drop("parent_hash"), *current_rows)
    blocks = materialize(
        block_totals.join(journal.frame("before"), "block_hash", "left").selectExpr(
            "* EXCEPT (fees, net_value, value_before)",
            f"{difference('net_value', total_or_zero('value_before'))} AS value_change",
        )
    )
    journal.close()
    return RollbackResult(blocks, find_chain_breaks(journal.frame("segments")))


def _drop_stale_blocks(target: Warehouse, journal: RepairJournal) -> None:
    segments = materialize(assign_chain_segments(target.current(HEADERS)))
    totals_before = (
        target.stored(LEDGER)
        .current(sifted=True)
        .groupBy("block_hash")
        .agg(*aliased_columns(value_before=BALANCE_EXPR))
    )
    stale_hashes = segments.filter("stale").select("block_hash")
    with sortable_splits(target.spark), target.changing(*STORE_TABLES) as write_txn:

        def delete_stale_rows(table: Table) -> None:
            write_txn.remove(
                table, stale_hashes.toDF("hash") if table == HEADERS else stale_hashes
            )

        run_concurrently(target.spark, delete_stale_rows, STORE_TABLES)
        journal.open(write_txn, {"segments": segments, "before": totals_before})
