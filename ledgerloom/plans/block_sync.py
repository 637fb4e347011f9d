"""Incrementally load node replies into the five store tables, resuming where the previous load ended."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.calendar import utc_month
from ledgerloom.functions.expressions import case_when_label, aliased_columns
from ledgerloom.functions.ranges import ALL_HEIGHTS, HeightRange, between
from ledgerloom.ledger.unfold import BLOCK_METRICS, flatten_blocks
from ledgerloom.operators.frames import collect_scalar, union_all
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.operators.versions import get_latest_rows_where
from ledgerloom.plans.intake import INTAKE_TABLES, BlockIngestor
from ledgerloom.session import run_concurrently
from ledgerloom.sources.replies import (
    select_best_replies,
    parse_replies,
    get_rejected_replies,
    get_valid_blocks,
)
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    HEADERS,
    NESTED_BLOCKS,
    NODE_REPLIES,
    REJECTED_REPLIES,
    STORE_TABLES,
    TRANSACTIONS,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BlockSyncResult:
    """A sync's start height, one summary row per loaded height, and the height at which it failed, if any."""

    start: int
    synced: DataFrame
    failed_height: int | None
    failure: str | None


def append_blocks(
    blocks: DataFrame,
    target: Warehouse,
    tables: tuple[Table, ...] = STORE_TABLES,
    receipt: str | None = None,
) -> None:
    """Flatten nested blocks and append them to the target's tables in a single commit.

    ``receipt`` names an optional idempotency marker directory, created in the same commit. If it already exists, the
    append is skipped.
    """
    target.recover(*tables)
    if receipt and (target.root / receipt).exists():
        return
    with target.changing(*tables) as changes:
        run_concurrently(
            target.spark,
            lambda table: changes.append(table, flatten_blocks(blocks, table)),
            tables,
        )
        if receipt:
            changes.commit.replacing(receipt).make_folder()


def normalise_replies(replies: DataFrame, target: Warehouse) -> DataFrame:
    """Write valid replies as nested blocks and invalid ones with their rejection reason; return all parsed replies."""
    parsed = materialize(parse_replies(replies))
    rows_by_table = {
        NESTED_BLOCKS: get_valid_blocks(parsed),
        REJECTED_REPLIES: get_rejected_replies(parsed),
    }
    run_concurrently(
        target.spark,
        lambda table: target.replace(table, rows_by_table[table]),
        rows_by_table,
    )
    return parsed


def sync_blocks(
    store: Warehouse,
    target: Warehouse,
    heights: HeightRange = ALL_HEIGHTS,
    dry_run: bool = False,
) -> BlockSyncResult:
    """Append a block for each height that has replies, stopping at the first height whose replies are all invalid.

    The target may be the store itself; otherwise it continues from the store's data. Without a start height, the sync
    resumes above the highest stored block, or at that block if some of its transactions are missing. All writes go
    into a single commit, and replies already processed by a sync or a follower are not stored again.
    """
    if not dry_run:
        target.recover(*INTAKE_TABLES)
    ingestor = BlockIngestor(store, target)
    tip = collect_scalar(ingestor.stored_so_far(HEADERS), "max(height)")
    start = heights.start
    if start is None and tip is None:
        start = 0

    replies = store.read(NODE_REPLIES).filter(
        between("height", tip if start is None else start, heights.stop)
    )
    parsed = materialize(parse_replies(replies))
    if start is None:
        start = _next_height_to_load(tip, parsed, ingestor)

    best_replies = select_best_replies(
        parsed.select("fetch_seq", "height", "reason").filter(f"height >= {start:d}")
    )
    failed_height, reason = collect_scalar(
        best_replies, "min(IF(reason IS NULL, NULL, struct(height, reason)))"
    ) or (None, None)
    if reason:
        logger.warning(
            "height %d has no usable reply (%s); the sync stops below it",
            failed_height,
            reason,
        )
        best_replies = best_replies.filter(f"height < {failed_height:d}")

    classified = parsed.join(
        broadcast_if_small(
            materialize(_classify_replies(parsed, best_replies, ingestor.log()))
        ),
        "fetch_seq",
    )
    if not dry_run:
        ingestor.commit(classified)
    return BlockSyncResult(
        start,
        _summarize_blocks(get_valid_blocks(classified.filter("outcome = 'stored'"))),
        failed_height,
        reason,
    )


def get_resume_height(store: Warehouse, target: Warehouse) -> int:
    """Return the next height to load: tip + 1 if the tip block is complete, the tip if not, or 0 if there is no tip."""
    ingestor = BlockIngestor(store, target)
    tip = collect_scalar(ingestor.stored_so_far(HEADERS), "max(height)")
    if tip is None:
        return 0
    replies = store.read(NODE_REPLIES, missing_ok=True).filter(f"height = {tip:d}")
    return _next_height_to_load(tip, parse_replies(replies, omit=["tx"]), ingestor)


def _next_height_to_load(tip: int, parsed: DataFrame, ingestor: BlockIngestor) -> int:
    """Return ``tip + 1`` if the tip's current transaction count is nonzero and matches the node's, else ``tip``."""
    tip_reply = select_best_replies(
        parsed.filter(f"height = {tip:d}").select(
            "fetch_seq", "height", "reason", "block.ntx"
        )
    )
    stored_txs = get_latest_rows_where(
        ingestor.stored_so_far(TRANSACTIONS),
        TRANSACTIONS.key,
        f"block_height = {tip:d}",
    )
    counts = (
        union_all(tip_reply.select("ntx"), stored_txs.select("txid"))
        .selectExpr("max(ntx)", "count(txid)")
        .first()
    )
    return tip + 1 if counts[0] == counts[1] > 0 else tip


def _classify_replies(
    parsed: DataFrame, best_replies: DataFrame, ingest_log: DataFrame
) -> DataFrame:
    """Assign an outcome to each reply at the heights in ``best_replies``, skipping those with a final logged outcome."""
    outcome = case_when_label(
        "superseded", rejected="reason IS NOT NULL", stored="fetch_seq = best_seq"
    )
    best_replies = best_replies.selectExpr("height", "fetch_seq AS best_seq")
    return (
        skew_join(
            parsed.select("fetch_seq", "height", "reason"), best_replies, ["height"]
        )
        .join(
            ingest_log.selectExpr("fetch_seq", "outcome AS logged"), "fetch_seq", "left"
        )
        .filter("logged IS NULL OR logged = 'held'")
        .select(
            "fetch_seq",
            *aliased_columns(outcome=outcome, was_held="logged IS NOT NULL"),
        )
    )


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "height",
        *aliased_columns(
            block_hash="hash",
            block_month=utc_month("time"),
            tx_rows=BLOCK_METRICS["tx_count"],
            input_rows=BLOCK_METRICS["input_count"],
            output_rows=BLOCK_METRICS["output_count"],
            output_value=BLOCK_METRICS["output_value"],
            ledger_rows=BLOCK_METRICS["ledger_count"],
        ),
    )
