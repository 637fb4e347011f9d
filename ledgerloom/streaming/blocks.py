"""Streaming ingestion of blocks.

Flattening blocks is stateless: rows carry their block's version, so append order does not matter. Each batch is
written to all tables and recorded in a single commit, which makes replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import case_when_label
from ledgerloom.functions.ranges import InvalidRange
from ledgerloom.ledger.unfold import block_metric_exprs
from ledgerloom.plans.block_sync import append_blocks, get_resume_height
from ledgerloom.plans.intake import REPLIES_PER_COMMIT, BlockIngestor
from ledgerloom.sources.folders import get_or_init_setting
from ledgerloom.sources.tables import (
    DOWNSTREAM_TABLES,
    LONG,
    NODE_REPLIES,
    STORE_TABLES,
    TEXT,
    Table,
    struct,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.runner import CHECKPOINT_DIR, StreamRunner

_COUNT_FIELDS = dict.fromkeys(
    ("tx_count", "input_count", "output_count", "null_addresses", "ledger_count"), LONG
)
BLOCK_FINDINGS = Table(
    "block_findings",
    struct(
        ingest_seq=LONG,
        block_hash=TEXT,
        height=LONG,
        ntx=LONG,
        **_COUNT_FIELDS,
        problem=TEXT,
    ),
    ("ingest_seq",),
)


def backfill_and_stream(
    store: Warehouse,
    follower: StreamRunner,
    start: int | None = None,
    per_commit: int = REPLIES_PER_COMMIT,
) -> BlockIngestor:
    """Backfill existing node replies from the store's tip, then stream new ones, deferring blocks after a height gap.

    The runner's target may be the store itself; otherwise it is initialized as a copy. The first run on a target
    persists the ``start`` height, and replies below it are ignored. Both phases share one ``BlockIngestor``, so the
    stored result does not depend on where the backfill ends or on whether either phase is interrupted.
    """
    target = follower.target
    target.adopt(store, STORE_TABLES)
    start_height = get_or_init_setting(
        target.root,
        "_block_syncs/start.json",
        lambda: get_resume_height(store, target) if start is None else start,
    )
    if start not in (None, start_height):
        raise InvalidRange(
            f"{target.root.path} is followed from height {start_height}, not from {start}"
        )

    ingestor = BlockIngestor(store, target, start_height)
    ingestor.take(store.read(NODE_REPLIES), hold_back=True, per_commit=per_commit)
    # Read all new files in each batch, since files delivered together may not be listed in ``fetch_seq`` order.
    reply_stream = store.stream(NODE_REPLIES, files_per_batch=None)
    follower.start(
        "node_in_order",
        reply_stream,
        lambda batch, _: ingestor.take(batch, hold_back=True, per_commit=per_commit),
    )
    return ingestor


def follow_node(replies: DataFrame, follower: StreamRunner) -> None:
    """Flatten valid node replies into the five store tables, and quarantine the rest with a rejection reason.

    Replies at any height are accepted, except those already processed by a sync into the target.
    """
    ingestor = BlockIngestor(follower.target, follower.target)
    for table in STORE_TABLES:
        follower.target.create(table)
    follower.start(
        "node", replies, lambda batch, _: ingestor.take(batch, hold_back=False)
    )


def follow_blocks(blocks: DataFrame, follower: StreamRunner) -> None:
    """Flatten a stream of nested blocks into the transaction, input, output and ledger tables."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_blocks(
            batch,
            follower.target,
            DOWNSTREAM_TABLES,
            receipt=f"{CHECKPOINT_DIR}/blocks/stored/{batch_id}",
        )

    for table in DOWNSTREAM_TABLES:
        follower.target.create(table)
    follower.start("blocks", blocks, write_batch)


def audit_nested_blocks(blocks: DataFrame) -> DataFrame:
    """Return each nested block's counts and the first ``problem`` that would prevent it from being fully flattened."""
    problem_expr = case_when_label(
        tx_count="ntx <> tx_count",
        ledger_count="ledger_count <> input_count + output_count - null_addresses",
        position="exists(tx, t -> size(filter(t.vout, (o, place) -> o.n <> place)) > 0)",
    )
    with_counts = blocks.selectExpr(
        "*", "hash AS block_hash", *block_metric_exprs(*_COUNT_FIELDS)
    )
    return with_counts.selectExpr("*", f"{problem_expr} AS problem").selectExpr(
        *BLOCK_FINDINGS.columns
    )


def check_blocks(blocks: DataFrame, follower: StreamRunner) -> None:
    """Audit every inserted block and upsert the results into ``BLOCK_FINDINGS``."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        follower.target.upsert(BLOCK_FINDINGS, batch.distinct())

    follower.start(BLOCK_FINDINGS.name, audit_nested_blocks(blocks), write_batch)
