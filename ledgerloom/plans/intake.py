"""Exactly-once ingestion of node replies into the five store tables.

Each batch commits its rows atomically with a log of each reply's outcome. Syncs and followers of the same target share
that log and skip replies already in it, so they can alternate, be interrupted or read a file twice.

A follower may also *hold back* a reply while a lower height, first fetched before it, has no valid reply. The block
is buffered in ``held_replies`` and stored by the batch that makes that height readable.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from ledgerloom.functions.expressions import case_when_label, aliased_columns
from ledgerloom.functions.ranges import between
from ledgerloom.ledger.blocks import add_block_totals
from ledgerloom.ledger.unfold import flatten_blocks
from ledgerloom.operators.frames import collect_scalar, union_all
from ledgerloom.operators.joins import (
    BloomKeyFilter,
    broadcast_if_small,
    bloom_prefilter,
)
from ledgerloom.operators.ranking import add_running_aggregate
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import get_or_init_setting
from ledgerloom.sources.replies import parse_replies, get_valid_blocks
from ledgerloom.sources.scratch import ScratchScope, materialize, materialized
from ledgerloom.sources.tables import (
    BLOCK_SCHEMA,
    DOWNSTREAM_TABLES,
    HEADERS,
    LONG,
    NODE_REPLIES,
    REJECTED_REPLIES,
    STORE_TABLES,
    TEXT,
    Table,
    struct,
)
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPLIES_PER_COMMIT = 10_000

# A reply's ``outcome`` is stored, held, rejected, or superseded if a sync ingested a later reply for the same height.
REPLY_LOG = Table(
    "reply_log", struct(fetch_seq=LONG, height=LONG, outcome=TEXT), ("fetch_seq",)
)
HELD_REPLIES = Table(
    "held_replies",
    struct(fetch_seq=LONG, height=LONG, block=BLOCK_SCHEMA),
    ("fetch_seq",),
)
INTAKE_TABLES = (*STORE_TABLES, REPLY_LOG, HELD_REPLIES, REJECTED_REPLIES)


class BlockIngestor:
    """Ingests replies into a ``target``: the ``store`` itself, an increment on top of it or a copy of it.

    Heights below ``start`` are ignored.
    """

    def __init__(
        self, store: Warehouse, target: Warehouse, start: int | None = None
    ) -> None:
        self.store = store
        self.target = target
        self.start = start

    @cached_property
    def ingest_offset(self) -> int:
        """The offset every load into the target adds to a reply's ``fetch_seq``, so that the latest reply always wins.

        It orders all replies after the rows stored before the first load; otherwise a partially written tip would
        stay current. It is 0 if there were no such rows.
        """

        def compute_offset() -> int:
            # Rows share their block's ingest_seq, so Parquet statistics prune nearly all data when filtering past the last header.
            headers = self.stored_so_far(HEADERS)
            max_header_seq = collect_scalar(headers, "max(ingest_seq)")
            newer_filter = (
                "true" if max_header_seq is None else f"ingest_seq > {max_header_seq:d}"
            )
            newer_rows = (
                self.stored_so_far(table).filter(newer_filter)
                for table in DOWNSTREAM_TABLES
            )
            ingest_seqs = (df.select("ingest_seq") for df in (headers, *newer_rows))
            fetch_seqs = self.store.read(NODE_REPLIES, missing_ok=True).select(
                "fetch_seq"
            )
            return collect_scalar(
                union_all(*ingest_seqs, fetch_seqs),
                "coalesce(max(ingest_seq) + 1 - least(min(fetch_seq), 0), 0)",
            )

        return get_or_init_setting(
            self.target.root, "_block_syncs/ingest_offset.json", compute_offset
        )

    def stored_so_far(self, table: Table) -> DataFrame:
        """Return the union of a table's rows in the store and the target."""
        warehouses = (
            [self.store]
            if self.target.is_same(self.store)
            else [self.store, self.target]
        )
        return union_all(
            *(warehouse.read(table, missing_ok=True) for warehouse in warehouses)
        )

    def log(self) -> DataFrame:
        """Return the logged outcome of each reply processed so far."""
        return self.target.read(REPLY_LOG, missing_ok=True).filter(
            between("height", self.start, None)
        )

    def take(
        self, replies: DataFrame, hold_back: bool, per_commit: int = REPLIES_PER_COMMIT
    ) -> None:
        """Ingest all replies not yet in the log, in ``fetch_seq`` order and in batches of ``per_commit``."""
        if per_commit < 1:
            raise ValueError("a commit takes at least one reply")
        self.target.recover(*INTAKE_TABLES)
        outcome_expr = case_when_label(
            "held" if hold_back else "stored", rejected="reason IS NOT NULL"
        )
        for batch in self._unseen(
            replies.filter(between("height", self.start, None)), per_commit
        ):
            with ScratchScope() as scratch, scratch.adopting():
                parsed = scratch.write(parse_replies(batch)).selectExpr(
                    "*", f"{outcome_expr} AS outcome", "false AS was_held"
                )
                self.commit(self._release(parsed) if hold_back else parsed)

    def commit(self, replies: DataFrame) -> None:
        """Write and log parsed replies according to their ``outcome``. Those flagged ``was_held`` leave the buffer."""
        blocks = get_valid_blocks(
            replies.filter("outcome = 'stored'"), self.ingest_offset
        )
        buffered = replies.filter("outcome = 'held' OR was_held")
        upserts = {
            REPLY_LOG: replies,
            REJECTED_REPLIES: replies.filter("outcome = 'rejected'"),
            HELD_REPLIES: buffered.select(
                "fetch_seq",
                "height",
                *aliased_columns(block="IF(was_held, NULL, block)", removed="was_held"),
            ),
        }
        with self.target.changing(*INTAKE_TABLES) as write_txn:

            def write_table(table: Table) -> None:
                if table.versioned:
                    write_txn.append(table, flatten_blocks(blocks, table))
                else:
                    write_txn.upsert(table, upserts[table])

            run_concurrently(self.target.spark, write_table, INTAKE_TABLES)

    def stored_blocks(self) -> DataFrame:
        """Return each ingested block with its latest height, its number of ``inserts`` and its current totals."""
        ingest_seqs = (
            self.log()
            .filter("outcome = 'stored'")
            .selectExpr(f"fetch_seq + {self.ingest_offset:d} AS ingest_seq")
        )
        blocks = materialize(
            self.target.read(HEADERS)
            .join(ingest_seqs, "ingest_seq", "left_semi")
            .groupBy(*aliased_columns(block_hash="hash"))
            .agg(
                *aliased_columns(
                    height="max_by(height, ingest_seq)", inserts="count(*)"
                )
            )
        )
        block_txids = union_all(
            *(
                self.target.read(table).select("block_hash", "txid")
                for table in DOWNSTREAM_TABLES
            )
        )
        txid_filter = BloomKeyFilter(
            bloom_prefilter(block_txids, "block_hash", blocks), "txid"
        )
        current_rows = (
            self.target.stored(table).narrowed(txid_filter.passing).current()
            for table in DOWNSTREAM_TABLES
        )
        return add_block_totals(blocks, *current_rows)

    def _unseen(self, replies: DataFrame, batch_size: int) -> Iterator[DataFrame]:
        """Yield batches of replies not yet in the log. Finding them neither reads nor shuffles their documents."""
        reply_counts = replies.groupBy("fetch_seq").agg(
            *aliased_columns(copies="count(*)")
        )
        with materialized(
            reply_counts.join(self.log(), "fetch_seq", "left_anti")
        ) as unprocessed:
            remaining = unprocessed
            while True:
                batch_keys = remaining.orderBy("fetch_seq").limit(batch_size)
                min_seq, max_seq, max_copies = batch_keys.selectExpr(
                    "min(fetch_seq)", "max(fetch_seq)", "max(copies)"
                ).first()
                if min_seq is None:
                    return
                in_batch = between("fetch_seq", min_seq, max_seq)
                batch = replies.filter(in_batch).join(
                    broadcast(unprocessed.filter(in_batch)), "fetch_seq", "left_semi"
                )
                yield (
                    first_per_key(batch, ["fetch_seq"], ["fetched_at DESC"])
                    if max_copies > 1
                    else batch
                )
                remaining = unprocessed.filter(f"fetch_seq > {max_seq:d}")

    def _release(self, new_replies: DataFrame) -> DataFrame:
        """Mark unblocked new replies as stored, and add previously held replies that are now unblocked."""
        log = materialize(
            union_all(
                self.log().selectExpr("*", "true AS was_held"),
                new_replies.select(*REPLY_LOG.columns),
            )
        )
        pending = materialize(get_pending_replies(log))
        min_released_seq, blocked_count, min_blocking_height = pending.selectExpr(
            "min(IF(was_held AND behind_height IS NULL, fetch_seq, NULL))",
            "count(behind_height)",
            "min(behind_height)",
        ).first()
        if blocked_count:
            logger.warning(
                "%d replies wait behind unreadable heights, of which %d is the lowest",
                blocked_count,
                min_blocking_height,
            )
        unblocked = broadcast_if_small(
            pending.filter("behind_height IS NULL").selectExpr(
                "fetch_seq", "'stored' AS released"
            )
        )
        resolved = new_replies.join(unblocked, "fetch_seq", "left")
        if min_released_seq is not None:
            held = (
                self.target.read(HELD_REPLIES)
                .filter(f"fetch_seq >= {min_released_seq:d}")
                .join(unblocked, "fetch_seq")
            )
            resolved = union_all(
                resolved, materialize(held).selectExpr("*", "true AS was_held")
            )
        return resolved.withColumn("outcome", coalesce("released", "outcome")).drop(
            "released"
        )


def unreadable_heights(log: DataFrame) -> DataFrame:
    """Return the heights in a reply log that have only rejected replies, with their first ``fetch_seq`` and count."""
    aggregates = aliased_columns(
        first_fetch_seq="min(fetch_seq)",
        replies="count(*)",
        is_unreadable="bool_and(outcome = 'rejected')",
    )
    return (
        log.groupBy("height")
        .agg(*aggregates)
        .filter("is_unreadable")
        .drop("is_unreadable")
    )


def get_pending_replies(log: DataFrame) -> DataFrame:
    """Return the held replies in a log, each with the lowest unreadable height still blocking it, if any."""
    gaps = unreadable_heights(log).selectExpr(
        "first_fetch_seq AS fetch_seq", "height AS hole"
    )
    with_lowest_gap = add_running_aggregate(
        union_all(log.filter("outcome = 'held'"), gaps),
        [],
        "fetch_seq",
        "hole",
        "lowest",
        "min",
    )
    return with_lowest_gap.filter("hole IS NULL").selectExpr(
        *log.columns, "IF(lowest < height, lowest, NULL) AS behind_height"
    )
