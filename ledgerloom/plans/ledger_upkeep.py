"""Ledger maintenance: merging blocks and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.ledger.unfold import ledger_rows
from ledgerloom.operators.joins import bloom_prefilter
from ledgerloom.operators.versions import get_latest_rows, upsert_rows
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import LEDGER, LONG
from ledgerloom.sources.warehouse import Warehouse

COMPACT_LEDGER = LEDGER.with_columns(versions=LONG)


def merge_blocks(blocks: DataFrame, store: Warehouse, target: Warehouse) -> DataFrame:
    """Upsert nested blocks into the ledger; return the latest row and the ``outcome`` for each of their keys.

    Only stored rows for the batch's transactions are compared. New and updated rows are then appended, which
    makes them current regardless of which month partition holds the superseded versions. If the target is
    the store, only those rows are written; any other target receives the full merged ledger.
    """
    target.recover(LEDGER)
    stored = store.read(LEDGER, missing_ok=True)
    batch = ledger_rows(blocks)
    existing = get_latest_rows(
        bloom_prefilter(stored, "txid", blocks.selectExpr("explode(tx.txid) AS txid")),
        LEDGER.key,
    )
    is_newer = "(incoming.revision, incoming.ingest_seq) > (stored.revision, stored.ingest_seq)"
    merged = upsert_rows(
        existing, get_latest_rows(batch, LEDGER.key), LEDGER.key, replace_if=is_newer
    )
    merge_results = materialize(merged.filter("outcome <> 'untouched'"))
    upserts = merge_results.filter("outcome <> 'kept'").drop("outcome")
    if target.is_same(store):
        target.append(LEDGER, upserts)
    else:
        target.replace(LEDGER, stored.union(upserts))
    return merge_results


def compact_ledger(store: Warehouse, target: Warehouse) -> DataFrame:
    """Rewrite the ledger with the latest row per key and its count of stored ``versions``, and read it back.

    Files cover non-overlapping key ranges, so a read by month and address scans few of them, and a large
    month or a hot address is split across as many files as needed.
    """
    latest_expr = (
        f"max_by(struct({', '.join(LEDGER.properties)}), struct(revision, ingest_seq))"
    )
    target.recover(LEDGER)
    compacted = (
        store.read(LEDGER)
        .groupBy(*LEDGER.key)
        .agg(*aliased_columns(newest=latest_expr, versions="count(*)"))
        .selectExpr(*LEDGER.key, "newest.*", "versions")
    )
    target.replace(COMPACT_LEDGER, compacted, compacted=True)
    return target.read(COMPACT_LEDGER)
