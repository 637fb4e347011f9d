"""Materialized views, refreshed incrementally as ledger rows are appended, or deleted by repairs and rollbacks.

A row may correct any earlier row, however old, so streaming state would have to duplicate the entire ledger.
These views are stateless instead. A batch only identifies the groups that may have changed, which are then recomputed
from the stored ledger. Replays are therefore idempotent, and earlier results never need to be retracted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import (
    BALANCE_EXPR,
    IS_CREDIT,
    IS_DEBIT,
    TOTAL_RECEIVED_EXPR,
    TOTAL_SPENT_EXPR,
    total,
)
from ledgerloom.functions.expressions import aliased_columns, all_non_empty
from ledgerloom.ledger.coins import UTXO_KEY, unspent_coins
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import LookupFilter, is_broadcastable, lookup_join
from ledgerloom.operators.spans import compute_covering_spans, build_span_predicate
from ledgerloom.operators.versions import LATEST_FIRST_ORDER, VERSION_COLUMNS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.stored import VersionedRows
from ledgerloom.sources.tables import (
    COIN_TOTAL,
    COIN_AMOUNT,
    INT,
    LEDGER,
    LONG,
    REMOVED_LEDGER_ROWS,
    TEXT,
    Table,
    struct,
)
from ledgerloom.sources.warehouse import FILES_PER_BATCH, Warehouse
from ledgerloom.streaming.runner import StreamRunner

_BALANCE_FIELDS = dict(balance=COIN_TOTAL, ledger_rows=LONG, last_height=LONG)

FIRST_APPEARANCES = Table(
    "first_appearances",
    struct(address=TEXT, first_height=LONG, first_time=LONG, first_txid=TEXT),
    ("address",),
)
BALANCES = Table(
    "address_balances", struct(address=TEXT, **_BALANCE_FIELDS), ("address",)
)
MONTHLY_CHANGES = Table(
    "address_months",
    struct(address=TEXT, address_month=INT, **_BALANCE_FIELDS),
    ("address", "address_month"),
    sorted_by=("address",),
)
BLOCK_ACTIVITY = Table(
    "block_activity",
    struct(
        block_height=LONG,
        ledger_rows=LONG,
        received=COIN_TOTAL,
        spent=COIN_TOTAL,
        unique_addresses=LONG,
    ),
    ("block_height",),
)
UNSPENT_COINS = Table(
    "unspent_coins",
    struct(
        address=TEXT,
        txid=TEXT,
        source_index=LONG,
        utxo_txid=TEXT,
        utxo_vout=LONG,
        value=COIN_AMOUNT,
        block_height=LONG,
    ),
    ("txid", "source_index", *UTXO_KEY),
)


class ChangeSet(NamedTuple):
    """A filter on the ``txids`` changed by a batch, and all ``rows`` that pass it. Deleted rows have ``gone`` set."""

    txids: LookupFilter
    rows: DataFrame


# Refreshes a view in the target warehouse, given the stored ledger and a batch's change set.
RefreshFn = Callable[[VersionedRows, ChangeSet, Warehouse], None]


def track_first_appearances(
    store: Warehouse, follower: StreamRunner, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Maintain the lowest block in which each address appears. All stored rows count, so state is one row per address.

    A streaming minimum cannot be retracted, so if it comes from a deleted row, it is recomputed from the stored ledger.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        if store.has(REMOVED_LEDGER_ROWS):
            batch = _recompute_removed_appearances(materialize(batch), store)
        follower.target.upsert(FIRST_APPEARANCES, batch)

    follower.start(
        FIRST_APPEARANCES.name,
        _get_first_appearances(store.stream_with_removals(LEDGER, files_per_batch)),
        write_batch,
    )


def track(
    view: Table,
    store: Warehouse,
    follower: StreamRunner,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Maintain ``BALANCES``, ``BLOCK_ACTIVITY`` or ``UNSPENT_COINS`` as ledger rows are appended and deleted."""

    def refresh_view(batch: DataFrame, _batch_id: int) -> None:
        ledger = store.stored(LEDGER)
        removed = store.read(REMOVED_LEDGER_ROWS, missing_ok=True).selectExpr(
            "*", "true AS gone"
        )
        txid_filter = LookupFilter(batch, "txid")
        _REFRESH_FUNCTIONS[view](
            ledger,
            ChangeSet(
                txid_filter, txid_filter.passing(union_all(ledger.all(), removed))
            ),
            follower.target,
        )

    follower.start(
        view.name,
        store.stream_with_removals(LEDGER, files_per_batch).select("txid"),
        refresh_view,
    )


def _get_first_appearances(ledger: DataFrame) -> DataFrame:
    first_expr = "min(struct(block_height AS first_height, block_time AS first_time, txid AS first_txid))"
    addresses = (
        ledger.filter(all_non_empty("address"))
        .groupBy("address")
        .agg(*aliased_columns(debut=first_expr))
    )
    return addresses.selectExpr("address", "debut.*")


def _recompute_removed_appearances(
    appearances: DataFrame, store: Warehouse
) -> DataFrame:
    """Replace each deleted first appearance with the address's earliest remaining row, or mark it ``removed``."""
    stale_addresses = materialize(
        appearances.intersect(
            _get_first_appearances(store.read(REMOVED_LEDGER_ROWS))
        ).select("address")
    )
    remaining = _get_first_appearances(
        LookupFilter(stale_addresses, "address").passing(store.read(LEDGER))
    )
    recomputed = stale_addresses.join(remaining, "address", "left").selectExpr(
        "*", "first_txid IS NULL AS removed"
    )
    return union_all(
        appearances.join(stale_addresses, "address", "left_anti"), recomputed
    )


def _refresh_balances(
    ledger: VersionedRows, touched: ChangeSet, target: Warehouse
) -> None:
    """Refresh balances via monthly subtotals, so only the affected months are read for a high-volume address."""
    groups = materialize(touched.rows.select(*MONTHLY_CHANGES.key).distinct())
    address_filter = LookupFilter(groups, "address")
    months = ", ".join(
        str(month)
        for (month,) in groups.select(LEDGER.month).dropna().distinct().collect()
    )
    # The address is part of the key, so the filter keeps or drops all versions of a row together.
    current = ledger.narrowed(address_filter.passing).current(
        f"{LEDGER.month} IN ({months or 'NULL'})", sifted=True
    )
    agg_input = union_all(
        groups.selectExpr("*", "true AS touched"),
        current.dropna(subset=[*LEDGER.key, *VERSION_COLUMNS]),
    )
    monthly_aggs = aliased_columns(
        balance=BALANCE_EXPR,
        ledger_rows="count(txid)",
        last_height="max(block_height)",
        removed="count(txid) = 0",
    )
    changes = agg_input.groupBy(*groups.columns).agg(
        *monthly_aggs, *aliased_columns(touched="bool_or(touched)")
    )
    target.upsert(MONTHLY_CHANGES, changes.filter("touched"))

    total_aggs = aliased_columns(
        balance=total("balance"),
        ledger_rows="sum(ledger_rows)",
        last_height="max(last_height)",
        removed="count(ledger_rows) = 0",
    )
    monthly = union_all(groups, address_filter.passing(target.read(MONTHLY_CHANGES)))
    target.upsert(BALANCES, monthly.groupBy("address").agg(*total_aggs))


def _refresh_block_activity(
    ledger: VersionedRows, touched: ChangeSet, target: Warehouse
) -> None:
    heights = materialize(touched.rows.select("block_height").distinct())
    spans = compute_covering_spans(heights, "block_height", "block_height")
    stored = _get_rows_in_groups(
        heights,
        ledger.near_heights(spans).filter(build_span_predicate("block_height", spans)),
        "value",
    )
    activity_aggs = aliased_columns(
        ledger_rows="count(txid)",
        received=TOTAL_RECEIVED_EXPR,
        spent=TOTAL_SPENT_EXPR,
        unique_addresses="count(DISTINCT address)",
        removed="count(txid) = 0",
    )
    current = ledger.current_among(stored)
    target.upsert(
        BLOCK_ACTIVITY,
        union_all(heights, current).groupBy("block_height").agg(*activity_aggs),
    )


def _refresh_unspent_coins(
    ledger: VersionedRows, touched: ChangeSet, target: Warehouse
) -> None:
    """Upsert every credit that ever referenced an affected UTXO, marked removed unless it is still its unspent credit.

    The change set includes all versions of its rows, so only other transactions' rows for those UTXOs are looked up.
    Tombstones are skipped if the table has never been written.
    """
    columns = [*UNSPENT_COINS.columns, "direction", *VERSION_COLUMNS, "gone"]
    changed_rows = materialize(
        touched.rows.filter(f"{IS_CREDIT} OR {IS_DEBIT}").select(*columns).distinct()
    )
    utxo_keys = materialize(changed_rows.select(*UTXO_KEY).distinct())
    candidates = touched.txids.failing(ledger.all())
    # The join builds its own prefilter when the UTXO keys are too large to broadcast.
    if is_broadcastable(utxo_keys):
        candidates = LookupFilter(utxo_keys, "utxo_txid").passing(candidates)
    related_rows = _get_rows_in_groups(utxo_keys, candidates, "value")

    latest_changed = _get_latest_versions(changed_rows.filter("gone IS NULL")).dropna(
        subset=[*LEDGER.key, *VERSION_COLUMNS, *UTXO_KEY]
    )
    unspent = unspent_coins(
        union_all(latest_changed, materialize(ledger.current_among(related_rows)))
    )
    if target.has(UNSPENT_COINS):
        credit_keys = (
            union_all(changed_rows, related_rows)
            .filter(IS_CREDIT)
            .select(*UNSPENT_COINS.key)
            .distinct()
        )
        unspent = credit_keys.join(unspent, credit_keys.columns, "left")
    target.upsert(UNSPENT_COINS, unspent.selectExpr("*", "value IS NULL AS removed"))


def _get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the rows with the latest version for each key. Ties are kept, as in ``current_among``."""
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(LEDGER.key)} ORDER BY {', '.join(LATEST_FIRST_ORDER)}) AS _place"
    return df.selectExpr("*", rank_expr).filter("_place = 1").drop("_place")


def _get_rows_in_groups(
    groups: DataFrame, candidates: DataFrame, amount_col: str
) -> DataFrame:
    """Return the distinct stored row versions that belong to one of the groups."""
    columns = dict.fromkeys(
        [*groups.columns, *LEDGER.key, *VERSION_COLUMNS, "block_height", amount_col]
    )
    return materialize(
        lookup_join(candidates.select(*columns), groups, groups.columns).distinct()
    )


_REFRESH_FUNCTIONS: dict[Table, RefreshFn] = {
    BALANCES: _refresh_balances,
    BLOCK_ACTIVITY: _refresh_block_activity,
    UNSPENT_COINS: _refresh_unspent_coins,
}
