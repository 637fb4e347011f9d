"""Reloading the heights at which the store differs from the node, and deleting extraneous rows at those heights."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.audit.node import COMPARED_COLUMNS, summarize_block_results
from ledgerloom.audit.node_job import FULL_COMPARISON, NodeAudit
from ledgerloom.functions.amounts import total
from ledgerloom.functions.expressions import at_most, aliased_columns, quote_literals
from ledgerloom.functions.ranges import ALL_HEIGHTS, HeightRange
from ledgerloom.ledger.blocks import TABLE_TOTAL_SPECS
from ledgerloom.ledger.unfold import flatten_blocks
from ledgerloom.operators.frames import collect_scalar, union_all
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.operators.spans import compute_covering_spans, build_span_predicate
from ledgerloom.operators.versions import first_per_key
from ledgerloom.plans.intake import BlockIngestor
from ledgerloom.plans.repair_record import RepairJournal
from ledgerloom.session import run_concurrently, sortable_splits
from ledgerloom.sources.replies import (
    select_best_replies,
    parse_replies,
    get_valid_blocks,
)
from ledgerloom.sources.scratch import ScratchScope, materialize
from ledgerloom.sources.tables import (
    HEADERS,
    INPUTS,
    LEDGER,
    NODE_REPLIES,
    STORE_TABLES,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MISSING_PREVOUT_CONDITION = " AND ".join(
    f"{name} IS NULL" for name in INPUTS.columns if name.startswith("prevout_")
)

# For the audited tables, the compared columns already include the reported amounts.
_SNAPSHOT_COLUMNS = {**COMPARED_COLUMNS, LEDGER: ("value_delta",)}


@dataclass(frozen=True)
class StoreRepairResult:
    """The changes per repaired height and table, the repaired heights that still fail their audit and at which stage,
    and the stored heights that could not be audited because they have no valid reply.
    """

    changes: DataFrame
    still_failing: DataFrame
    unaudited: DataFrame


def repair_store(
    store: Warehouse, target: Warehouse, heights: HeightRange = ALL_HEIGHTS
) -> StoreRepairResult:
    """Reload every height up to the tip that fails its audit, so that it holds exactly the rows of the node's block.

    Each reloaded row replaces all stored versions of its key; if two repaired heights share a key, the higher one
    wins. Any other key that is current at a repaired height is deleted with all its versions, except for the debit of
    an input whose prevout the node omitted. The target may be the store itself; otherwise it starts as a copy.
    All five tables change in one commit, and only the month partitions that contain affected keys are rewritten.
    """
    target.adopt(store, STORE_TABLES)
    journal = RepairJournal(target, "store")
    if not journal.exists():
        with ScratchScope() as scratch, scratch.adopting():
            _reload_failed_heights(store, target, heights, journal)

    repaired_heights = _HeightFilter(journal.frame("heights"))
    audit = NodeAudit(
        target, FULL_COMPARISON, repaired_heights.of(store.read(NODE_REPLIES), "height")
    )
    after = repaired_heights.current(target)
    reports = _diff_snapshots(
        repaired_heights.rows, journal.frame("before"), _union_digests(after)
    ), _get_audit_failures(audit, after)
    changes, still_failing = run_concurrently(target.spark, materialize, reports)
    journal.close()
    result = StoreRepairResult(changes, still_failing, journal.frame("unaudited"))
    logger.info(
        "%d repaired heights still fail; %d could not be audited",
        still_failing.count(),
        result.unaudited.count(),
    )
    return result


class _HeightFilter:
    """A filter on a file-backed set of heights, with a range predicate that can be pushed down to scans."""

    def __init__(self, heights: DataFrame) -> None:
        self.rows = heights
        self._spans = compute_covering_spans(heights, "height", "height")

    def of(self, df: DataFrame, column: str) -> DataFrame:
        join_keys = broadcast_if_small(self.rows.selectExpr(f"height AS {column}"))
        return df.filter(build_span_predicate(column, self._spans)).join(
            join_keys, column, "left_semi"
        )

    def current(
        self, warehouse: Warehouse, known: Mapping[Table, DataFrame] | None = None
    ) -> dict[Table, DataFrame]:
        """Return the current rows at these heights for each of the five tables, materialized by ``_snapshot_rows``.

        A table is not read if ``known`` already provides its current rows for these heights.
        """

        def snapshot_table(table: Table) -> DataFrame:
            span_predicate = build_span_predicate(table.height, self._spans)
            df = (
                known[table]
                if known and table in known
                else warehouse.current(table, span_predicate)
            )
            return _snapshot_rows(table, self.of(df, table.height))

        return dict(
            zip(
                STORE_TABLES,
                run_concurrently(warehouse.spark, snapshot_table, STORE_TABLES),
            )
        )


def _snapshot_rows(table: Table, current_rows: DataFrame) -> DataFrame:
    """Materialize the columns that the audit and the report need, so the current rows are computed once for both."""
    return materialize(
        current_rows.select(
            *dict.fromkeys([*table.key, table.height, *_SNAPSHOT_COLUMNS[table]])
        )
    )


def _reload_failed_heights(
    store: Warehouse, target: Warehouse, heights: HeightRange, journal: RepairJournal
) -> None:
    headers = target.read(HEADERS)
    in_scope = f"{heights.covers('height')} AND {at_most('height', collect_scalar(headers, 'max(height)'))}"
    replies = store.read(NODE_REPLIES).filter(in_scope)
    audit = NodeAudit(target, FULL_COMPARISON, replies)
    current = audit.current()
    snapshots = dict(
        zip(
            current,
            run_concurrently(
                target.spark,
                lambda table: _snapshot_rows(table, current[table]),
                current,
            ),
        )
    )
    failed_heights = _HeightFilter(
        materialize(_get_audit_failures(audit, snapshots).select("height"))
    )
    unaudited = (
        headers.filter(in_scope)
        .select("height")
        .subtract(audit.blocks.select("height"))
    )

    node_replies = select_best_replies(
        parse_replies(failed_heights.of(replies, "height")).drop("doc")
    )
    blocks = materialize(
        get_valid_blocks(node_replies, BlockIngestor(store, target).ingest_offset)
    )
    before = failed_heights.current(target, known=snapshots)
    with sortable_splits(target.spark), target.changing(*STORE_TABLES) as write_txn:

        def reload_table(table: Table) -> None:
            new_rows = first_per_key(
                flatten_blocks(blocks, table), table.key, [f"{table.height} DESC"]
            )
            stale_rows = before[table]
            if table == LEDGER:
                stale_rows = _exclude_unverifiable_debits(stale_rows, blocks)
            write_txn.remove(
                table,
                union_all(stale_rows, flatten_blocks(blocks, table)).select(*table.key),
                replacements=new_rows,
            )

        run_concurrently(target.spark, reload_table, STORE_TABLES)
        journal.open(
            write_txn,
            {
                "heights": failed_heights.rows,
                "before": _union_digests(before),
                "unaudited": unaudited,
            },
        )


def _get_audit_failures(
    audit: NodeAudit, snapshots: Mapping[Table, DataFrame]
) -> DataFrame:
    return (
        summarize_block_results(audit.blocks, audit.run(current=snapshots))
        .filter("verdict = 'FAIL'")
        .drop("verdict")
    )


def _exclude_unverifiable_debits(ledger: DataFrame, blocks: DataFrame) -> DataFrame:
    """Exclude the debits of inputs that have no prevout in the node's blocks.

    A node that has pruned old prevouts yields no debits for them, so the stored debits must not be deleted.
    """
    inputs_without_prevout = flatten_blocks(blocks, INPUTS).filter(
        _MISSING_PREVOUT_CONDITION
    )
    debit_keys = inputs_without_prevout.selectExpr(
        "txid", "vin_index AS source_index", "'input' AS direction", "block_height"
    )
    return skew_join(ledger, debit_keys, debit_keys.columns, "left_anti")


def _union_digests(snapshots: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the snapshots from ``_HeightFilter.current`` into one DataFrame of table name, row key, height and amount."""
    digests = []
    for table, df in snapshots.items():
        key_columns = aliased_columns(
            table_name=f"'{TABLE_TOTAL_SPECS[table][0]}'",
            row_key=f"to_json(struct({', '.join(table.key)}))",
        )
        digests.append(
            df.select(
                *key_columns,
                *aliased_columns(
                    height=table.height, amount=TABLE_TOTAL_SPECS[table][1]
                ),
            )
        )
    return union_all(*digests)


def _diff_snapshots(
    heights: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    sums = aliased_columns(
        value_before=total("value_before"), value_after=total("value_after")
    )
    table_names = quote_literals(name for name, _ in TABLE_TOTAL_SPECS.values())
    key_diffs = (
        union_all(
            before.selectExpr("*", "true AS was_there", "amount AS value_before"),
            after.selectExpr("*", "true AS is_there", "amount AS value_after"),
            heights.selectExpr("*", f"explode(array({table_names})) AS table_name"),
        )
        .groupBy("height", "table_name", "row_key")
        .agg(
            *aliased_columns(
                was_there="count(was_there) > 0", is_there="count(is_there) > 0"
            ),
            *sums,
        )
    )
    counts = aliased_columns(
        rows_before="count_if(was_there)",
        rows_after="count_if(is_there)",
        removed_rows="count_if(was_there AND NOT is_there)",
    )
    return key_diffs.groupBy("height", "table_name").agg(*counts, *sums)
