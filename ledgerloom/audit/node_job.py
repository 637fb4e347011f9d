"""Audit the store against the node over a range or sample of heights and produce a report."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.audit import node
from ledgerloom.audit.checks import (
    STATUS_COUNT_AGGS,
    CheckEvaluator,
    count_results_by_code,
)
from ledgerloom.functions.ranges import ALL_HEIGHTS, HeightRange, between
from ledgerloom.ledger.sampling import DEFAULT_SEED, sample_heights
from ledgerloom.operators.frames import collect_scalar, union_all
from ledgerloom.sources.folders import Location, publishing
from ledgerloom.sources.reports import write_rows
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    HEADERS,
    INPUTS,
    NODE_REPLIES,
    OUTPUTS,
    TRANSACTIONS,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

FIRST_FAIL_FAST_SPAN = 256


@dataclass(frozen=True)
class Comparison:
    """Defines how to ``parse`` replies into node blocks and ``compare`` them with ``tables`` using a check evaluator."""

    compare: Callable[..., DataFrame]
    tables: tuple[Table, ...]
    parse: Callable[[DataFrame], DataFrame] = node.node_blocks


HEADER_COMPARISON = Comparison(node.check_headers, (HEADERS,), node.node_headers)
TRANSACTION_COMPARISON = Comparison(node.check_transactions, (TRANSACTIONS,))
CONTENT_COMPARISON = Comparison(node.check_contents, (TRANSACTIONS, INPUTS, OUTPUTS))
FULL_COMPARISON = Comparison(
    node.check_everything, (HEADERS, TRANSACTIONS, INPUTS, OUTPUTS)
)
BLOCK_SUM_COMPARISON = Comparison(node.compare_block_sums, (HEADERS, INPUTS, OUTPUTS))


class NodeAudit:
    """Parses a set of node replies once and compares them with the store over the same height range."""

    def __init__(
        self, store: Warehouse, comparison: Comparison, replies: DataFrame | None = None
    ) -> None:
        self.store = store
        self.comparison = comparison
        self.blocks = materialize(
            comparison.parse(store.read(NODE_REPLIES) if replies is None else replies)
        )
        self._bounds = _get_height_bounds(self.blocks)

    def run(
        self,
        grading: CheckEvaluator = CheckEvaluator(),
        current: Mapping[Table, DataFrame] | None = None,
    ) -> DataFrame:
        """Compare the node blocks with the ``current`` rows at their heights, read from the store if not provided."""
        current = current or self.current()
        return self.comparison.compare(
            self.blocks, *(current[table] for table in self.comparison.tables), grading
        )

    def current(self) -> dict[Table, DataFrame]:
        """Return the current rows of each compared table within the height range of the node blocks."""
        return {table: self._stored(table) for table in self.comparison.tables}

    def _stored(self, table: Table) -> DataFrame:
        height_col = "height" if table == HEADERS else "block_height"
        return self.store.current(
            table, between(height_col, *self._bounds) if self._bounds else "false"
        )


@dataclass(frozen=True)
class AuditReport:
    """Results of an audit. ``counts_by_code`` and ``counts`` hold the passed, warned, failed and total check counts."""

    verdicts: DataFrame
    findings: DataFrame
    unreadable_heights: DataFrame
    counts_by_code: dict[str, dict[str, int]]

    @property
    def counts(self) -> dict[str, int]:
        return {
            name: sum(counts[name] for counts in self.counts_by_code.values())
            for name in STATUS_COUNT_AGGS
        }

    def write(self, folder: str) -> None:
        """Publish ``summary.json``, and the three frames as folders of JSON lines."""
        dfs_by_name = {
            "verdicts": self.verdicts,
            "findings": self.findings,
            "unreadable_heights": self.unreadable_heights,
        }
        summary = json.dumps(
            {**self.counts, "by_code": self.counts_by_code}, indent=2, sort_keys=True
        )
        with publishing(Location(self.verdicts.sparkSession, folder)) as publication:
            for name, df in dfs_by_name.items():
                write_rows(df, publication.staging / name, "json")
            (publication.staging / "summary.json").write_text(summary)
            for name in (*dfs_by_name, "summary.json"):
                publication.publish(name)


def audit_against_node(
    store: Warehouse,
    heights: HeightRange = ALL_HEIGHTS,
    *,
    comparison: Comparison = FULL_COMPARISON,
    sample: int | None = None,
    seed: str = DEFAULT_SEED,
    strict: bool = False,
    fail_fast: bool = False,
) -> AuditReport:
    """Audit the heights in a range that have node replies, or a deterministic sample of them.

    With ``fail_fast``, heights are processed in ascending batches that double in size, and the audit stops at
    the first failing block.
    """
    replies = store.read(NODE_REPLIES).filter(heights.covers("height"))
    if sample is not None:
        sampled_heights = sample_heights(
            replies.select("height").distinct(), sample, seed
        )
        replies = replies.join(materialize(sampled_heights), "height", "left_semi")

    block_dfs = []
    result_dfs = []
    first_failed_height = None
    for batch_filter in _iter_doubling_ranges(replies) if fail_fast else ["true"]:
        audit = NodeAudit(store, comparison, replies.filter(batch_filter))
        block_dfs.append(audit.blocks.select("height"))
        result_dfs.append(
            materialize(audit.run(CheckEvaluator(strict, keep_passed=True)))
        )
        if fail_fast:
            first_failed_height = collect_scalar(
                result_dfs[-1].filter("status = 'FAIL'"), "min(height)"
            )
            if first_failed_height is not None:
                break

    audited_filter = between("height", None, first_failed_height)
    all_blocks = union_all(*block_dfs).filter(audited_filter)
    all_results = union_all(*result_dfs).filter(audited_filter)
    return AuditReport(
        verdicts=node.summarize_block_results(all_blocks, all_results),
        findings=all_results.filter("status <> 'PASS'"),
        unreadable_heights=replies.filter(audited_filter)
        .select("height")
        .subtract(all_blocks),
        counts_by_code={
            row["code"]: {name: row[name] for name in STATUS_COUNT_AGGS}
            for row in count_results_by_code(all_results).collect()
        },
    )


def _get_height_bounds(df: DataFrame) -> tuple[int, int] | None:
    min_height, max_height = df.selectExpr("min(height)", "max(height)").first()
    return None if min_height is None else (min_height, max_height)


def _iter_doubling_ranges(replies: DataFrame) -> Iterator[str]:
    start, max_height = _get_height_bounds(replies) or (0, 0)
    batch_size = FIRST_FAIL_FAST_SPAN
    while start <= max_height:
        yield between("height", start, min(start + batch_size - 1, max_height))
        start = start + batch_size
        batch_size = batch_size * 2
