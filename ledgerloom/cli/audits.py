"""Audit commands that report their outcome through the exit code."""

from __future__ import annotations

from dataclasses import fields

from ledgerloom.audit import node_job
from ledgerloom.audit.checks import CheckEvaluator
from ledgerloom.audit.graph import VALUE_TOLERANCE
from ledgerloom.audit.graph_job import GraphAudit, GraphAuditOptions
from ledgerloom.audit.store import unfold_counts
from ledgerloom.cli.framework import (
    FAILURE,
    HEIGHT_OPTIONS,
    SUCCESS,
    Invocation,
    command,
    flag,
    month,
    option,
    positive,
    report_options,
)
from ledgerloom.functions.ranges import HeightRange, InvalidRange
from ledgerloom.graph.model import Graph
from ledgerloom.ledger.sampling import MAX_CHAIN_CANDIDATES, DEFAULT_SEED
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import NODE_REPLIES, STORE_TABLES
from ledgerloom.sources.warehouse import Warehouse

GRAPH_FAILURE_EXIT_CODE = 2

COMPARISONS = {
    "all": node_job.FULL_COMPARISON,
    "headers": node_job.HEADER_COMPARISON,
    "transactions": node_job.TRANSACTION_COMPARISON,
    "contents": node_job.CONTENT_COMPARISON,
}

STRICT_OPTION = flag("--strict", "treat warnings as failures")
SEED_OPTION = option("--seed", "the seed of the samples", default=DEFAULT_SEED)


@command(
    *HEIGHT_OPTIONS,
    option("--checks", "which checks to run", choices=COMPARISONS, default="all"),
    option("--sample", "audit only this many heights of the range", type=positive),
    SEED_OPTION,
    STRICT_OPTION,
    flag("--fail-fast", "end with the first block that fails"),
    option("--report", "write a JSON report into this folder"),
    *report_options(),
)
def verify_sync(run: Invocation) -> int:
    """Audit the store against the node's documents. Exits with 1 if a check fails."""
    args, heights = run.args, run.heights()
    report = node_job.audit_against_node(
        run.store,
        heights,
        comparison=COMPARISONS[args.checks],
        sample=args.sample,
        seed=args.seed,
        strict=args.strict,
        fail_fast=args.fail_fast,
    )
    if args.report:
        report.write(args.report)
    run.report("findings", report.findings.orderBy("height", "txid", "n", "code"))
    run.report("unreadable_heights", report.unreadable_heights.orderBy("height"))
    for code, counts in [
        *sorted(report.counts_by_code.items()),
        ("all checks", report.counts),
    ]:
        print(code, counts)
    return FAILURE if report.counts["failed"] else SUCCESS


@command(*HEIGHT_OPTIONS, STRICT_OPTION, *report_options())
def verify_sums(run: Invocation) -> int:
    """Compare each block's paid and spent totals with the node's. Exits with 1 if a block fails."""
    height_filter = run.heights().covers("height")
    audit = node_job.NodeAudit(
        run.store,
        node_job.BLOCK_SUM_COMPARISON,
        run.store.read(NODE_REPLIES).filter(height_filter),
    )
    sums_df = materialize(audit.run(CheckEvaluator(strict=run.args.strict)))
    run.report("block_sums", sums_df.orderBy("height"))
    return SUCCESS if sums_df.filter("verdict = 'FAIL'").isEmpty() else FAILURE


@command(
    option("--height", "a single height", type=int),
    *HEIGHT_OPTIONS,
    flag("--current", "count current rows only, so that a block inserted twice passes"),
    *report_options(),
)
def verify_counts(run: Invocation) -> int:
    """Reconcile the row counts of the five tables at each height. Exits with 1 on a mismatch."""
    args, heights = run.args, run.heights()
    if args.height is not None:
        if (args.start, args.stop) != (None, None):
            raise InvalidRange("give either --height or a range")
        heights = HeightRange(args.height, args.height)
    read_table = Warehouse.current if args.current else Warehouse.read
    counts_df = materialize(
        unfold_counts(
            *(read_table(run.store, table) for table in STORE_TABLES), heights
        )
    )
    run.report("unfold_counts", counts_df.orderBy("height"))
    return (
        SUCCESS if counts_df.filter("first_failed IS NOT NULL").isEmpty() else FAILURE
    )


@command(
    option(
        "--month", "the month to verify, as YYYYMM; all months by default", type=month
    ),
    option(
        "--first-imported-month",
        "leave out chains whose coin was made before it",
        type=month,
    ),
    option(
        "--tolerance",
        "by how much an edge's value may be off",
        type=float,
        default=VALUE_TOLERANCE,
    ),
    option(
        "--tx-samples", "check only this many transactions per month", type=positive
    ),
    option(
        "--chain-samples", "check only this many spend chains per month", type=positive
    ),
    option(
        "--chain-candidates",
        "debits to draw the chains from",
        type=positive,
        default=MAX_CHAIN_CANDIDATES,
    ),
    SEED_OPTION,
    flag("--require-chains", "fail a month that has no spend chain to check"),
    *report_options(),
)
def verify_graph(run: Invocation) -> int:
    """Verify the graph's vertices, edges and spend chains against the store. Exits with 2 if a check fails."""
    option_values = {
        field.name: getattr(run.args, field.name) for field in fields(GraphAuditOptions)
    }
    options = GraphAuditOptions(**option_values)
    audit = GraphAudit(run.store, Graph.read(run.store), options)
    results_df = materialize(audit.results())
    statuses_df = materialize(audit.statuses(results_df))
    run.report("source_counts", audit.source_counts().orderBy("block_month"))
    run.report("failed_checks", results_df.filter("problem IS NOT NULL"))
    run.report("statuses", statuses_df.orderBy("block_month", "check_name"))
    return (
        SUCCESS
        if statuses_df.filter("status = 'FAIL'").isEmpty()
        else GRAPH_FAILURE_EXIT_CODE
    )
