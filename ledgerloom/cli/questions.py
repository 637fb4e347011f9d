"""Read-only query commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit

from ledgerloom.catalog import QUERIES
from ledgerloom.cli.framework import (
    MONTH_OPTIONS,
    Invocation,
    command,
    flag,
    month,
    option,
    positive,
    report_options,
)
from ledgerloom.functions.ranges import InvalidRange
from ledgerloom.graph import (
    clusters,
    distances,
    investigation,
    neighbors,
    paths,
    summaries,
    traversal,
)
from ledgerloom.graph.index import open_graph
from ledgerloom.ledger import activity, balances, coins, listings, lookups
from ledgerloom.operators.frames import union_all
from ledgerloom.sources.tables import (
    ADDRESS_REQUESTS,
    HEADERS,
    INPUTS,
    LEDGER,
    LOOKUP_REQUESTS,
    OUTPUTS,
    TRANSACTIONS,
    TX_VERTICES,
    Table,
)

ADDRESS_VIEWS = {
    "balance": balances.balances,
    "profile": balances.profiles,
    "statement": balances.statements,
    "months": balances.monthly_balances,
    "unspent": coins.unspent_coins,
}
SEARCHABLE_TABLES = {
    table.name: table for table in (TRANSACTIONS, INPUTS, OUTPUTS, LEDGER, TX_VERTICES)
}
MISSING_ADDRESS_SIDES = {
    "outputs": (OUTPUTS, listings.outputs_without_address),
    "inputs": (INPUTS, listings.inputs_without_address),
}

ADDRESS_OPTION = option("address", "an address, without the prefix of its vertex id")
TO_ADDRESS_OPTION = option("to_address", "the address at the far end")
FILTER_OPTIONS = (
    option("--txid", "a transaction id"),
    option("--block-hash", "a block hash"),
    option("--height-from", "the lowest height", type=int),
    option("--height-to", "the highest height", type=int),
    option("--time-from", "the earliest block time, in Unix seconds", type=int),
    option("--time-to", "the latest block time, in Unix seconds", type=int),
)


def _build_request_df(run: Invocation, table: Table) -> DataFrame:
    """Build a single-row request DataFrame from the command's arguments, using the schema of ``table``."""
    values = {**vars(run.args), "request_id": 1}
    return run.spark.range(1).select(
        *(lit(values[f.name]).cast(f.dataType).alias(f.name) for f in table.schema)
    )


@command(
    option("name", "the query to run", choices=QUERIES, metavar="NAME"),
    *report_options(),
)
def query(run: Invocation) -> None:
    """Run one of the named queries over the whole store."""
    run.report(run.args.name, QUERIES[run.args.name](run.spark, run.args.store))


@command(
    option("view", "what to show", choices=ADDRESS_VIEWS),
    ADDRESS_OPTION,
    *report_options(),
)
def address(run: Invocation) -> None:
    """Show one address's balance, profile, statement, monthly balances or unspent coins."""
    ledger_df = run.store.current(LEDGER).filter(col("address") == run.args.address)
    run.report(run.args.view, ADDRESS_VIEWS[run.args.view](ledger_df))


@command(
    option("table", "where to look", choices=SEARCHABLE_TABLES),
    *FILTER_OPTIONS,
    *report_options("json"),
)
def lookup(run: Invocation) -> None:
    """Look up current rows by transaction, block, height range or time range."""
    table = SEARCHABLE_TABLES[run.args.table]
    request_df = _build_request_df(run, LOOKUP_REQUESTS)
    if table.versioned:
        matches_df = lookups.match_current_rows(run.store.stored(table), request_df)
    else:
        matches_df = open_graph(run.store).find_vertices(request_df)
    run.report(table.name, matches_df.drop("request_id"))


@command(
    *FILTER_OPTIONS,
    flag("--graph", "cluster the graph's edges instead, without amounts"),
    *report_options(),
)
def investigate(run: Invocation) -> None:
    """Show clusters of connected addresses in a transaction, block or range, with amounts, times and balances."""
    if all(vars(run.args)[name] is None for name in LOOKUP_REQUESTS.properties):
        raise InvalidRange("name a transaction, a block, heights or times")
    request_df = _build_request_df(run, LOOKUP_REQUESTS)
    if run.args.graph:
        clusters_df = clusters.cluster_by_request(open_graph(run.store), request_df)
    else:
        clusters_df = investigation.investigate(run.store.stored(LEDGER), request_df)
    run.report(
        "investigation",
        clusters_df.drop("request_id").orderBy(desc("cluster_addresses"), "cluster_id"),
    )


@command(
    option("ids", "vertex ids, each with its prefix", nargs="+"),
    flag("--reverse", "list the edges that arrive instead"),
    *report_options(),
)
def edges(run: Invocation) -> None:
    """List the outgoing edges of the given vertices."""
    vertex_ids_df = run.spark.range(1).select(explode(lit(run.args.ids)).alias("vid"))
    run.report(
        "edges",
        neighbors.get_incident_edges(
            open_graph(run.store), vertex_ids_df, run.args.reverse
        ),
    )


@command(
    ADDRESS_OPTION,
    option("--hops", "how far to look", type=positive, default=3),
    flag("--edges", "list the output edges of the first hop instead"),
    *report_options(),
)
def neighborhood(run: Invocation) -> None:
    """List the addresses within a given number of hops of an address."""
    start_df = run.spark.range(1).select(lit(run.args.address).alias("address"))
    graph = open_graph(run.store)
    if run.args.edges:
        run.report("one_hop", neighbors.one_hop(graph, start_df))
    else:
        neighbors_df = traversal.find_neighborhoods(graph, start_df, run.args.hops)
        run.report(
            "neighborhood",
            neighbors_df.filter("hops > 0").orderBy("hops", "neighbor_vid"),
        )


@command(
    ADDRESS_OPTION,
    TO_ADDRESS_OPTION,
    option("--hops", "how far to look", type=positive, default=6),
    *report_options(),
)
def distance(run: Invocation) -> None:
    """Show the hop distance from one address to another."""
    request_df = _build_request_df(run, ADDRESS_REQUESTS)
    distances_df = distances.compute_hop_distances(
        open_graph(run.store), request_df, run.args.hops
    )
    run.report("distance", distances_df.drop("request_id"))


@command(
    ADDRESS_OPTION,
    TO_ADDRESS_OPTION,
    option(
        "--hops",
        "the most transactions on a path",
        type=positive,
        default=paths.MAX_STEPS // 2,
    ),
    flag("--all", "list every loop-free path, not only the shortest"),
    flag("--amounts", "list each transaction on the way with its time and amounts"),
    *report_options(),
)
def find_paths(run: Invocation) -> None:
    """List the paths from one address to another."""
    args, store = run.args, run.store
    graph = open_graph(store)
    request_df = _build_request_df(run, ADDRESS_REQUESTS)
    paths_df = paths.find_paths(
        graph, request_df, 2 * args.hops, shortest_only=not args.all
    )
    if args.amounts:
        report_df = paths.get_path_transactions(paths_df, graph, store.stored(LEDGER))
    else:
        report_df = paths.format_paths(paths_df)
    run.report("paths", report_df.drop("request_id"))


@command(
    option("--by", "what to count per", choices=("month", "block"), default="month"),
    option("--months", "only these months, as YYYYMM", type=month, nargs="+"),
    flag("--distinct-only", "leave out the number of ledger rows"),
    *report_options(),
)
def count_addresses(run: Invocation) -> None:
    """Count stored ledger rows and exact distinct addresses per month or per block."""
    args, ledger_df = run.args, run.store.read(LEDGER)
    if args.by == "month":
        counts_df = activity.count_monthly_addresses(
            ledger_df, args.months, args.distinct_only
        ).orderBy("address_month")
    else:
        counts_df = activity.addresses_by_block(
            ledger_df, run.store.read(HEADERS), args.months, args.distinct_only
        )
        counts_df = counts_df.orderBy("address_month", "block_height", "block_hash")
    run.report(f"addresses_by_{args.by}", counts_df)


@command(
    option(
        "--side",
        "where to look",
        choices=(*MISSING_ADDRESS_SIDES, "both"),
        default="both",
    ),
    option("--height", "only this height", type=int),
    option("--limit", "the rows to list per side", type=positive, default=100),
    *report_options("json"),
)
def missing_addresses(run: Invocation) -> None:
    """List the first outputs and inputs that have no address."""
    args = run.args
    sides = [
        side
        for name, side in MISSING_ADDRESS_SIDES.items()
        if args.side in (name, "both")
    ]
    missing_dfs = (
        find_missing(run.store.read(table), args.height, args.limit)
        for table, find_missing in sides
    )
    run.report("missing_addresses", union_all(*missing_dfs))


@command(*MONTH_OPTIONS, *report_options())
def month_counts(run: Invocation) -> None:
    """Count the vertices and edges expected from each month of the store, with overall totals."""
    months = run.months()
    source_dfs = (
        run.store.current_in(table, months) for table in (TRANSACTIONS, LEDGER)
    )
    counts_df = summaries.append_total_row(summaries.source_counts(*source_dfs, months))
    run.report("month_counts", counts_df.orderBy("block_month"))
