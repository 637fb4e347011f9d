"""Commands for loading, rebuilding, exporting and streaming data."""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.cli.framework import (
    BAD_ARGUMENTS,
    FAILURE,
    HEIGHT_OPTIONS,
    MONTH_OPTIONS,
    OUT_OPTION,
    SUCCESS,
    TARGET_OPTION,
    Invocation,
    command,
    flag,
    option,
    positive,
    report_options,
)
from ledgerloom.functions.expressions import struct_expr, inline_structs
from ledgerloom.functions.ranges import HeightRange
from ledgerloom.graph.index import rebuild_index
from ledgerloom.operators.frames import collect_scalar
from ledgerloom.plans import (
    block_sync,
    graph_exchange,
    graph_sync,
    intake,
    ledger_upkeep,
    rebuild,
)
from ledgerloom.plans.graph_bulk import (
    DEFAULT_BUCKETS,
    BucketCountMismatchError,
    BulkGraphStore,
)
from ledgerloom.sources import dumps, tables
from ledgerloom.sources.graph_csv import CsvExportStore
from ledgerloom.sources.warehouse import FILES_PER_BATCH
from ledgerloom.streaming import blocks, graph, views
from ledgerloom.streaming.runner import POLL_SECONDS, StreamRunner

# Table jobs need only a table's new rows; ledger jobs also read the stored ledger.
TABLE_STREAM_JOBS = {
    "node": (tables.NODE_REPLIES, blocks.follow_node),
    "blocks": (tables.NESTED_BLOCKS, blocks.follow_blocks),
    "block-checks": (tables.NESTED_PAYMENTS, blocks.check_blocks),
}
LEDGER_STREAM_JOBS = {
    "graph": graph.follow_ledger_into_graph,
    "first-appearances": views.track_first_appearances,
    "balances": partial(views.track, views.BALANCES),
    "block-activity": partial(views.track, views.BLOCK_ACTIVITY),
    "unspent-coins": partial(views.track, views.UNSPENT_COINS),
}

COMPACTABLE_TABLES = {
    table.name: table
    for table in (
        tables.NODE_REPLIES,
        *tables.STORE_TABLES,
        tables.TX_VERTICES,
        tables.ADDRESS_VERTICES,
        *tables.WIDE_EDGE_TABLES,
        tables.REJECTED_REPLIES,
        intake.REPLY_LOG,
        intake.HELD_REPLIES,
        tables.SKIPPED_LEDGER_ROWS,
        blocks.BLOCK_FINDINGS,
        views.FIRST_APPEARANCES,
        views.BALANCES,
        views.MONTHLY_CHANGES,
        views.BLOCK_ACTIVITY,
        views.UNSPENT_COINS,
    )
}

FILES_OPTION = option("files", "a file, a folder or a pattern")
FOLDER_OPTION = option("--folder", "the root of the monthly folders", required=True)
POLLING_OPTIONS = (
    option(
        "--poll-interval",
        "seconds between looks for new files",
        type=positive,
        default=POLL_SECONDS,
    ),
    flag("--once", "take in what is there, then end"),
)


@command(FILES_OPTION)
def add_documents(run: Invocation) -> None:
    """Append files with one block document per line to the store's node replies."""
    first_fetch_seq = collect_scalar(
        run.store.read(tables.NODE_REPLIES, missing_ok=True),
        "coalesce(max(fetch_seq) + 1, 0)",
    )
    run.store.append(
        tables.NODE_REPLIES,
        dumps.read_documents(run.spark, run.args.files, first_fetch_seq),
    )


@command(
    FILES_OPTION,
    OUT_OPTION,
    option(
        "--format",
        "the format of files and report",
        choices=("csv", "json"),
        default="csv",
    ),
)
def add_ledger(run: Invocation) -> None:
    """Append a text dump of an address ledger to the store's ledger, and count the fields that failed to parse."""
    ingest_seq = collect_scalar(
        run.store.read(tables.LEDGER, missing_ok=True),
        "coalesce(max(ingest_seq) + 1, 0)",
    )
    dump = dumps.load_ledger_dump(
        run.spark, run.args.files, run.args.format, exact_amounts=True
    )
    run.store.append(tables.LEDGER, dump.ledger_rows(ingest_seq))
    count_structs = (
        struct_expr(field=f"'{name}'", count=f"{count:d}L")
        for name, count in dump.defaulted.items()
    )
    run.report(
        "defaulted_fields", run.spark.sql(f"SELECT {inline_structs(count_structs)}")
    )


@command(
    TARGET_OPTION,
    *HEIGHT_OPTIONS,
    flag("--dry-run", "parse and count, but write nothing"),
    *report_options(),
)
def sync_blocks(run: Invocation) -> int:
    """Load the node's replies into the five tables. Exits with 1 if the load stops at an unreadable height."""
    heights = run.heights()
    result = block_sync.sync_blocks(run.store, run.target, heights, run.args.dry_run)
    run.report("synced_blocks", result.synced.orderBy("height"))
    if result.failure:
        print(f"stopped at height {result.failed_height}: {result.failure}")
    return FAILURE if result.failure else SUCCESS


@command(TARGET_OPTION, *report_options())
def parse_replies(run: Invocation) -> None:
    """Parse all node replies into nested blocks, quarantining invalid replies."""
    parsed_df = block_sync.normalise_replies(
        run.store.read(tables.NODE_REPLIES), run.target
    )
    run.report("replies", parsed_df.groupBy("reason").count())


@command(TARGET_OPTION)
def rebuild_tables(run: Invocation) -> None:
    """Overwrite the transactions, inputs, outputs and ledger tables with rows derived from the nested blocks."""
    rebuild.rebuild_downstream(run.store, run.target)


@command(TARGET_OPTION, *report_options())
def blocks_to_graph(run: Invocation) -> None:
    """Rebuild the flat tables and then the graph from the nested blocks, and validate the row counts."""
    result = rebuild.blocks_to_graph(run.store, run.target)
    print(result.rows)
    run.report("overlong_ids", result.overlong_ids)


@command(TARGET_OPTION, *report_options())
def merge_blocks(run: Invocation) -> None:
    """Merge the nested blocks into the ledger, keeping the latest version of each row."""
    outcomes_df = ledger_upkeep.merge_blocks(
        run.store.read(tables.NESTED_PAYMENTS), run.store, run.target
    )
    run.report("outcomes", outcomes_df.groupBy("outcome").count())


@command(
    option("tables", "the tables to compact", nargs="+", choices=COMPACTABLE_TABLES)
)
def compact(run: Invocation) -> None:
    """Compact store tables by dropping superseded rows and merging in their upserts."""
    for name in run.args.tables:
        if name == tables.LEDGER.name:
            ledger_upkeep.compact_ledger(run.store, run.store)
        else:
            run.store.compact(COMPACTABLE_TABLES[name])


@command(TARGET_OPTION, *HEIGHT_OPTIONS, *report_options())
def sync_graph(run: Invocation) -> None:
    """Upsert vertices and wide edges for the heights not yet in the graph."""
    heights = run.heights()
    result = graph_sync.sync_graph(run.store, run.target, heights)
    print(f"heights {result.start} to {result.stop}: {result.written}")
    run.report("skipped_rows", result.skipped)


@command(TARGET_OPTION, *report_options())
def merge_graph(run: Invocation) -> None:
    """Upsert all of the store's current rows into the graph, repairing incorrect or missing rows."""
    run.report(
        "vertices",
        graph_sync.merge_vertices(run.store, run.target).groupBy("outcome").count(),
    )
    run.report(
        "edges",
        graph_sync.merge_edges(run.store, run.target)
        .groupBy("edge_type", "outcome")
        .count(),
    )


@command(
    option(
        "--buckets",
        "the number of buckets of ids; one per gigabyte of the graph by default",
        type=positive,
    )
)
def index_graph(run: Invocation) -> None:
    """Rebuild the index that lets graph searches read only the vertices and edges they need."""
    graph_index = rebuild_index(run.store, run.store, run.args.buckets)
    print(f"{graph_index.folder.path}: {graph_index.buckets} buckets")


@command(
    FOLDER_OPTION,
    *MONTH_OPTIONS,
    flag("--superseded", "export superseded and repeated rows too"),
    *report_options(),
)
def export_csv(run: Invocation) -> None:
    """Export vertices and edges as monthly folders of CSV files for a graph loader."""
    months = run.months()
    csv_store = CsvExportStore(run.spark, run.args.folder)
    graph_exchange.export_csv(run.store, csv_store, months, run.args.superseded)
    run.report(
        "exported",
        graph_exchange.count_exported_records(csv_store, months).orderBy("block_month"),
    )


@command(TARGET_OPTION, FOLDER_OPTION, *MONTH_OPTIONS, *report_options())
def import_csv(run: Invocation) -> None:
    """Load monthly folders of CSV files into the graph, overwriting rows with matching keys."""
    months = run.months()
    csv_store = CsvExportStore(run.spark, run.args.folder)
    run.report(
        "imported", graph_exchange.import_csv(csv_store, run.store, run.target, months)
    )


@command(
    FOLDER_OPTION,
    *MONTH_OPTIONS,
    option(
        "--buckets",
        "the number of buckets of vertex ids",
        type=positive,
        default=DEFAULT_BUCKETS,
    ),
    option("--max-id-bytes", "fail a month that has a longer vertex id", type=positive),
    flag("--start-empty", "withdraw all published months first"),
    *report_options(),
)
def bulk_rebuild(run: Invocation) -> int:
    """Rebuild the graph as sorted bulk files, month by month. Exits with 1 if a month fails validation."""
    args, months = run.args, run.months()
    bulk_store = BulkGraphStore(run.spark, args.folder, args.buckets)
    try:
        result = bulk_store.rebuild(
            run.store, months, args.start_empty, args.max_id_bytes
        )
    except BucketCountMismatchError as error:
        print(f"{error}: give that number, or --start-empty", file=sys.stderr)
        return BAD_ARGUMENTS
    print(f"published months: {result.published}")
    run.report("graph_totals", bulk_store.totals())
    return FAILURE if result.failure else SUCCESS


@command(
    option(
        "jobs",
        "what to keep current",
        nargs="+",
        choices=[*TABLE_STREAM_JOBS, *LEDGER_STREAM_JOBS],
    ),
    TARGET_OPTION,
    *POLLING_OPTIONS,
    option(
        "--files-per-batch",
        "the most files to take in at a time",
        type=positive,
        default=FILES_PER_BATCH,
    ),
    option(
        "--state-partitions",
        "how to split the state; the session's shuffle partitions by default",
        type=positive,
    ),
)
def follow(run: Invocation) -> None:
    """Run streaming jobs that update tables as files arrive in the store, resuming from the last checkpoint."""
    args = run.args
    runner = StreamRunner(
        run.target, args.poll_interval, args.once, args.state_partitions
    )
    for name, (table, start_job) in TABLE_STREAM_JOBS.items():
        if name in args.jobs:
            start_job(run.store.stream(table, args.files_per_batch), runner)
    for name, start_job in LEDGER_STREAM_JOBS.items():
        if name in args.jobs:
            start_job(run.store, runner, args.files_per_batch)
    runner.wait()


@command(
    TARGET_OPTION,
    *POLLING_OPTIONS,
    option(
        "--start",
        "the first height; by default it is found from the stored tip",
        type=int,
    ),
    option(
        "--per-commit",
        "the most replies to store at a time",
        type=positive,
        default=intake.REPLIES_PER_COMMIT,
    ),
    *report_options(),
)
def catch_up_and_follow(run: Invocation) -> int:
    """Backfill existing replies from the tip, then stream new ones. Exits with 1 if a height remains unreadable."""
    args = run.args
    start_height = HeightRange(run.args.start).start
    runner = StreamRunner(run.target, args.poll_interval, args.once)
    ingestion = blocks.backfill_and_stream(
        run.store, runner, start_height, args.per_commit
    )
    runner.wait()
    return _report_gaps(run, ingestion.log())


@command(*report_options())
def held_replies(run: Invocation) -> int:
    """List a streaming target's unreadable heights and the replies they block. Exits with 1 if there are any."""
    return _report_gaps(run, run.store.read(intake.REPLY_LOG, missing_ok=True))


def _report_gaps(run: Invocation, reply_log_df: DataFrame) -> int:
    unreadable_df = intake.unreadable_heights(reply_log_df)
    run.report("unreadable_heights", unreadable_df.orderBy("height"))
    run.report(
        "waiting_replies",
        intake.get_pending_replies(reply_log_df).drop("outcome").orderBy("fetch_seq"),
    )
    return SUCCESS if unreadable_df.isEmpty() else FAILURE
