"""Summary statistics for the graph, its blocks and the records expected from the source tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import TOTAL_RECEIVED_EXPR, total
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.ids import tx_vid
from ledgerloom.functions.ranges import MonthRange
from ledgerloom.graph.model import Graph, get_graph_tip
from ledgerloom.graph.projection import build_expected_records
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import tiled_join

# Maps each record kind to its count column in monthly reports.
COUNT_COLUMNS = {
    "tx": "tx_count",
    "input_to_tx": "input_count",
    "tx_to_output": "output_count",
}


def compute_graph_totals(graph: Graph) -> DataFrame:
    """Count vertices and edges by kind, address endpoints, and dangling transaction endpoints (no vertex row).

    Addresses have no vertex rows, so ``total_vertices`` counts transactions only.
    """
    vid_stats = (
        union_all(
            graph.vertices.selectExpr("vid", "'vertex' AS role"),
            graph.inputs.selectExpr("src AS vid", "'address' AS role"),
            graph.inputs.selectExpr("dst AS vid", "'spending tx' AS role"),
            graph.outputs.selectExpr("src AS vid", "'paying tx' AS role"),
            graph.outputs.selectExpr("dst AS vid", "'address' AS role"),
        )
        .groupBy("vid")
        .agg(
            *aliased_columns(
                has_vertex="bool_or(role = 'vertex')",
                is_address="bool_or(role = 'address')",
                inputs="count_if(role = 'spending tx')",
                outputs="count_if(role = 'paying tx')",
            )
        )
    )
    totals = vid_stats.agg(
        *aliased_columns(
            tx="count_if(has_vertex)",
            input_to_tx="coalesce(sum(inputs), 0)",
            tx_to_output="coalesce(sum(outputs), 0)",
            total_vertices="count_if(has_vertex)",
            total_edges="coalesce(sum(inputs + outputs), 0)",
            address_endpoints="count_if(is_address)",
            dangling_tx_endpoints="count_if(inputs + outputs > 0 AND NOT has_vertex)",
        )
    )
    return totals.unpivot([], totals.columns, "metric", "total")


def compute_vertex_degrees(graph: Graph) -> DataFrame:
    """Compute each transaction vertex's block height, in- and out-degree, and total input and output value."""
    return (
        union_all(
            graph.vertices.selectExpr("vid", "true AS is_vertex", "block_height"),
            graph.inputs.selectExpr("dst AS vid", "true AS is_input", "value AS spent"),
            graph.outputs.selectExpr(
                "src AS vid", "true AS is_output", "value AS paid"
            ),
        )
        .groupBy("vid")
        .agg(
            *aliased_columns(
                is_vertex="bool_or(is_vertex)",
                block_height="max(block_height)",
                input_edges="count(is_input)",
                output_edges="count(is_output)",
                input_value="coalesce(sum(spent), 0)",
                output_value="coalesce(sum(paid), 0)",
            )
        )
        .filter("is_vertex")
        .drop("is_vertex")
    )


def count_records_by_month(
    records: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Count records by ``block_month`` and ``kind``. If a range is given, return exactly its months, even if empty."""
    month_kinds = records.select("block_month", "kind")
    if months:
        month_spine = records.sparkSession.sql(
            f"SELECT explode(array({', '.join(map(str, months))})) AS block_month"
        )
        month_kinds = union_all(
            month_kinds.filter(months.covers("block_month")), month_spine
        )
    count_exprs = {
        column: f"count_if(kind = '{kind}')" for kind, column in COUNT_COLUMNS.items()
    }
    return month_kinds.groupBy("block_month").agg(*aliased_columns(**count_exprs))


def source_counts(
    transactions: DataFrame, ledger: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Count the vertices, input edges and output edges expected from the source tables per month."""
    return count_records_by_month(build_expected_records(transactions, ledger), months)


def append_total_row(monthly_counts: DataFrame) -> DataFrame:
    """Append a grand total row, with a null month, to the monthly counts."""
    sum_exprs = {column: f"sum({column})" for column in COUNT_COLUMNS.values()}
    return monthly_counts.rollup("block_month").agg(*aliased_columns(**sum_exprs))


def count_block_addresses(graph: Graph) -> DataFrame:
    """Count the transactions and the addresses that spent, received or did both at each block height."""
    vertex_heights = _get_vertex_heights(graph)
    address_roles = (
        union_all(
            graph.inputs.selectExpr(
                "dst AS vid", "src AS address_vid", "true AS spends"
            ),
            graph.outputs.selectExpr(
                "src AS vid", "dst AS address_vid", "false AS spends"
            ),
        )
        .join(vertex_heights, "vid")
        .groupBy("block_height", "address_vid")
        .agg(*aliased_columns(spent="bool_or(spends)", received="bool_or(NOT spends)"))
    )
    return (
        union_all(vertex_heights, address_roles)
        .groupBy("block_height")
        .agg(
            *aliased_columns(
                tx_count="count(vid)",
                input_addresses="count_if(spent)",
                output_addresses="count_if(received)",
                both_addresses="count_if(spent AND received)",
                total_addresses="count(address_vid)",
            )
        )
    )


def summarize_tip_block(graph: Graph) -> DataFrame:
    """Return transaction and address counts for the graph's highest block, or no rows if no vertex has a height."""
    tip_vertices = graph.vertices.filter(
        graph.vertices["block_height"] == get_graph_tip(graph.vertices)
    )
    return count_block_addresses(
        replace(graph.around(tip_vertices), vertices=tip_vertices)
    )


def explain_graph_blocks(graph: Graph, ledger: DataFrame) -> DataFrame:
    """Summarize each block height in the graph by address counts, downstream spending and ledger totals."""
    spending_txs = (
        graph.inputs.selectExpr(f"{tx_vid('utxo_txid')} AS vid", "dst AS spender")
        .join(_get_vertex_heights(graph), "vid")
        .select("block_height", "spender")
        .distinct()
    )
    payees = graph.outputs.selectExpr("src AS spender", "dst AS payee").distinct()
    downstream_payees = (
        tiled_join(spending_txs, payees, ["spender"])
        .select("block_height", "payee")
        .distinct()
    )
    ledger_totals = ledger.groupBy("block_height", "address").agg(
        *aliased_columns(received=TOTAL_RECEIVED_EXPR)
    )
    passthrough_columns = (
        "tx_count",
        "input_addresses",
        "output_addresses",
        "both_addresses",
    )
    return (
        union_all(
            count_block_addresses(graph), spending_txs, downstream_payees, ledger_totals
        )
        .groupBy("block_height")
        .agg(
            *aliased_columns(
                **{column: f"max({column})" for column in passthrough_columns},
                spending_txs="count(spender)",
                onward_addresses="count(payee)",
                ledger_addresses="count(address)",
                received=total("received"),
            )
        )
        .filter("tx_count IS NOT NULL")
    )


def _get_vertex_heights(graph: Graph) -> DataFrame:
    return graph.vertices.filter("block_height IS NOT NULL").select(
        "vid", "block_height"
    )
