"""Reconcile the graph against the store's current rows.

The graph may lag behind the store, so rows above the graph tip (its highest block) are not yet expected in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import double_to_amount
from ledgerloom.functions.expressions import (
    at_most,
    case_when_label,
    aliased_columns,
    quote_literals,
    struct_expr,
    inline_structs,
)
from ledgerloom.functions.ids import address_vid, tx_vid
from ledgerloom.graph.model import KIND_BY_TABLE, Graph, get_graph_tip, union_edges
from ledgerloom.graph.projection import (
    build_ledger_edges,
    build_expected_records,
    transaction_vertices,
)
from ledgerloom.ledger.coins import build_spend_chains, get_traceable_debits
from ledgerloom.operators.frames import union_all
from ledgerloom.sources.tables import EDGE_KEY, INPUT_EDGES, TX_VERTICES

# Edges store amounts as doubles, so differences up to this tolerance count as equal.
VALUE_TOLERANCE = 1e-8

VERTEX_PROPERTIES = f"struct({', '.join(TX_VERTICES.properties)})"
_IS_INPUT_EDGE = f"edge_type = '{INPUT_EDGES.name}'"


def find_vertex_mismatches(transactions: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return one row per missing or unexpected vertex, and one per property that differs from the store."""

    def build_mismatch_struct(
        name: str, condition: str, stored_expr: str = "NULL", graph_expr: str = "NULL"
    ) -> str:
        return struct_expr(
            found=condition,
            problem=f"'{name}'",
            stored_value=f"CAST({stored_expr} AS STRING)",
            graph_value=f"CAST({graph_expr} AS STRING)",
        )

    is_due = at_most("stored.block_height", get_graph_tip(vertices))
    on_both_sides = "stored IS NOT NULL AND loaded IS NOT NULL"
    mismatches = [
        build_mismatch_struct("missing", f"loaded IS NULL AND {is_due}"),
        build_mismatch_struct("unexpected", "stored IS NULL"),
    ]
    for name in TX_VERTICES.properties:
        stored_expr, graph_expr = f"stored.{name}", f"loaded.{name}"
        mismatches.append(
            build_mismatch_struct(
                name,
                f"{on_both_sides} AND NOT {stored_expr} <=> {graph_expr}",
                stored_expr,
                graph_expr,
            )
        )
    return (
        transaction_vertices(transactions)
        .selectExpr("vid", f"{VERTEX_PROPERTIES} AS stored")
        .join(
            vertices.selectExpr("vid", f"{VERTEX_PROPERTIES} AS loaded"), "vid", "full"
        )
        .filter("NOT stored <=> loaded")
        .selectExpr("vid", inline_structs(mismatches))
        .filter("found")
        .drop("found")
    )


def _edge_comparison_exprs(value_expr: str) -> dict[str, str]:
    """Return the expressions used to compare edges, covering every column except the rank."""
    exprs = {
        name: name for name in ("edge_type", "src", "dst", *INPUT_EDGES.properties)
    }
    return exprs | {"txid": f"IF({_IS_INPUT_EDGE}, txid, NULL)", "value": value_expr}


def find_edge_mismatches(ledger: DataFrame, graph: Graph) -> DataFrame:
    """Compare expected and actual edges as multisets and return those whose counts differ."""
    return _diff_edges(
        build_ledger_edges(ledger).filter(
            at_most("block_height", get_graph_tip(graph.vertices))
        ),
        graph,
    )


def find_transactions_with_edge_mismatches(
    expected_edges: DataFrame, graph: Graph
) -> DataFrame:
    """Return each transaction ``vid`` with mismatched edges, flagging whether its inputs or outputs differ."""
    mismatch_flags = aliased_columns(
        inputs_differ=f"bool_or({_IS_INPUT_EDGE})",
        outputs_differ=f"bool_or(NOT {_IS_INPUT_EDGE})",
    )
    return (
        _diff_edges(expected_edges, graph)
        .groupBy(*aliased_columns(vid=f"IF({_IS_INPUT_EDGE}, dst, src)"))
        .agg(*mismatch_flags)
    )


def _diff_edges(expected_edges: DataFrame, graph: Graph) -> DataFrame:
    actual_edges = union_edges(graph.inputs, graph.outputs)
    return (
        expected_edges.select(
            *aliased_columns(**_edge_comparison_exprs("value"), is_due="true")
        )
        .union(
            actual_edges.select(
                *aliased_columns(
                    **_edge_comparison_exprs(double_to_amount("value")), is_due="false"
                )
            )
        )
        .groupBy(*_edge_comparison_exprs("value"))
        .agg(
            *aliased_columns(
                ledger_count="count_if(is_due)", graph_count="count_if(NOT is_due)"
            )
        )
        .filter("ledger_count <> graph_count")
    )


def get_chronological_chains(debits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the spend chains whose UTXO was created in or before the month it was spent."""
    return build_spend_chains(debits, ledger).filter("output_month <= address_month")


def validate_spend_chains(
    chains: DataFrame, graph: Graph, tolerance: float = VALUE_TOLERANCE
) -> DataFrame:
    """Add a ``problem`` column with the first failed check on each chain's two edges, or null if all pass."""

    def join_edge(
        df: DataFrame, edges: DataFrame, alias: str, **key_exprs: str
    ) -> DataFrame:
        edge_structs = edges.selectExpr(
            *EDGE_KEY, f"struct(* EXCEPT ({', '.join(EDGE_KEY)})) AS {alias}"
        )
        return (
            df.select("*", *aliased_columns(**key_exprs))
            .join(edge_structs, list(EDGE_KEY), "left")
            .drop(*EDGE_KEY)
        )

    def edge_mismatch_expr(edge_col: str, amount_col: str, **expected: str) -> str:
        expected.update(utxo_txid="utxo_txid", utxo_vout="utxo_vout")
        fields_match = " AND ".join(
            f"{edge_col}.{name} = {value}" for name, value in expected.items()
        )
        return f"({fields_match} AND abs({edge_col}.value - CAST({amount_col} AS DOUBLE)) <= {tolerance:e}) IS NOT TRUE"

    owner_vid = address_vid("address")
    funding_vid = tx_vid("utxo_txid")
    spending_vid = tx_vid("txid")
    joined_df = join_edge(
        chains,
        graph.outputs,
        "made",
        src=funding_vid,
        dst=owner_vid,
        edge_rank="utxo_vout",
    )
    joined_df = join_edge(
        joined_df,
        graph.inputs,
        "spent",
        src=owner_vid,
        dst=spending_vid,
        edge_rank="source_index",
    )
    problem_expr = case_when_label(
        no_output_edge="made IS NULL",
        no_input_edge="spent IS NULL",
        output_edge_differs=edge_mismatch_expr("made", "output_value"),
        input_edge_differs=edge_mismatch_expr(
            "spent", "value", txid="txid", input_index="source_index"
        ),
        values_differ=f"abs(value - output_value) > {tolerance:.16f}",
    )
    return joined_df.selectExpr(*chains.columns, f"{problem_expr} AS problem")


def find_broken_chains(
    ledger: DataFrame, graph: Graph, tolerance: float = VALUE_TOLERANCE
) -> DataFrame:
    """Return the spend chains up to the graph tip that fail validation against the graph."""
    debits = get_traceable_debits(ledger).filter(
        at_most("block_height", get_graph_tip(graph.vertices))
    )
    return (
        validate_spend_chains(
            get_chronological_chains(debits, ledger), graph, tolerance
        )
        .filter("problem IS NOT NULL")
        .selectExpr(
            "address",
            "txid AS spending_txid",
            "source_index AS input_index",
            "utxo_txid AS prev_txid",
            "output_index",
            "problem",
        )
    )


def compare_row_counts(
    transactions: DataFrame, ledger: DataFrame, graph: Graph, is_due: str
) -> DataFrame:
    """Count source rows, expected rows (those matching ``is_due``) and graph rows per kind, and compare the last two."""
    return (
        union_all(
            build_expected_records(transactions, ledger).selectExpr(
                "kind", "true AS in_store", f"{is_due} AS is_due"
            ),
            graph.records().selectExpr("kind", "true AS in_graph"),
            ledger.sparkSession.sql(
                f"SELECT explode(array({quote_literals(KIND_BY_TABLE.values())})) AS kind"
            ),
        )
        .groupBy("kind")
        .agg(
            *aliased_columns(
                source_rows="count(in_store)",
                due_rows="count_if(is_due)",
                graph_rows="count(in_graph)",
            )
        )
        .selectExpr("*", "graph_rows - due_rows AS difference")
        .selectExpr("*", "IF(difference = 0, 'PASS', 'FAIL') AS verdict")
    )
