"""Graph data model: address -> ``input_to_tx`` -> transaction -> ``tx_to_output`` -> address."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.ledger.lookups import LookupScope, match_requests
from ledgerloom.operators.frames import collect_scalar, union_all
from ledgerloom.operators.joins import LookupFilter, bloom_prefilter
from ledgerloom.operators.reach import TraversalStep
from ledgerloom.sources.tables import (
    GRAPH_TABLES,
    INPUT_EDGES,
    OUTPUT_EDGES,
    TX_VERTICES,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

# Record type label used for each table in reports.
KIND_BY_TABLE = {
    TX_VERTICES: "tx",
    INPUT_EDGES: INPUT_EDGES.name,
    OUTPUT_EDGES: OUTPUT_EDGES.name,
}


@dataclass(frozen=True)
class Graph:
    """Transaction vertices with input and output edges. Edge endpoints are not required to have vertex rows."""

    vertices: DataFrame
    inputs: DataFrame
    outputs: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse, missing_ok: bool = False) -> Graph:
        """Read the graph tables from a warehouse."""
        return cls(*(warehouse.read(table, missing_ok) for table in GRAPH_TABLES))

    def edges_at(self, table: Table, endpoint: str, vertices: DataFrame) -> DataFrame:
        """Return a superset of the edges in ``table`` whose ``endpoint`` (src or dst) matches a given ``vertex``.

        Without an index, this returns the whole table.
        """
        return self.inputs if table == INPUT_EDGES else self.outputs

    def vertices_at(self, vertices: DataFrame) -> DataFrame:
        """Return the vertices whose id matches a given ``vertex``, possibly with a few false positives."""
        return LookupFilter(vertices, "vertex").passing(self.vertices, "vid")

    def vertices_near(self, scope: LookupScope) -> DataFrame:
        """Return a superset of the vertices in ``scope``. Without an index, this returns the whole table."""
        return self.vertices

    def find_vertices(self, requests: DataFrame) -> DataFrame:
        """Return the vertices whose properties match each lookup request."""
        return match_requests(self.vertices, requests, near=self.vertices_near)

    def step(self, table: Table, reverse: bool = False) -> TraversalStep:
        """Build a traversal step that follows the edges in ``table``, optionally in reverse."""
        from_column, to_column = ("dst", "src") if reverse else ("src", "dst")
        return lambda frontier: self.edges_at(table, from_column, frontier).selectExpr(
            f"{from_column} AS src", f"{to_column} AS dst"
        )

    def around(self, transactions: DataFrame) -> Graph:
        """Return the subgraph of the transactions with the given ``vid``, allowing Bloom filter false positives."""
        return Graph(
            bloom_prefilter(self.vertices, "vid", transactions),
            bloom_prefilter(self.inputs, "dst", transactions, "vid"),
            bloom_prefilter(self.outputs, "src", transactions, "vid"),
        )

    def records(self) -> DataFrame:
        """Union vertices and edges, with ``kind`` as the discriminator column. Vertex ids are stored in ``src``."""
        return union_graph_records(
            self.vertices, union_edges(self.inputs, self.outputs)
        )


def union_edges(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Union input and output edges, with ``edge_type`` as the discriminator column."""
    return union_all(
        inputs.selectExpr(f"'{INPUT_EDGES.name}' AS edge_type", "*"),
        outputs.selectExpr(f"'{OUTPUT_EDGES.name}' AS edge_type", "*"),
    )


def union_graph_records(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Union vertices and typed edges into one DataFrame keyed by (``kind``, ``src``, ``dst``, ``edge_rank``)."""
    return union_all(
        edges.withColumnRenamed("edge_type", "kind"),
        vertices.selectExpr(
            "'tx' AS kind",
            "vid AS src",
            "'' AS dst",
            "0L AS edge_rank",
            "* EXCEPT (vid)",
        ),
    )


def get_graph_tip(vertices: DataFrame) -> int | None:
    """Return the maximum block height of any vertex."""
    return collect_scalar(vertices, "max(block_height)")
