"""Persistent graph indexes that let queries read a few files instead of scanning whole tables.

Each lookup is a sorted Parquet copy of the vertices or edges. Lookups keyed by an id are partitioned by its hash
bucket. Spark's partition pruning then skips the other buckets, and Parquet statistics and Bloom filters skip most of
the remaining data.

Syncs, followers and repairs modify the graph through upserts. The index records each upsert log's offset at build time,
and queries merge later upserts into only the rows they look up. The index therefore stays correct while a follower is
running, and is rebuilt only to limit the number of unindexed upserts.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.ids import vid_bucket
from ledgerloom.graph.model import Graph, union_edges
from ledgerloom.ledger.lookups import LookupScope, filter_to_scope
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import LookupFilter, coalesce_if_small, bloom_prefilter
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import Location, published, publishing
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    BOOLEAN,
    GRAPH_TABLES,
    INPUT_EDGES,
    INT,
    PRECEDENCE_SCHEMA,
    TEXT,
    TX_VERTICES,
    Table,
)
from ledgerloom.sources.upserts import LogOffset, compact_ranked_rows
from ledgerloom.sources.warehouse import Warehouse, bloom_filter_options

logger = logging.getLogger(__name__)

INDEX_FOLDER = "graph_index"
BYTES_PER_BUCKET = 1 << 30
MIN_BUCKETS = 8

_MANIFEST_FILE = "_index.json"
_IS_NOT_DELETED = "removed IS NOT TRUE"
_VERTICES = TX_VERTICES.with_columns(precedence=PRECEDENCE_SCHEMA, removed=BOOLEAN)
_TYPED_EDGES = INPUT_EDGES.with_columns(
    precedence=PRECEDENCE_SCHEMA, removed=BOOLEAN, edge_type=TEXT
)


@dataclass(frozen=True)
class _LookupSpec:
    """A copy of ``table``, partitioned by ``folders`` and sorted by ``key``, that maps keys to ``target`` ids."""

    table: Table
    key: str
    target: str
    folders: tuple[str, ...] = ()


LOOKUPS = {
    "txid": _LookupSpec(_VERTICES, "txid", "vid", ("bucket",)),
    "block_hash": _LookupSpec(_VERTICES, "block_hash", "vid", ("bucket",)),
    "block_height": _LookupSpec(_VERTICES, "block_height", "vid"),
    "block_time": _LookupSpec(_VERTICES, "block_time", "vid"),
    "forward": _LookupSpec(_TYPED_EDGES, "src", "dst", ("edge_type", "bucket")),
    "reverse": _LookupSpec(_TYPED_EDGES, "dst", "src", ("edge_type", "bucket")),
}

# Vertices are also indexed by vertex id, which is what all other lookups resolve to.
_ALL_LOOKUPS = {**LOOKUPS, "vid": _LookupSpec(_VERTICES, "vid", "txid", ("bucket",))}


@dataclass(frozen=True)
class IndexedGraph(Graph):
    """A graph that reads from the index in ``folder`` and merges in each table's unindexed upserts from ``later``."""

    folder: Location
    buckets: int
    later: Mapping[Table, DataFrame] = field(default_factory=dict)

    def edges_at(self, table: Table, endpoint: str, vertices: DataFrame) -> DataFrame:
        edges = self._in_buckets_of(
            "forward" if endpoint == "src" else "reverse", vertices.select("vertex")
        )
        return self._up_to_date(
            table, edges.filter(f"edge_type = '{table.name}'"), endpoint, vertices
        )

    def vertices_at(self, vertices: DataFrame) -> DataFrame:
        return self._up_to_date(
            TX_VERTICES,
            self._in_buckets_of("vid", vertices.select("vertex")),
            "vid",
            vertices,
        )

    def vertices_near(self, scope: LookupScope) -> DataFrame:
        indexed = (
            self._scans[scope.axis]
            if scope.ids is None
            else self._in_buckets_of(scope.axis, scope.ids)
        )
        indexed = indexed.filter(_IS_NOT_DELETED).select(*TX_VERTICES.columns)
        if (upserts := self.later.get(TX_VERTICES)) is None:
            return indexed
        # An upsert may have moved a vertex into or out of the scope, so fetch the affected vertices by id.
        in_scope_versions = filter_to_scope(union_all(indexed, upserts), scope)
        changed_ids = materialize(
            bloom_prefilter(upserts, "vid", in_scope_versions).select("vid").distinct()
        )
        refreshed = self.vertices_at(changed_ids.selectExpr("vid AS vertex")).join(
            changed_ids, "vid", "left_semi"
        )
        return union_all(indexed.join(changed_ids, "vid", "left_anti"), refreshed)

    def key_totals(self) -> DataFrame:
        """Return the entry count, target id statistics and total edge value for each key of each lookup.

        Totals cover only the index files and exclude unindexed upserts.
        """
        entries = []
        for name, lookup in LOOKUPS.items():
            value_expr = "value" if "value" in lookup.table.columns else "double(NULL)"
            columns = aliased_columns(
                index_name=f"'{name}'",
                lookup_key=f"string({lookup.key})",
                target=lookup.target,
                value=value_expr,
            )
            entries.append(self._scans[name].filter(_IS_NOT_DELETED).select(*columns))
        aggregations = aliased_columns(
            entries="count(*)",
            targets="count(DISTINCT target)",
            first_target="min(target)",
            last_target="max(target)",
            value_sum="coalesce(sum(value), 0)",
        )
        return (
            union_all(*entries).groupBy("index_name", "lookup_key").agg(*aggregations)
        )

    @cached_property
    def _scans(self) -> dict[str, DataFrame]:
        def read_lookup(name: str, lookup: _LookupSpec) -> DataFrame:
            table = (
                lookup.table.with_columns(bucket=INT)
                if lookup.folders
                else lookup.table
            )
            return self.folder.spark.read.schema(table.schema).parquet(
                (self.folder / name).path
            )

        return {
            name: read_lookup(name, lookup) for name, lookup in _ALL_LOOKUPS.items()
        }

    def _up_to_date(
        self, table: Table, indexed: DataFrame, key_column: str, vertices: DataFrame
    ) -> DataFrame:
        """Merge in unindexed upserts and return the current rows whose ``key_column`` matches a ``vertex``.

        ``indexed`` must contain at least the matching rows from the index.
        """
        rows = union_all(indexed, self.later[table]) if table in self.later else indexed
        rows = LookupFilter(vertices, "vertex").passing(rows, key_column)
        return (
            (compact_ranked_rows(rows, table.key) if table in self.later else rows)
            .filter(_IS_NOT_DELETED)
            .select(*table.columns)
        )

    def _in_buckets_of(self, name: str, ids: DataFrame) -> DataFrame:
        """Prune a lookup to the buckets containing ``ids``. The collected bucket list is small for any number of ids."""
        buckets = (
            coalesce_if_small(ids)
            .selectExpr(vid_bucket(ids.columns[0], self.buckets))
            .distinct()
            .collect()
        )
        return self._scans[name].filter(
            col("bucket").isin([bucket for (bucket,) in buckets])
        )


def rebuild_index(
    source: Warehouse, target: Warehouse, buckets: int | None = None
) -> IndexedGraph:
    """Write all lookups for the source graph to the target, atomically replacing any existing index.

    Defaults to one bucket per GiB of graph data, with a minimum of ``MIN_BUCKETS``. Each lookup omits rows whose key
    is null.
    """
    buckets = buckets or max(
        source.file_summary(GRAPH_TABLES).bytes // BYTES_PER_BUCKET, MIN_BUCKETS
    )
    # Capture log offsets first. An upsert committed before the read is then applied twice, which is idempotent.
    offsets = {table.name: source.log(table).bookmark() for table in GRAPH_TABLES}
    manifest = {
        "buckets": buckets,
        "bases": _compute_fingerprint(source),
        "bookmarks": offsets,
    }
    graph = Graph.read(source)
    compacted = Graph(*map(source.settled, GRAPH_TABLES))
    with publishing(target.root) as publication:
        staging_dir = publication.staging / INDEX_FOLDER

        def write_lookup(name: str) -> None:
            lookup = _ALL_LOOKUPS[name]
            rows = (
                compacted.vertices
                if lookup.table == _VERTICES
                else union_edges(compacted.inputs, compacted.outputs)
            )
            if lookup.folders:
                rows = rows.selectExpr(
                    "*", f"{vid_bucket(lookup.key, buckets)} AS bucket"
                )
            # Range partitioning on these columns spreads a hub's rows across tasks and files to avoid skew.
            sort_keys = (*lookup.folders, lookup.key, lookup.target)
            sorted_rows = (
                rows.filter(f"{lookup.key} IS NOT NULL")
                .repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
            options = bloom_filter_options([lookup.key] if lookup.folders else [])
            sorted_rows.write.options(**options).partitionBy(*lookup.folders).parquet(
                (staging_dir / name).path
            )

        run_concurrently(source.spark, write_lookup, _ALL_LOOKUPS)
        (staging_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
        publication.publish(INDEX_FOLDER)
    return IndexedGraph(
        graph.vertices, graph.inputs, graph.outputs, target.root / INDEX_FOLDER, buckets
    )


def open_graph(warehouse: Warehouse) -> Graph:
    """Open a warehouse's graph, using its index if one exists and no table has been overwritten since it was built."""
    graph = Graph.read(warehouse)
    index_dir = published(warehouse.root, INDEX_FOLDER)
    if not index_dir.exists():
        return graph
    manifest = json.loads((index_dir / _MANIFEST_FILE).read_text())
    upserts = _get_unindexed_upserts(warehouse, manifest)
    if upserts is None:
        logger.warning(
            "the graph was rewritten since %s was built, so its tables are scanned instead",
            index_dir.path,
        )
        return graph
    return IndexedGraph(
        graph.vertices,
        graph.inputs,
        graph.outputs,
        index_dir,
        manifest["buckets"],
        upserts,
    )


def _get_unindexed_upserts(
    warehouse: Warehouse, manifest: dict
) -> dict[Table, DataFrame] | None:
    """Return the unindexed upserts of each table that has any, or None if upserts cannot bring the index up to date."""
    if manifest.get("bases") != _compute_fingerprint(warehouse):
        return None
    upserts = {}
    for table in GRAPH_TABLES:
        log = warehouse.log(table)
        offset = LogOffset(*manifest["bookmarks"][table.name])
        if not log.continues(offset):
            return None
        if log.last_number() > offset.number:
            upserts[table] = log.rows(after=offset.number)
    return upserts


def _compute_fingerprint(warehouse: Warehouse) -> int:
    return warehouse.file_summary(GRAPH_TABLES, with_upserts=False).fingerprint
