"""Audit the graph by month, either in full or on deterministic samples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.audit.graph import (
    VALUE_TOLERANCE,
    VERTEX_PROPERTIES,
    get_chronological_chains,
    find_transactions_with_edge_mismatches,
    validate_spend_chains,
)
from ledgerloom.functions.amounts import IS_CREDIT
from ledgerloom.functions.expressions import (
    case_when_label,
    aliased_columns,
    quote_literals,
    struct_expr,
    inline_structs,
)
from ledgerloom.functions.ids import tx_vid
from ledgerloom.functions.ranges import InvalidRange, between, parse_month
from ledgerloom.graph.model import Graph
from ledgerloom.graph.projection import (
    PRODUCES_EDGE,
    build_ledger_edges,
    transaction_vertices,
)
from ledgerloom.graph.summaries import source_counts
from ledgerloom.ledger.coins import UTXO_KEY, get_traceable_debits
from ledgerloom.ledger.sampling import (
    MAX_CHAIN_CANDIDATES,
    DEFAULT_SEED,
    sample_debits,
    select_sampled_chains,
    sample_transactions,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import LEDGER, TRANSACTIONS, TX_VERTICES
from ledgerloom.sources.warehouse import Warehouse

CHECK_NAMES = ("tx_vertex", "tx_inputs", "tx_outputs", "utxo_chain")

_LEDGER_COLUMNS = (
    *UTXO_KEY,
    "txid",
    "source_index",
    "direction",
    "value",
    "block_height",
    "block_time",
    "address_month",
)


@dataclass(frozen=True)
class GraphAuditOptions:
    """Scope of a graph audit. Covers all months unless ``month`` is set, and all rows unless sample sizes are set.

    UTXOs created before ``first_imported_month`` cannot be in the graph, so their spend chains are excluded.
    """

    month: int | None = None
    first_imported_month: int | None = None
    tolerance: float = VALUE_TOLERANCE
    tx_samples: int | None = None
    chain_samples: int | None = None
    chain_candidates: int = MAX_CHAIN_CANDIDATES
    seed: str = DEFAULT_SEED
    require_chains: bool = False

    def __post_init__(self) -> None:
        months = [
            parse_month(month)
            for month in (self.first_imported_month, self.month)
            if month is not None
        ]
        if months != sorted(months):
            raise InvalidRange(
                f"the first imported month lies after month {self.month}"
            )


class GraphAudit:
    """Checks the graph against the store's current rows for the selected months, which are materialized once."""

    def __init__(
        self,
        store: Warehouse,
        graph: Graph,
        options: GraphAuditOptions = GraphAuditOptions(),
    ) -> None:
        self.graph = graph
        self.options = options
        month_filter = between("address_month", options.month, options.month)
        if options.month is None:
            transactions = store.current(TRANSACTIONS)
            ledger = store.current(LEDGER)
        else:
            transactions = store.current(
                TRANSACTIONS, f"transaction_month = {options.month:d}"
            )
            imported_filter = between(
                "address_month", options.first_imported_month, options.month
            )
            ledger = store.current(
                LEDGER, f"({month_filter} OR {IS_CREDIT} AND {imported_filter})"
            )
        source_dfs = (
            transactions.selectExpr(*TX_VERTICES.properties, "transaction_month"),
            ledger.filter(PRODUCES_EDGE).selectExpr(*_LEDGER_COLUMNS),
        )
        self._transactions, self._ledger = run_concurrently(
            store.spark, materialize, source_dfs
        )
        self._month_ledger = self._ledger.filter(month_filter)

    def source_counts(self) -> DataFrame:
        """Count the expected vertices, input edges and output edges per month, based on the store."""
        return source_counts(self._transactions, self._month_ledger)

    def results(self) -> DataFrame:
        """Return one row per check, with ``block_month``, ``check_name``, ``subject`` and, on failure, ``problem``."""
        return self._transaction_results().union(self._chain_results())

    def statuses(self, results: DataFrame) -> DataFrame:
        """Return pass and fail counts and a status per check name, for each month with transactions or debits."""
        if self.options.month is None:
            vertex_months = transaction_vertices(self._transactions).select(
                "block_month"
            )
            months = vertex_months.union(
                get_traceable_debits(self._ledger).select("address_month")
            ).distinct()
        else:
            months = results.sparkSession.sql(
                f"SELECT {self.options.month:d} AS block_month"
            )
        month_check_pairs = months.selectExpr(
            "block_month",
            f"explode(array({quote_literals(CHECK_NAMES)})) AS check_name",
        )
        missing_required_chains = f"{self.options.require_chains} AND check_name = 'utxo_chain' AND passed = 0"
        status_expr = case_when_label(
            "PASS", FAIL=f"failed > 0 OR {missing_required_chains}", SKIP="passed = 0"
        )
        return (
            union_all(results, month_check_pairs)
            .groupBy("block_month", "check_name")
            .agg(
                *aliased_columns(
                    passed="count(subject) - count(problem)", failed="count(problem)"
                )
            )
            .selectExpr("*", f"{status_expr} AS status")
        )

    def _transaction_results(self) -> DataFrame:
        options = self.options
        graph = self.graph
        transactions = self._transactions
        if options.tx_samples is not None:
            transactions = sample_transactions(
                transactions, options.tx_samples, options.seed
            )
        expected_vertices = transaction_vertices(transactions)
        if options.month is not None or options.tx_samples is not None:
            graph = graph.around(expected_vertices)

        # Ledger rows only match a transaction in the same month; graph edges have no month to match on.
        expected_edges = build_ledger_edges(self._month_ledger).selectExpr(
            "*", f"{tx_vid('txid')} AS vid"
        )
        edge_mismatches = find_transactions_with_edge_mismatches(
            expected_edges.join(expected_vertices, ["vid", "block_month"], "left_semi"),
            graph,
        )
        problem_exprs = {
            "tx_vertex": case_when_label(
                missing="vertex IS NULL", properties_differ="NOT stored <=> vertex"
            ),
            "tx_inputs": case_when_label(edges_differ="inputs_differ"),
            "tx_outputs": case_when_label(edges_differ="outputs_differ"),
        }
        checks = (
            struct_expr(check_name=f"'{name}'", subject="vid", problem=expr)
            for name, expr in problem_exprs.items()
        )
        return (
            expected_vertices.selectExpr(
                "vid", "block_month", f"{VERTEX_PROPERTIES} AS stored"
            )
            .join(edge_mismatches, "vid", "left")
            .join(
                graph.vertices.selectExpr("vid", f"{VERTEX_PROPERTIES} AS vertex"),
                "vid",
                "left",
            )
            .selectExpr("block_month", inline_structs(checks))
        )

    def _chain_results(self) -> DataFrame:
        options, graph = self.options, self.graph
        if options.chain_samples is None:
            imported_filter = between(
                "output_month", options.first_imported_month, None
            )
            chains = get_chronological_chains(
                get_traceable_debits(self._month_ledger), self._ledger
            ).filter(imported_filter)
        else:
            sampled_debits = sample_debits(
                self._month_ledger, options.chain_candidates, options.seed
            )
            chains = select_sampled_chains(
                sampled_debits,
                self._ledger,
                options.chain_samples,
                options.first_imported_month or 0,
            )
        if options.month is not None or options.chain_samples is not None:
            chains = materialize(chains)
            endpoint_vids = (
                f"explode(array({tx_vid('txid')}, {tx_vid('utxo_txid')})) AS vid"
            )
            graph = graph.around(chains.selectExpr(endpoint_vids))
        subject_expr = "concat(utxo_txid, ':', utxo_vout, ' > ', address, ' > ', txid, ':', source_index)"
        return validate_spend_chains(chains, graph, options.tolerance).select(
            *aliased_columns(
                block_month="address_month",
                check_name="'utxo_chain'",
                subject=subject_expr,
            ),
            "problem",
        )
