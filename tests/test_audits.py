"""Tests that each injected fault produces exactly its expected audit findings."""

from __future__ import annotations

import json
from copy import deepcopy
from decimal import Decimal

import pytest

from ledgerloom.audit import node_job, queries
from ledgerloom.audit.graph_job import GraphAudit, GraphAuditOptions
from ledgerloom.audit.node_job import audit_against_node
from ledgerloom.functions.ranges import HeightRange
from ledgerloom.graph.model import Graph
from tests.chain import (
    make_block,
    graph_rows,
    make_replies,
    make_reply,
    make_valid_chain,
    make_input,
    make_store_rows,
    tx,
)
from tests.comparing import column, rows

# One case per block height: (table, column overrides for one row, expected finding codes, expected stage).
FAULT_CASES = [
    ("block_headers", {"difficulty": 1.5 + 1e-13, "nextblockhash": ""}, [], None),
    ("block_txs", {"fee": None}, ["TX_FEE"], "soft"),
    ("tx_outputs", {"scriptpubkey_address": ""}, ["VOUT_ADDRESS"], "soft"),
    ("tx_inputs", {"prevout_value": None}, ["BLOCK_SUM_PREVOUTS"], "soft"),
    ("tx_outputs", {"value": Decimal("1.00000001")}, ["VOUT_VALUE"], "output"),
    ("tx_outputs", {"scriptpubkey_type": None}, ["VOUT_TYPE"], "output"),
    ("tx_outputs", {"n": 3}, ["VOUT_MISSING", "VOUT_N_SET"], "counts"),
    ("tx_inputs", {"txid": "elsewhere"}, ["BLOCK_SUM_PREVOUTS", "VIN_COUNT"], "counts"),
    ("block_txs", {"locktime": 1}, ["TX_LOCKTIME"], "tx"),
    ("block_txs", {"txid": "other"}, ["TXID_SET", "TX_MISSING"], "tx_set"),
    ("block_txs", {"block_height": 500}, ["TX_COUNT"], "tx_set"),
    ("block_headers", {"bits": "1D"}, ["BLOCK_BITS"], "header"),
    ("block_headers", {"height": 500}, ["BLOCK_ROW_EXISTS"], "block_row"),
]


@pytest.fixture
def faulty(warehouse):
    chain = [
        make_block(
            height,
            [
                tx(
                    f"t{height}",
                    [make_input("t", 0, "ann", "2")],
                    [("bob", "1")],
                    fee="1",
                )
            ],
        )
        for height in range(len(FAULT_CASES))
    ]
    store = make_store_rows(chain)
    for height, (table, overrides, _, _) in enumerate(FAULT_CASES):
        store[table][height] |= overrides
    return warehouse(
        node_replies=[
            *make_replies(chain),
            make_reply(99, 40, None),
            make_reply(100, 0, ""),
        ],
        **store,
    )


def test_audit_detects_classifies_and_reports_every_fault(spark, faulty, tmp_path):
    report = audit_against_node(faulty)
    expected = [
        (height, code)
        for height, (_, _, codes, _) in enumerate(FAULT_CASES)
        for code in codes
    ]
    assert rows(report.verdicts, "height", "stage") == [
        (height, fault[3]) for height, fault in enumerate(FAULT_CASES)
    ]

    report.write(str(tmp_path))
    assert (
        rows(spark.read.json(str(tmp_path / "findings")), "height", "code") == expected
    )
    assert rows(spark.read.json(str(tmp_path / "unreadable_heights"))) == [(40,)]
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (summary["warned"], summary["failed"]) == (4, len(expected) - 4)
    assert summary["total"] == summary["passed"] + len(expected)
    assert summary["by_code"]["BLOCK_BITS"] == {
        "passed": 11,
        "warned": 0,
        "failed": 1,
        "total": 12,
    }


def test_strict_mode_treats_warnings_as_failures(faulty):
    report = audit_against_node(faulty, HeightRange(0, 3), strict=True)
    assert rows(report.verdicts, "height", "verdict") == [
        (0, "PASS"),
        (1, "FAIL"),
        (2, "FAIL"),
        (3, "FAIL"),
    ]


def test_fail_fast_stops_at_first_failing_block(faulty, monkeypatch):
    monkeypatch.setattr(node_job, "FIRST_FAIL_FAST_SPAN", 3)
    report = audit_against_node(faulty, fail_fast=True)
    assert column(report.verdicts, "height") == [0, 1, 2, 3, 4]
    assert report.counts["failed"] == 1


def test_sampling_is_deterministic_per_seed(faulty):
    def get_sampled_heights(seed):
        report = audit_against_node(
            faulty,
            HeightRange(0, 12),
            comparison=node_job.HEADER_COMPARISON,
            sample=4,
            seed=seed,
        )
        return column(report.verdicts, "height")

    heights = get_sampled_heights("one")
    assert len(heights) == 4 and heights == get_sampled_heights(
        "one"
    ) != get_sampled_heights("it's another")


def test_valid_store_and_graph_produce_no_findings(spark, warehouse):
    store = make_store_rows(make_valid_chain())
    root = warehouse(**store, **graph_rows(store)).root.path
    for query in (
        queries.orphan_transactions,
        queries.reconcile_balances,
        queries.incomplete_blocks,
        queries.graph_load_backlog,
        queries.verify_tx_vertices,
        queries.verify_tx_edges,
        queries.verify_spend_chains,
    ):
        assert query(spark, root).isEmpty(), query.__name__
    assert set(column(queries.verify_unfold_counts(spark, root), "first_failed")) == {
        None
    }
    assert set(column(queries.verify_graph_months(spark, root), "status")) == {"PASS"}


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("options", "transactions", "chain_status"),
    [
        (dict(), 2, (0, 1, "FAIL")),
        (dict(tolerance=0.01, tx_samples=1, chain_samples=1), 1, (1, 0, "PASS")),
        (dict(first_imported_month=202302), 2, (0, 0, "SKIP")),
        (dict(first_imported_month=202302, require_chains=True), 2, (0, 0, "FAIL")),
    ],
)
def test_monthly_graph_audit_traces_inputs_to_source_utxos(
    warehouse, options, transactions, chain_status
):
    tables = make_store_rows(make_valid_chain())
    graph = deepcopy(graph_rows(tables))
    next(edge for edge in graph["tx_to_output"] if edge["dst"] == "addr:cy")[
        "value"
    ] += 0.001
    store = warehouse(**tables, **graph)
    audit = GraphAudit(
        store, Graph.read(store), GraphAuditOptions(month=202302, **options)
    )
    assert rows(audit.source_counts()) == [(202302, 2, 1, 2)]
    assert rows(audit.statuses(audit.results())) == [
        *(
            (202302, name, transactions, 0, "PASS")
            for name in ("tx_inputs", "tx_outputs", "tx_vertex")
        ),
        (202302, "utxo_chain", *chain_status),
    ]
