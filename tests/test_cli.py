"""Tests for CLI commands, their reports and their exit codes."""

from __future__ import annotations

import json
import shlex

import pytest

from ledgerloom.cli.main import main
from tests.chain import (
    document,
    graph_rows,
    make_replies,
    make_valid_chain,
    make_store_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

CHAIN = make_valid_chain()


@pytest.fixture(scope="module")
def sound(tmp_path_factory):
    store = make_store_rows(CHAIN)
    tables = dict(
        node_replies=make_replies(CHAIN),
        rich_blocks=CHAIN,
        **store,
        **graph_rows(store),
    )
    return write_tables(tmp_path_factory.mktemp("sound"), **tables)


def run(store, command: str) -> int:
    try:
        return main([*shlex.split(command), "--store", str(store)])
    except SystemExit as exc:
        return exc.code


@pytest.fixture
def answer(sound, tmp_path, capsys):
    """Provide a function that runs a command and returns the given fields of its JSON report as sorted tuples."""

    def run_and_read_report(command, *fields, store=sound):
        assert run(store, f"{command} --out {tmp_path / 'reports'} --format json") == 0
        report_dir = tmp_path / capsys.readouterr().out.splitlines()[-1]
        records = [
            json.loads(line)
            for file in report_dir.glob("*.json")
            for line in file.read_text().splitlines()
        ]
        return sorted(tuple(row[field] for field in fields) for row in records)

    return run_and_read_report


@pytest.mark.parametrize(
    "line",
    [
        "verify-sync --start 5 --stop 4",
        "verify-sync --start -1",
        "verify-counts --height 1 --start 0 --stop 2",
        "verify-counts --start 2 --stop 1",
        "verify-graph --month 202313",
        "verify-graph --month 202301 --first-imported-month 202302",
        "export-csv --folder unused --from-month 202302 --to-month 202301",
        "export-csv --folder unused --from-month 202302",
        "bulk-rebuild --folder unused --buckets 0",
        "month-counts --from-month 2023 --to-month 202301",
        "query no_such_query",
        "investigate",
        "catch-up-and-follow --target unused --start -1",
    ],
)
def test_invalid_arguments_exit_with_code_2(sound, line):
    assert run(sound, line) == 2


def test_end_to_end_from_replies_to_verified_graph(tmp_path, answer):
    store = tmp_path / "store"
    documents_path = tmp_path / "blocks.jsonl"
    documents_path.write_text(
        "\n".join([*map(document, CHAIN), '{"height": 4, "tx": ['])
    )
    for command, exit_code in [
        (f"add-documents {documents_path}", 0),
        (f"sync-blocks --target {store} --stop 1", 0),
        (f"sync-blocks --target {store} --start 1", 1),
        ("verify-sync --strict", 0),
        ("verify-sums --strict", 0),
        ("verify-counts --height 1", 0),
        (f"catch-up-and-follow --target {store} --once", 1),
        ("held-replies", 1),
        (f"repair-store --target {store}", 0),
        ("verify-counts --start 0 --stop 3 --current", 0),
        ("compact block_headers block_txs tx_inputs tx_outputs address_ledger", 0),
        ("verify-counts", 0),
        ("verify-counts --height 4", 1),
        (f"sync-graph --target {store} --stop 1", 0),
        ("verify-graph --month 202302", 2),
        (f"sync-graph --target {store}", 0),
        ("compact tx_vertices input_to_tx", 0),
        ("verify-graph --require-chains", 0),
        (f"repair-graph --target {store}", 0),
        ("index-graph --buckets 2", 0),
        (f"follow balances --target {store} --once", 0),
    ]:
        assert run(store, command) == exit_code, command
    assert answer("query sync_state", "store_lag", "graph_lag", store=store) == [(1, 0)]


def test_failed_audit_exits_with_code_1_and_writes_report(tmp_path):
    store = write_tables(
        tmp_path / "store",
        node_replies=make_replies(CHAIN),
        **make_store_rows(CHAIN[:3]),
    )
    assert (
        run(store, f"verify-sync --checks transactions --report {tmp_path / 'report'}")
        == 1
    )
    assert (
        json.loads((tmp_path / "report/summary.json").read_text())["by_code"][
            "TX_COUNT"
        ]["failed"]
        == 1
    )


def test_remaining_write_commands_succeed(sound, tmp_path):
    target_arg = f"--target {tmp_path / 'target'}"
    folder_arg = f"--folder {tmp_path / 'files'}"
    for command in [
        f"parse-replies {target_arg}",
        f"rebuild-tables {target_arg}",
        f"blocks-to-graph {target_arg}",
        f"merge-blocks {target_arg}",
        f"merge-graph {target_arg}",
        f"roll-back {target_arg}",
        f"backfill-prevouts {target_arg}",
        f"export-csv {folder_arg} --from-month 202212 --to-month 202302",
        f"import-csv {folder_arg} {target_arg} --month 202212",
        f"bulk-rebuild --folder {tmp_path / 'bulk'} --month 202301",
    ]:
        assert run(sound, command) == 0, command


def test_count_addresses_writes_csv(sound, tmp_path):
    assert (
        run(
            sound,
            f"count-addresses --by block --months 202302 --distinct-only --out {tmp_path}",
        )
        == 0
    )
    (file,) = (tmp_path / "addresses_by_block").glob("*.csv")
    header = "address_month,block_height,block_hash,unique_addresses"
    assert file.read_text().splitlines() == [header, "202302,2,b2,2", "202302,3,b3,1"]


@pytest.mark.parametrize(
    ("line", "members", "expected"),
    [
        ("address balance dee", ["balance"], [(18.5,)]),
        ("address unspent ann", ["txid"], [("t1",), ("t4",)]),
        ("address statement cy", ["block_height", "balance"], [(1, 19), (2, 0)]),
        ('address profile "o\'brien"', ["address"], []),
        (
            "lookup block_txs --height-from 1 --height-to 1",
            ["txid"],
            [("t1",), ("t2",)],
        ),
        ("lookup tx_vertices --block-hash b2", ["vid"], [("tx:t3",)]),
        (
            "edges tx:t1 addr:bob --reverse",
            ["src", "dst"],
            [("addr:ann", "tx:t1"), ("tx:t1", "addr:bob")],
        ),
        (
            "investigate --txid t3",
            ["address", "cluster_id", "spent", "balance"],
            [("cy", "cy", 19, 0), ("dee", "cy", 0, 18.5)],
        ),
        (
            "investigate --height-from 3 --graph",
            ["address_vid", "cluster_txs"],
            [("addr:ann", 1)],
        ),
        (
            "neighborhood ann --hops 2",
            ["neighbor_vid", "hops"],
            [("addr:bob", 1), ("addr:cy", 2)],
        ),
        ("neighborhood bob --edges", ["neighbor_vid", "edge_rank"], [("addr:cy", 1)]),
        ("find-paths ann dee --hops 2", ["path"], []),
        (
            "find-paths bob dee --all --hops 4",
            ["path"],
            [("addr:bob>tx:t2>addr:cy>tx:t3>addr:dee",)],
        ),
        ("find-paths cy dee --amounts --hops 1", ["spent", "received"], [(19, 18.5)]),
        ("count-addresses", ["ledger_rows", "unique_addresses"], [(3, 3), (6, 3)]),
        (
            "missing-addresses --side outputs --height 1",
            ["txid", "address"],
            [("t2", "")],
        ),
        (
            "missing-addresses --limit 1",
            ["side", "address"],
            [("input", None), ("output", None)],
        ),
        (
            "month-counts --from-month 202301 --to-month 202303",
            ["tx_count"],
            [(0,), (2,), (3,), (5,)],
        ),
    ],
)
def test_query_commands_return_expected_rows(answer, line, members, expected):
    assert answer(line, *members) == expected


def test_distance_prints_hop_count(sound, capsys):
    assert run(sound, "distance ann dee --hops 3") == 0
    assert "|3   |" in capsys.readouterr().out


def test_export_csv_reports_every_month_in_18_year_range(sound, tmp_path):
    month_args = "--from-month 200901 --to-month 202612"
    assert (
        run(
            sound,
            f"export-csv --folder {tmp_path / 'csv'} {month_args} --out {tmp_path / 'out'} --format json",
        )
        == 0
    )
    lines = [
        line
        for file in (tmp_path / "out").rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert len({json.loads(line).get("block_month") for line in lines} - {None}) == 216
