"""Test investigations against a union-find reference implementation run on each request's matching rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from ledgerloom.graph.investigation import investigate
from ledgerloom.sources.tables import LEDGER, LOOKUP_REQUESTS
from tests.chain import START_OF_FEBRUARY, make_ledger_row
from tests.comparing import disable_broadcast_joins, rows

CONDITIONS = [
    dict(height_from=0, height_to=9),
    dict(height_from=0, height_to=9),
    dict(height_from=5, height_to=30),
    dict(height_from=0),
    dict(height_from=9, height_to=2),
    dict(time_to=START_OF_FEBRUARY + 12, height_from=3),
    dict(block_hash="b4"),
    dict(txid="t17"),
    dict(txid="t17", block_hash="b0"),
    {},
]


def generate_ledger() -> list[dict]:
    rng, ledger = Random(3), []
    for seq in range(420):
        tx_index = rng.randrange(160)
        height = tx_index // 4 if rng.random() < 0.9 else rng.randrange(40)
        address = rng.choice(
            [
                "hub",
                "",
                *[f"a{(tx_index + offset) % 160}" for offset in range(0, 40, 4)],
            ]
        )
        columns = dict(
            block_height=height,
            block_hash=f"b{height}",
            block_time=START_OF_FEBRUARY + height,
            ingest_seq=seq,
        )
        direction = rng.choice(["input", "output"] * 6 + ["pending"])
        ledger.append(
            make_ledger_row(
                address,
                direction,
                f"t{tx_index}" if tx_index else "",
                0,
                rng.randrange(9),
                **columns,
            )
        )
    return ledger


def reference_result(current_rows: list[dict], filters: dict) -> list[tuple]:
    def matches_filters(row: dict) -> bool:
        matches_ids = all(
            filters.get(name, row[name]) == row[name] for name in ("txid", "block_hash")
        )
        in_ranges = all(
            filters.get(f"{field}_from", 0)
            <= row[f"block_{field}"]
            <= filters.get(f"{field}_to", 2**62)
            for field in ("height", "time")
        )
        return bool(
            filters
            and row["address"]
            and row["txid"]
            and row["direction"] != "pending"
            and matches_ids
            and in_ranges
        )

    def find_root(address: str) -> str:
        return find_root(parents[address]) if address in parents else address

    parents = {}
    first_address_by_txid = {}
    rows_by_address = defaultdict(list)
    for row in filter(matches_filters, current_rows):
        rows_by_address[row["address"]].append(row)
        min_root, max_root = sorted(
            map(
                find_root,
                (
                    row["address"],
                    first_address_by_txid.setdefault(row["txid"], row["address"]),
                ),
            )
        )
        if min_root != max_root:
            parents[max_root] = min_root
    cluster_sizes = Counter(map(find_root, rows_by_address))
    result = []
    for address, address_rows in rows_by_address.items():
        amounts = (
            sum(row["value"] for row in address_rows if row["direction"] == direction)
            for direction in ("output", "input")
        )
        times = [row["block_time"] for row in address_rows]
        balance = sum(
            row["value_delta"] for row in current_rows if row["address"] == address
        )
        result.append(
            (
                address,
                find_root(address),
                cluster_sizes[find_root(address)],
                *amounts,
                min(times),
                max(times),
                balance,
            )
        )
    return result


@pytest.mark.parametrize("by_shuffle", [False, True])
def test_investigate_handles_duplicate_overlapping_reversed_and_empty_requests(
    warehouse, monkeypatch, by_shuffle
):
    if by_shuffle:
        disable_broadcast_joins(monkeypatch)
    ledger = generate_ledger()
    current_rows = list(
        {tuple(row[name] for name in LEDGER.key): row for row in ledger}.values()
    )
    requests = [
        {"request_id": request_id, **filters}
        for request_id, filters in enumerate(CONDITIONS)
    ]
    store = warehouse(address_ledger=ledger + ledger[:30], lookup_requests=requests)
    expected = [
        (request_id, *row)
        for request_id, filters in enumerate(CONDITIONS)
        for row in reference_result(current_rows, filters)
    ]
    assert rows(
        investigate(store.stored(LEDGER), store.read(LOOKUP_REQUESTS))
    ) == sorted(expected)
    assert {row[0] for row in expected} == {0, 1, 2, 3, 5, 6, 7} and len(
        current_rows
    ) < len(ledger)
    assert len({row[3] for row in expected if row[1] == "hub"}) > 2
