"""Tests for ledger calculations on hand-checkable data and for boundary cases the sample tables do not cover."""

from __future__ import annotations

from decimal import Decimal
from hashlib import md5

import pytest

from ledgerloom.ledger import balances, coins, listings, lookups, movements, sampling
from ledgerloom.sources.tables import (
    INPUTS,
    LEDGER,
    LOOKUP_REQUESTS,
    OUTPUTS,
    TRANSACTIONS,
)
from tests.chain import (
    SECONDS_PER_DAY,
    make_ledger_row,
    make_valid_chain,
    make_store_rows,
)
from tests.comparing import column, rows


@pytest.fixture
def store(warehouse):
    return warehouse(**make_store_rows(make_valid_chain() * 2))


def test_balances_match_utxos_in_valid_ledger(store):
    ledger_df = store.current(LEDGER)
    change = Decimal("29.99999999")
    assert rows(coins.unspent_coins(ledger_df), "address", "value") == [
        ("ann", change),
        ("ann", 50),
        ("dee", 18.5),
    ]
    richest = rows(balances.get_richest_addresses(ledger_df, limit=3))
    assert richest == [
        (1, "ann", change + 50, 2),
        (2, "dee", 18.5, 1),
        (3, "bob", 0, 0),
    ]


def test_output_spent_in_same_block_has_zero_age(store):
    links = rows(
        coins.build_spend_links(store.current(LEDGER)),
        "address",
        "age_blocks",
        "age_seconds",
        "output_month",
    )
    assert links == [
        ("ann", 1, SECONDS_PER_DAY, 202301),
        ("bob", 0, 0, 202301),
        ("cy", 1, 1, 202301),
    ]


def test_one_satoshi_fee_reconciles_exactly(store):
    totals_df = movements.compute_transaction_totals(
        *map(store.current, (TRANSACTIONS, INPUTS, OUTPUTS))
    )
    assert rows(totals_df, "txid", "unexplained") == [
        ("t0", None),
        ("t1", 0),
        ("t2", 0),
        ("t3", 0),
        ("t4", None),
    ]


def test_page_boundary_can_split_duplicate_rows(store):
    february_df = listings.summarize_ledger_pages(
        store.read(LEDGER), page_rows=5
    ).filter("address_month = 202302")
    assert rows(february_df.drop("address_month")) == [
        (0, 5, 2, "t3", 3, "t4", 49),
        (5, 1, 3, "t4", 3, "t4", 50),
    ]


def test_range_join_matches_once_at_bin_boundaries(warehouse):
    boundary = 8 << lookups.RANGE_BIN_BITS
    heights = [0, 5, boundary - 1, boundary, boundary + 5, 3 * boundary + 5]
    ranges = [
        (5, 5),
        (boundary - 1, boundary),
        (6, boundary + 4),
        (0, boundary - 1),
        (5, 3 * boundary + 5),
    ]
    store = warehouse(
        address_ledger=[
            make_ledger_row("ann", "output", "t", height, 1, block_height=height)
            for height in heights
        ],
        lookup_requests=[
            dict(request_id=n, height_from=low, height_to=high)
            for n, (low, high) in enumerate(ranges)
        ],
    )
    matched_df = lookups.match_requests(store.read(LEDGER), store.read(LOOKUP_REQUESTS))
    expected = [
        (n, height)
        for n, (low, high) in enumerate(ranges)
        for height in heights
        if low <= height <= high
    ]
    assert rows(matched_df, "request_id", "block_height") == expected


def test_chains_are_selected_only_from_sampled_debits(warehouse):
    sample_order = sorted(
        range(8), key=lambda n: md5(f"s{n}|ann|c{n}|seed".encode()).hexdigest()
    )
    debits = [
        make_ledger_row("ann", "input", f"s{n}", 0, 1, utxo_txid=f"c{n}")
        for n in sample_order
    ]
    credits = [
        make_ledger_row("ann", "output", f"c{n}", 0, 1) for n in sample_order[1:]
    ]
    ledger_df = warehouse(address_ledger=debits + credits).current(LEDGER)
    chains_df = sampling.select_sampled_chains(
        sampling.sample_debits(ledger_df, size=3, seed="seed"), ledger_df
    )
    assert column(chains_df, "txid") == sorted(f"s{n}" for n in sample_order[1:3])
