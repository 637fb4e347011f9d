"""Generate a fuzzed warehouse with low-cardinality keys and many injected faults. All data is synthetic."""

from __future__ import annotations

import math
from copy import deepcopy
from decimal import Decimal
from random import Random

from tests.chain import (
    SECONDS_PER_DAY,
    END_OF_JANUARY,
    START_OF_FEBRUARY,
    Row,
    make_block,
    document,
    graph_rows,
    make_coinbase_input,
    make_reply,
    make_input,
    make_store_rows,
    tx,
)

# Strings that expose bugs in CSV quoting, trimming, case folding and any sort order other than UTF-8 byte order.
EDGE_CASE_STRINGS = [
    " ",
    " hub ",
    "HUB",
    'q"uo"te',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "lone\r",
    "back\\",
    "～",
    "\U0001f600",
]
ADDRESSES = (
    ["hub"] * 12
    + [f"a{i}" for i in range(25)]
    + EDGE_CASE_STRINGS
    + ["", None, "x" * 120]
)
AMOUNTS = [
    "0",
    "0.00000001",
    "0.00000002",
    "0.5",
    "1",
    "1",
    "2.25",
    "12.34567891",
    "20999999.99999999",
]
TIMES = [
    END_OF_JANUARY - 40 * SECONDS_PER_DAY,
    END_OF_JANUARY - SECONDS_PER_DAY,
    END_OF_JANUARY,
    START_OF_FEBRUARY,
    START_OF_FEBRUARY + 70 * SECONDS_PER_DAY,
]

# Corrupt values that can be injected, by table and column.
CORRUPT_VALUES = {
    "block_headers": {
        "ntx": [0, 9],
        "bits": ["1D"],
        "difficulty": [1.5 + 1e-13, 2.5],
        "nextblockhash": ["", "n"],
    },
    "block_txs": {
        "fee": [None, Decimal(3)],
        "vsize": [0],
        "block_hash": ["", "wt3", "t4"],
        "hash": ["", "b3"],
    },
    "tx_inputs": {
        "prevout_value": [None, Decimal(7)],
        "prevout_scriptpubkey_address": ["", " "],
    },
    "tx_outputs": {
        "value": [Decimal("999999999999.99999999")],
        "n": [0, 5],
        "scriptpubkey_type": [None],
        "scriptpubkey_address": ["", None],
    },
    "address_ledger": {
        "address": [""],
        "txid": [""],
        "direction": ["INPUT", "Output", "pending"],
        "utxo_txid": ["", "t1"],
        "utxo_vout": [0, 1],
        "value": [Decimal("0.50000001"), Decimal(-4)],
        "block_height": [2],
    },
    "tx_vertices": {
        "txid": [None, "t1"],
        "hash": [None],
        "block_height": [None, 1],
        "block_time": [None],
    },
    "input_to_tx": {
        "edge_rank": [8],
        "txid": [None],
        "input_index": [None, 3],
        "utxo_txid": [None, "t2"],
        "value": [None, 1 + 1e-10, 1.001],
    },
    "tx_to_output": {
        "edge_rank": [8],
        "utxo_vout": [None],
        "value": [None, 1 + 1e-10, math.inf, math.nan, 1e30],
    },
}

# Rows that share these key columns must be exact duplicates.
ROW_KEY_COLUMNS = {
    "block_headers": ("ingest_seq",),
    "block_txs": ("ingest_seq", "txid"),
    "tx_inputs": ("ingest_seq", "txid", "vin_index"),
    "tx_outputs": ("ingest_seq", "txid", "vout_index"),
    "address_ledger": ("ingest_seq", "address", "direction", "txid", "source_index"),
    "tx_vertices": ("vid",),
    "input_to_tx": ("src", "dst", "edge_rank"),
    "tx_to_output": ("src", "dst", "edge_rank"),
}


def generate_fuzzed_tables(seed: int) -> dict[str, list[Row]]:
    """Generate the rows of every source table in a fuzzed warehouse, keyed by table name."""
    rng = Random(seed)
    chain = _generate_chain(rng)
    inserts = _generate_inserts(rng, chain[:50], first_seq=100)
    store = make_store_rows(inserts)
    graph = graph_rows(make_store_rows(chain[:38]))
    tables = {
        name: _corrupt_rows(rng, name, rows) for name, rows in (store | graph).items()
    }
    tables["rich_blocks"] = _generate_inserts(rng, chain[40:], first_seq=140)
    for name in [*store, "rich_blocks"]:
        tables[name] += rng.sample(tables[name], len(tables[name]) // 15)
        rng.shuffle(tables[name])
    return (
        tables
        | {"node_replies": _generate_replies(rng, chain[5:])}
        | _generate_requests(rng, chain)
    )


def _generate_chain(rng: Random) -> list[Row]:
    prevouts: list[tuple] = [
        ("", 0, "hub", "1"),
        ("gone", None, "a1", "1"),
        ("gone", 1, "a2", None),
    ]
    blocks = []
    txids = (f"t{i}" for i in range(10_000))
    edge_case_txids = ["", "T1", 't, "1"\n']
    for height in (height for height in range(64) if height % 17 != 16):
        transactions = []
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            txid = (
                edge_case_txids.pop()
                if edge_case_txids and rng.random() < 0.04
                else next(txids)
            )
            vin = [
                make_input(*rng.choice(prevouts[-25:]))
                for _ in range(rng.choice([0, 1, 1, 2, 3]))
            ]
            outputs = [
                (rng.choice(ADDRESSES), rng.choice(AMOUNTS))
                for _ in range(rng.randrange(5))
            ]
            prevouts += [
                (txid, n, address, value) for n, (address, value) in enumerate(outputs)
            ]
            prevouts += rng.sample(prevouts[:3], rng.random() < 0.2)
            fee = rng.choice([None, *AMOUNTS])
            transactions.append(
                tx(
                    txid,
                    vin if transactions else [make_coinbase_input(), *vin],
                    outputs,
                    fee,
                )
            )
        time_index = min(
            max(height // 13 + rng.choice([0, 0, 0, -1, 1]), 0), len(TIMES) - 1
        )
        blocks.append(make_block(height, transactions, time=TIMES[time_index]))
    return blocks


def _generate_inserts(rng: Random, chain: list[Row], first_seq: int) -> list[Row]:
    """Return blocks in ingestion order, re-ingesting some as duplicate, corrected, stale, truncated or fork blocks."""
    inserts = deepcopy(chain)
    for original in rng.sample(chain, len(chain) // 3):
        variant = deepcopy(original) | {"revision": rng.choice([0, 0, 1, 2])}
        if rng.random() < 0.4:
            height = max(original["height"] + rng.choice([0, 0, -2, 1]), 0)
            variant |= {
                "hash": f"rival{original['height']}",
                "time": rng.choice(TIMES),
                "height": height,
            }
        for transaction in variant["tx"]:
            for tx_output in transaction["vout"][:1]:
                tx_output |= rng.choice([{}, {"value": Decimal(3)}, {"n": 9}])
            for tx_input in transaction["vin"][:1]:
                tx_input |= rng.choice([{}, {}, {"vout": 1}])
        variant["tx"] = variant["tx"][: rng.choice([1, 9, 9])]
        inserts.insert(rng.randrange(len(inserts) + 1), variant)
    return [
        block | {"ingest_seq": first_seq + seq} for seq, block in enumerate(inserts)
    ]


def _corrupt_rows(rng: Random, table: str, rows: list[Row]) -> list[Row]:
    rows_by_key = {}
    for row in rows:
        if rng.random() < (0.15 if table == "address_ledger" else 0.07):
            column = rng.choice(list(CORRUPT_VALUES[table]))
            row = row | {column: rng.choice(CORRUPT_VALUES[table][column])}
        if rng.random() > 0.03:
            rows_by_key[tuple(row[column] for column in ROW_KEY_COLUMNS[table])] = row
    return list(rows_by_key.values())


def _generate_replies(rng: Random, chain: list[Row]) -> list[Row]:
    replies = []
    for block in chain:
        doc = document(block).replace('"value": 0.5,', '"value": 5.00000005E-1,')
        invalid_docs = [
            None,
            "",
            doc[:-7],
            '{"error": "busy"}',
            "<p>busy</p>",
            doc.replace('"merkleroot"', '"root"'),
        ]
        docs = rng.sample(invalid_docs, rng.choice([0, 0, 1]))
        docs += [rng.choice(invalid_docs)] if block is chain[-3] else [doc]
        if rng.random() < 0.1 and block is not chain[-3]:
            docs.append(document(block | {"hash": "other", "time": rng.choice(TIMES)}))
        replies += [(block["height"], doc) for doc in docs]
    rng.shuffle(replies)
    return [make_reply(seq, height, doc) for seq, (height, doc) in enumerate(replies)]


def _generate_requests(rng: Random, chain: list[Row]) -> dict[str, list[Row]]:
    txids = [transaction["txid"] for block in chain for transaction in block["tx"]]
    address_pairs = [(rng.choice(ADDRESSES), rng.choice(ADDRESSES)) for _ in range(14)]
    address_pairs += [
        address_pairs[0],
        ("hub", "hub"),
        ("nobody", "nobody"),
        ("hub", "nobody"),
        ("a1", None),
    ]
    filter_values = {
        "txid": [*txids[:60], "", "unknown"],
        "block_hash": ["b3", "b20", "B3", "", "rival7"],
        "height_from": [-(2**63), -1, 0, 15, 16, 30, 49],
        "height_to": [2, 16, 31, 9000, 2**63 - 1],
        "time_from": [0, *TIMES],
        "time_to": TIMES,
    }
    lookup_filters = [
        {
            name: rng.choice(filter_values[name])
            for name in rng.sample(list(filter_values), count)
        }
        for count in [0] + [1] * 20 + [2] * 20 + [3] * 6
    ]
    lookup_filters += [{"txid": txid} for txid in txids[:6] * 2]
    return {
        "address_requests": [
            {"request_id": i, "address": src, "to_address": dst}
            for i, (src, dst) in enumerate(address_pairs)
        ],
        "lookup_requests": [
            {"request_id": i, **filters} for i, filters in enumerate(lookup_filters)
        ],
    }
