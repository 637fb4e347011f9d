"""Pure-Python builders for small synthetic blockchains and the table rows and JSON documents derived from them."""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.sources import tables

Row = dict[str, Any]

END_OF_JANUARY = 1_675_209_599
START_OF_FEBRUARY = END_OF_JANUARY + 1
SECONDS_PER_DAY = 86_400

SOURCE_TABLES = (
    tables.NODE_REPLIES,
    tables.NESTED_BLOCKS,
    *tables.STORE_TABLES,
    *tables.GRAPH_TABLES,
    tables.ADDRESS_REQUESTS,
    tables.LOOKUP_REQUESTS,
)


def make_script(address: str | None) -> Row:
    script_type = "pubkeyhash" if address else "nulldata"
    return {
        "asm": "asm",
        "descriptor": "desc",
        "hex": "51",
        "address": address,
        "type": script_type,
    }


def make_coinbase_input() -> Row:
    null_prevout = {
        "generated": None,
        "height": None,
        "value": None,
        "scriptpubkey": dict.fromkeys(make_script(None)),
    }
    return {
        **make_input(None, None, None, None),
        "coinbase": "03",
        "prevout": null_prevout,
    }


def make_input(
    txid: str | None, vout: int | None, address: str | None, value: str | None
) -> Row:
    prevout = {
        "generated": False,
        "height": 0,
        "value": value and Decimal(value),
        "scriptpubkey": make_script(address),
    }
    return {
        "coinbase": None,
        "txid": txid,
        "vout": vout,
        "scriptsig": {"asm": "sig", "hex": "47"},
        "txinwitness": ["aa", "bb"],
        "prevout": prevout,
        "sequence": 7,
    }


def tx(
    txid: str,
    vin: list[Row],
    outputs: list[tuple[str | None, str]],
    fee: str | None = None,
) -> Row:
    vout = [
        {"value": Decimal(value), "n": n, "scriptpubkey": make_script(address)}
        for n, (address, value) in enumerate(outputs)
    ]
    defaults = {"version": 2, "size": 200, "vsize": 150, "weight": 600, "locktime": 0}
    return dict(
        txid=txid,
        hash=f"w{txid}",
        **defaults,
        vin=vin,
        vout=vout,
        fee=fee and Decimal(fee),
        hex="00",
    )


def make_block(height: int, transactions: list[Row], **members: Any) -> Row:
    return {
        "hash": f"b{height}",
        "confirmations": 1,
        "height": height,
        "version": 4,
        "versionhex": "04",
        "merkleroot": "m",
        "time": END_OF_JANUARY,
        "mediantime": END_OF_JANUARY - 3600,
        "nonce": 9,
        "bits": "1d",
        "target": "ff",
        "difficulty": 1.5,
        "chainwork": "02",
        "ntx": len(transactions),
        "previousblockhash": f"b{height - 1}" if height else None,
        "nextblockhash": None,
        "strippedsize": 300,
        "size": 400,
        "weight": 1300,
        "tx": transactions,
        "revision": 0,
        "ingest_seq": height,
        **members,
    }


def make_valid_chain() -> list[Row]:
    """Build four blocks spanning a month boundary, including an output created and spent in the same block."""
    return [
        make_block(
            0,
            [tx("t0", [make_coinbase_input()], [("ann", "50"), (None, "0")])],
            time=END_OF_JANUARY - SECONDS_PER_DAY,
        ),
        make_block(
            1,
            [
                tx(
                    "t1",
                    [make_input("t0", 0, "ann", "50")],
                    [("bob", "20"), ("ann", "29.99999999")],
                    "0.00000001",
                ),
                tx(
                    "t2",
                    [make_input("t1", 0, "bob", "20")],
                    [("", "1"), ("cy", "19")],
                    "0",
                ),
            ],
        ),
        make_block(
            2,
            [tx("t3", [make_input("t2", 1, "cy", "19")], [("dee", "18.5")], "0.5")],
            time=START_OF_FEBRUARY,
        ),
        make_block(
            3,
            [tx("t4", [make_coinbase_input()], [("ann", "50")])],
            time=START_OF_FEBRUARY + SECONDS_PER_DAY,
        ),
    ]


def document(nested: Row) -> str:
    """Serialize a block as a node's JSON response, using the node's field names and omitting null fields."""
    node_field_names = dict(
        versionhex="versionHex",
        ntx="nTx",
        scriptsig="scriptSig",
        scriptpubkey="scriptPubKey",
        descriptor="desc",
    )

    def to_node_format(value: Any) -> Any:
        if isinstance(value, dict):
            fields = {
                name: item
                for name, item in value.items()
                if name not in ("revision", "ingest_seq")
            }
            return {
                node_field_names.get(name, name): to_node_format(item)
                for name, item in fields.items()
                if item is not None
            }
        return (
            [to_node_format(item) for item in value]
            if isinstance(value, list)
            else value
        )

    return re.sub(
        r'"amount (.*?)"',
        r"\1",
        json.dumps(to_node_format(nested), default=lambda n: f"amount {n}"),
    )


def make_reply(fetch_seq: int, height: int, doc: str | None) -> Row:
    return {
        "fetch_seq": fetch_seq,
        "fetched_at": datetime(2023, 3, 1),
        "height": height,
        "doc": doc,
    }


def make_replies(blocks: list[Row]) -> list[Row]:
    return [
        make_reply(seq, block["height"], document(block))
        for seq, block in enumerate(blocks)
    ]


def _flatten(prefix: str, members: Row) -> Row:
    columns: Row = {}
    for name, value in members.items():
        columns |= (
            _flatten(f"{prefix}{name}_", value)
            if isinstance(value, dict)
            else {prefix + name: value}
        )
    return columns


def make_date_columns(prefix: str, time: int) -> Row:
    timestamp = datetime.fromtimestamp(time, timezone.utc)
    parts = {
        "datetime": timestamp,
        "date": timestamp.date(),
        "month": timestamp.year * 100 + timestamp.month,
    }
    return _flatten(f"{prefix}_", parts)


def make_ledger_row(
    address: str, direction: str, txid: str, index: int, value: Any, **overrides: Any
) -> Row:
    amount = Decimal(value)
    return {
        **dict(address=address, direction=direction, txid=txid, source_index=index),
        **dict(
            hash=f"w{txid}", block_hash="b0", block_height=0, block_time=END_OF_JANUARY
        ),
        **dict(utxo_txid=txid, utxo_vout=index, revision=0, ingest_seq=0),
        **dict(value=amount, value_delta=-amount if direction == "input" else amount),
        **make_date_columns("address", overrides.get("block_time", END_OF_JANUARY)),
        **overrides,
    }


def make_store_rows(blocks: list[Row]) -> dict[str, list[Row]]:
    """Flatten nested blocks into rows for the five store tables."""
    rows: dict[str, list[Row]] = defaultdict(list)
    for block in blocks:
        time = block["time"]
        rows["block_headers"].append({**block, **make_date_columns("block", time)})
        for transaction in block["tx"]:
            txid = transaction["txid"]
            context = dict(
                hash=transaction["hash"],
                block_hash=block["hash"],
                block_height=block["height"],
            )
            context |= dict(
                block_time=time,
                revision=block["revision"],
                ingest_seq=block["ingest_seq"],
            )
            tx_context = {
                **context,
                **make_date_columns("transaction", time),
                "block_mediantime": block["mediantime"],
            }
            rows["block_txs"].append({**transaction, **tx_context})
            for index, tx_input in enumerate(
                _flatten("", item) for item in transaction["vin"]
            ):
                key = dict(
                    txid=txid,
                    vin_index=index,
                    vin_txid=tx_input["txid"],
                    vin_vout=tx_input["vout"],
                )
                rows["tx_inputs"].append(
                    {**tx_input, **key, **context, **make_date_columns("input", time)}
                )
                address = tx_input["prevout_scriptpubkey_address"]
                value = tx_input["prevout_value"]
                if address and None not in (tx_input["txid"], tx_input["vout"], value):
                    utxo_columns = dict(
                        utxo_txid=tx_input["txid"],
                        utxo_vout=tx_input["vout"],
                        **context,
                    )
                    rows["address_ledger"].append(
                        make_ledger_row(
                            address, "input", txid, index, value, **utxo_columns
                        )
                    )
            for index, tx_output in enumerate(
                _flatten("", item) for item in transaction["vout"]
            ):
                key = dict(txid=txid, vout_index=index)
                rows["tx_outputs"].append(
                    {**tx_output, **key, **context, **make_date_columns("output", time)}
                )
                if address := tx_output["scriptpubkey_address"]:
                    credit = make_ledger_row(
                        address, "output", txid, index, tx_output["value"], **context
                    )
                    rows["address_ledger"].append(credit)
    return dict(rows)


def graph_rows(store_rows: dict[str, list[Row]]) -> dict[str, list[Row]]:
    """Build the three graph tables from store rows, deduplicating by key and keeping the last row."""
    vertices = {
        row["txid"]: {**row, "vid": f"tx:{row['txid']}"}
        for row in store_rows["block_txs"]
    }
    edges: dict[str, dict[tuple, Row]] = {"input": {}, "output": {}}
    for row in store_rows["address_ledger"]:
        address_vid = f"addr:{row['address']}"
        tx_vid = f"tx:{row['txid']}"
        is_input = row["direction"] == "input"
        key = (
            (address_vid, tx_vid, row["source_index"])
            if is_input
            else (tx_vid, address_vid, row["utxo_vout"])
        )
        properties = {
            **row,
            "input_index": row["source_index"],
            "value": float(row["value"]),
        }
        edges["input" if is_input else "output"][key] = {
            **properties,
            **dict(zip(tables.EDGE_KEY, key)),
        }
    return {
        "tx_vertices": list(vertices.values()),
        "input_to_tx": list(edges["input"].values()),
        "tx_to_output": list(edges["output"].values()),
    }


def write_file(path: Path, table: tables.Table, rows: list[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def add_file(root: Path, table: tables.Table, rows: list[Row]) -> Path:
    """Atomically add a Parquet file to a table's directory and return its path."""
    path = root / f"{table.name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    write_file(path.with_name("_arriving"), table, rows)
    return path.with_name("_arriving").rename(path)


def write_tables(root: Path, **rows_by_table: list[Row]) -> str:
    """Write one Parquet file per source table; omitted tables are written empty."""
    for table in SOURCE_TABLES:
        write_file(
            root / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(root)
