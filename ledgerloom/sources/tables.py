"""Table definitions for node replies, nested blocks, the flattened store, the graph and analyst requests."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
COIN_AMOUNT = DecimalType(20, 8)
COIN_TOTAL = DecimalType(38, 8)


def struct(**members: DataType) -> StructType:
    """Build a StructType with the given fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in members.items()]
    )


@dataclass(frozen=True)
class Table:
    """The name, schema and storage layout of a table.

    A *versioned* table is append-only. It may contain multiple rows per key; the current row is the one
    with the highest ``revision``, with ties broken by ``ingest_seq``. All other tables have one row per key.
    The most selective key column comes first. Upserts into a *ranked* table may specify a ``precedence``.
    ``found_by`` lists the hash columns used for point lookups. Sort order does not help with those lookups,
    so the files are written with Bloom filters on these columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    versioned: bool = False
    month: str | None = None
    sorted_by: tuple[str, ...] = ()
    ranked: bool = False
    found_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def properties(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def height(self) -> str:
        """The name of the block height column."""
        return "height" if "height" in self.columns else "block_height"

    def with_columns(self, **columns: DataType) -> Table:
        """Return a copy of this table definition with columns added or their types overridden."""
        existing_types = {field.name: field.dataType for field in self.schema}
        return replace(self, schema=struct(**{**existing_types, **columns}))


_SCRIPT_SCHEMA = struct(asm=TEXT, descriptor=TEXT, hex=TEXT, address=TEXT, type=TEXT)
_INPUT_SCHEMA = struct(
    coinbase=TEXT,
    txid=TEXT,
    vout=LONG,
    scriptsig=struct(asm=TEXT, hex=TEXT),
    txinwitness=ArrayType(TEXT),
    prevout=struct(
        generated=BOOLEAN, height=LONG, value=COIN_AMOUNT, scriptpubkey=_SCRIPT_SCHEMA
    ),
    sequence=LONG,
)
_OUTPUT_SCHEMA = struct(value=COIN_AMOUNT, n=LONG, scriptpubkey=_SCRIPT_SCHEMA)
_TX_METADATA_FIELDS = dict(
    version=INT, size=LONG, vsize=LONG, weight=LONG, locktime=LONG
)
_TRANSACTION_SCHEMA = struct(
    txid=TEXT,
    hash=TEXT,
    **_TX_METADATA_FIELDS,
    vin=ArrayType(_INPUT_SCHEMA),
    vout=ArrayType(_OUTPUT_SCHEMA),
    fee=COIN_AMOUNT,
    hex=TEXT,
)
_HEADER_FIELDS = dict(
    hash=TEXT,
    confirmations=LONG,
    height=LONG,
    version=INT,
    versionhex=TEXT,
    merkleroot=TEXT,
    time=LONG,
    mediantime=LONG,
    nonce=LONG,
    bits=TEXT,
    target=TEXT,
    difficulty=DOUBLE,
    chainwork=TEXT,
    ntx=LONG,
    previousblockhash=TEXT,
    nextblockhash=TEXT,
    strippedsize=LONG,
    size=LONG,
    weight=LONG,
)
_TX_CONTEXT_FIELDS = dict(
    txid=TEXT, hash=TEXT, block_hash=TEXT, block_height=LONG, block_time=LONG
)
_OUTPOINT_FIELDS = dict(utxo_txid=TEXT, utxo_vout=LONG)
_VERSION_FIELDS = dict(revision=LONG, ingest_seq=LONG)

BLOCK_SCHEMA = struct(**_HEADER_FIELDS, tx=ArrayType(_TRANSACTION_SCHEMA))

NODE_REPLIES = Table(
    "node_replies",
    struct(fetch_seq=LONG, fetched_at=TimestampType(), height=LONG, doc=TEXT),
    ("fetch_seq",),
)
REJECTED_REPLIES = Table(
    "rejected_replies",
    struct(fetch_seq=LONG, height=LONG, reason=TEXT, doc=TEXT),
    ("fetch_seq",),
)
NESTED_BLOCKS = Table(
    "rich_blocks", BLOCK_SCHEMA, ("hash",), versioned=True
).with_columns(**_VERSION_FIELDS)

# Nested blocks without scripts, witnesses and raw bytes, which make up most of their size. Spark does not
# prune fields inside nested arrays, so jobs that need only amounts and addresses use this read schema.
_PAYMENT_FIELDS = dict(value=COIN_AMOUNT, scriptpubkey=struct(address=TEXT))
NESTED_PAYMENTS = NESTED_BLOCKS.with_columns(
    tx=ArrayType(
        struct(
            txid=TEXT,
            hash=TEXT,
            vin=ArrayType(
                struct(txid=TEXT, vout=LONG, prevout=struct(**_PAYMENT_FIELDS))
            ),
            vout=ArrayType(struct(n=LONG, **_PAYMENT_FIELDS)),
        )
    )
)


def _define_store_table(
    name: str,
    prefix: str,
    key: tuple[str, ...],
    sorted_by: tuple[str, ...],
    **columns: DataType,
) -> Table:
    date_fields = {
        f"{prefix}_datetime": TimestampType(),
        f"{prefix}_date": DateType(),
        f"{prefix}_month": INT,
    }
    schema = struct(**columns, **date_fields, **_VERSION_FIELDS)
    bloom_columns = tuple(
        column for column in (key[0], "block_hash", "utxo_txid") if column in columns
    )
    return Table(
        name,
        schema,
        key,
        versioned=True,
        month=f"{prefix}_month",
        sorted_by=sorted_by,
        found_by=bloom_columns,
    )


def _prefixed_script_fields(prefix: str) -> dict[str, DataType]:
    return {
        f"{prefix}_{field_name}": TEXT for field_name in _SCRIPT_SCHEMA.fieldNames()
    }


HEADERS = _define_store_table(
    "block_headers", "block", key=("hash",), sorted_by=("height",), **_HEADER_FIELDS
)
TRANSACTIONS = _define_store_table(
    "block_txs",
    "transaction",
    key=("txid",),
    sorted_by=("block_height", "txid"),
    **_TX_CONTEXT_FIELDS,
    block_mediantime=LONG,
    **_TX_METADATA_FIELDS,
    vin=ArrayType(struct(coinbase=TEXT, txid=TEXT, vout=LONG, sequence=LONG)),
    vout=ArrayType(struct(value=COIN_AMOUNT, n=LONG)),
    fee=COIN_AMOUNT,
    hex=TEXT,
)
INPUTS = _define_store_table(
    "tx_inputs",
    "input",
    key=("txid", "vin_index"),
    sorted_by=("block_height", "txid", "vin_index"),
    **_TX_CONTEXT_FIELDS,
    vin_index=LONG,
    coinbase=TEXT,
    vin_txid=TEXT,
    vin_vout=LONG,
    scriptsig_asm=TEXT,
    scriptsig_hex=TEXT,
    txinwitness=ArrayType(TEXT),
    sequence=LONG,
    prevout_generated=BOOLEAN,
    prevout_height=LONG,
    prevout_value=COIN_AMOUNT,
    **_prefixed_script_fields("prevout_scriptpubkey"),
)
OUTPUTS = _define_store_table(
    "tx_outputs",
    "output",
    key=("txid", "vout_index"),
    sorted_by=("block_height", "txid", "vout_index"),
    **_TX_CONTEXT_FIELDS,
    vout_index=LONG,
    value=COIN_AMOUNT,
    n=LONG,
    **_prefixed_script_fields("scriptpubkey"),
)
LEDGER = _define_store_table(
    "address_ledger",
    "address",
    key=("txid", "source_index", "direction", "address"),
    sorted_by=("address", "direction", "txid", "source_index"),
    address=TEXT,
    direction=TEXT,
    **_TX_CONTEXT_FIELDS,
    **_OUTPOINT_FIELDS,
    source_index=LONG,
    value=COIN_AMOUNT,
    value_delta=COIN_AMOUNT,
)
DOWNSTREAM_TABLES = (TRANSACTIONS, INPUTS, OUTPUTS, LEDGER)
STORE_TABLES = (HEADERS, *DOWNSTREAM_TABLES)

# A file stream only sees new files, so rows deleted from a streaming source table are appended to a tombstone table.
REMOVED_LEDGER_ROWS = replace(
    LEDGER, name="removed_ledger_rows", month=None, sorted_by=("txid",), found_by=()
)
TOMBSTONE_TABLES = {LEDGER: REMOVED_LEDGER_ROWS}

EDGE_KEY = ("src", "dst", "edge_rank")
_EDGE_FIELDS = dict(src=TEXT, dst=TEXT, edge_rank=LONG)

# When two ledger rows map to the same vertex or edge, the row with the higher precedence is kept.
PRECEDENCE_SCHEMA = struct(
    **_VERSION_FIELDS, value=COIN_AMOUNT, block_height=LONG, row_hash=LONG
)


def _define_edge_table(name: str, **properties: DataType) -> Table:
    return Table(
        name,
        struct(**_EDGE_FIELDS, **properties),
        EDGE_KEY,
        sorted_by=EDGE_KEY,
        ranked=True,
    )


TX_VERTICES = Table(
    "tx_vertices",
    struct(vid=TEXT, **_TX_CONTEXT_FIELDS),
    ("vid",),
    sorted_by=("block_height",),
    ranked=True,
    found_by=("vid", "txid", "block_hash"),
)
ADDRESS_VERTICES = Table(
    "address_vertices", struct(vid=TEXT, address=TEXT), ("vid",), sorted_by=("vid",)
)
INPUT_EDGES = _define_edge_table(
    "input_to_tx", txid=TEXT, input_index=LONG, **_OUTPOINT_FIELDS, value=DOUBLE
)
OUTPUT_EDGES = _define_edge_table("tx_to_output", **_OUTPOINT_FIELDS, value=DOUBLE)
EDGE_TABLES = (INPUT_EDGES, OUTPUT_EDGES)
GRAPH_TABLES = (TX_VERTICES, *EDGE_TABLES)

# Wide edges also include the remaining ledger columns. These columns are null for edges written without them.
WIDE_EDGE_TABLES = tuple(
    table.with_columns(
        direction=TEXT,
        **_TX_CONTEXT_FIELDS,
        source_index=LONG,
        value_delta=DOUBLE,
        revision=LONG,
    )
    for table in EDGE_TABLES
)
SKIPPED_LEDGER_ROWS = Table(
    "skipped_ledger_rows",
    struct(
        address=TEXT,
        direction=TEXT,
        txid=TEXT,
        source_index=LONG,
        ingest_seq=LONG,
        block_height=LONG,
        reason=TEXT,
    ),
    (*LEDGER.key, "ingest_seq"),
)

ADDRESS_REQUESTS = Table(
    "address_requests",
    struct(request_id=LONG, address=TEXT, to_address=TEXT),
    ("request_id",),
)
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    struct(
        request_id=LONG,
        txid=TEXT,
        block_hash=TEXT,
        height_from=LONG,
        height_to=LONG,
        time_from=LONG,
        time_to=LONG,
    ),
    ("request_id",),
)
