"""SQL expressions for vertex ids. A type prefix prevents collisions between transactions and addresses."""

from __future__ import annotations

# Maximum id length configured for graph databases that use fixed-width ids.
MAX_ID_BYTES = 100


def tx_vid(txid: str) -> str:
    """Return the vertex id of a transaction, or null if the txid is null."""
    return f"concat('tx:', {txid})"


def address_vid(address: str) -> str:
    """Return the vertex id of an address, or null if the address is null."""
    return f"concat('addr:', {address})"


def strip_vid_prefix(vid: str) -> str:
    """Extract the txid or address from a vertex id."""
    return f"substr({vid}, instr({vid}, ':') + 1)"


def vid_bucket(vid: str, num_buckets: int) -> str:
    """Return the hash bucket of a vertex id, which depends only on the id and the number of buckets."""
    return f"CAST(pmod(xxhash64({vid}), {num_buckets:d}) AS INT)"
