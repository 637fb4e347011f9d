"""Deterministic hash-based sampling for spot checks.

Each row's ``draw`` column is the MD5 hash of its key and a seed, and the rows with the lowest hashes are selected.
Samples are therefore independent of row order, partitioning and duplicates, and can be reproduced in other tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, md5

from ledgerloom.functions.expressions import all_non_empty
from ledgerloom.functions.ranges import FIRST_MONTH
from ledgerloom.ledger.blocks import get_latest_headers
from ledgerloom.ledger.coins import build_spend_chains, get_traceable_debits
from ledgerloom.operators.joins import bloom_prefilter
from ledgerloom.operators.ranking import top_n_rows_per_group
from ledgerloom.operators.versions import get_latest_rows
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import LEDGER

DEFAULT_SEED = "audit"
MAX_CHAIN_CANDIDATES = 5000

_DEBIT_ORDER = ["draw", "txid", "address", "source_index"]


def _add_sampling_hash(df: DataFrame, key_columns: list[str], seed: str) -> DataFrame:
    return df.withColumn("draw", md5(concat_ws("|", *key_columns, lit(seed))))


def sample_heights(blocks: DataFrame, size: int, seed: str = DEFAULT_SEED) -> DataFrame:
    """Sample ``size`` rows from a DataFrame with one row per ``height``."""
    return (
        _add_sampling_hash(blocks, ["height"], seed)
        .orderBy("draw", "height")
        .limit(size)
    )


def sample_blocks(
    headers: DataFrame, size: int = 20, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Sample stored heights and return the latest block at each, in ascending height order."""
    return sample_heights(get_latest_headers(headers), size, seed).selectExpr(
        "row_number() OVER (ORDER BY height) AS place",
        "height",
        "hash AS block_hash",
        "draw",
    )


def sample_transactions(
    transactions: DataFrame, size: int = 5, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` current transactions per month, with their rank in ``place``."""
    hashed = _add_sampling_hash(
        transactions.filter(all_non_empty("txid")), ["txid"], seed
    )
    return top_n_rows_per_group(
        hashed, ["transaction_month"], ["draw", "txid"], size
    ).drop("draw")


def sample_debits(
    ledger: DataFrame, size: int = MAX_CHAIN_CANDIDATES, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` debits per month from the current ledger (stage 1 of spend chain sampling)."""
    debits = _add_sampling_hash(
        get_traceable_debits(ledger), ["txid", "address", "utxo_txid"], seed
    )
    debits = debits.selectExpr(
        *_DEBIT_ORDER, "address_month", "utxo_txid", "utxo_vout", "value"
    )
    return materialize(
        top_n_rows_per_group(debits, ["address_month"], _DEBIT_ORDER, size).drop(
            "place"
        )
    )


def select_sampled_chains(
    sampled_debits: DataFrame,
    ledger: DataFrame,
    size: int = 5,
    first_month: int = FIRST_MONTH,
) -> DataFrame:
    """Select each month's first ``size`` sampled debits with a matching credit, ranked in ``place`` (stage 2).

    The output must have been created between ``first_month`` and the month in which it was spent.
    """
    chains = build_spend_chains(sampled_debits, ledger).filter(
        f"output_month BETWEEN {first_month:d} AND address_month"
    )
    return top_n_rows_per_group(
        chains, ["address_month"], [*_DEBIT_ORDER, "output_index"], size
    ).drop("draw")


def sample_chains(
    stored_ledger: DataFrame, size: int = 5, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Run both sampling stages on all stored versions, shuffling only credits that may match a sampled debit."""
    sampled_debits = sample_debits(
        get_latest_rows(stored_ledger, LEDGER.key), seed=seed
    )
    funding_candidates = get_latest_rows(
        bloom_prefilter(stored_ledger, "txid", sampled_debits, "utxo_txid"), LEDGER.key
    )
    return select_sampled_chains(sampled_debits, funding_candidates, size)
