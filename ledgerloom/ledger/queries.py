"""Ledger queries over the warehouse at ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger import (
    activity,
    balances,
    blocks,
    coins,
    estimates,
    listings,
    lookups,
    movements,
    sampling,
    unfold,
)
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.operators.versions import get_latest_rows
from ledgerloom.sources.tables import (
    ADDRESS_REQUESTS,
    HEADERS,
    INPUTS,
    LEDGER,
    LOOKUP_REQUESTS,
    NESTED_BLOCKS,
    NESTED_PAYMENTS,
    OUTPUTS,
    STORE_TABLES,
    TRANSACTIONS,
    TX_VERTICES,
)
from ledgerloom.sources.warehouse import Warehouse

_TX_ID_COLUMNS = ("txid", "hash", "block_hash", "block_height", "block_time")


def unfold_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Flatten nested blocks to one row per transaction, with block context and UTC calendar columns."""
    return unfold.transaction_rows(
        Warehouse(spark, root).read(NESTED_BLOCKS)
    ).selectExpr(
        "block_hash",
        "block_height",
        "block_time",
        "block_mediantime",
        "txid",
        "hash",
        "version",
        "size",
        "vsize",
        "weight",
        "locktime",
        "CAST(size(vin) AS BIGINT) AS vin_count",
        "CAST(size(vout) AS BIGINT) AS vout_count",
        "fee",
        "hex",
        "transaction_datetime",
        "transaction_date",
        "transaction_month",
        "revision",
        "ingest_seq",
    )


def unfold_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Flatten nested blocks to one row per input, including the output it spends."""
    return unfold.input_rows(Warehouse(spark, root).read(NESTED_BLOCKS))


def unfold_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Flatten nested blocks to one row per output."""
    return unfold.output_rows(Warehouse(spark, root).read(NESTED_BLOCKS))


def build_address_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build credit and debit rows from nested blocks, keeping the latest version of each."""
    ledger = unfold.ledger_rows(Warehouse(spark, root).read(NESTED_PAYMENTS))
    return get_latest_rows(ledger, LEDGER.key).selectExpr(
        *listings.LEDGER_LISTING_COLUMNS
    )


def address_balances(spark: SparkSession, root: str) -> DataFrame:
    """Return the exact balance of each address."""
    return balances.balances(Warehouse(spark, root).current(LEDGER))


def received_by_address(spark: SparkSession, root: str) -> DataFrame:
    """Return each address's total received value and largest single credit."""
    return balances.compute_received_totals(Warehouse(spark, root).current(LEDGER))


def address_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Return each address's received and spent totals, balance and activity range."""
    return balances.profiles(Warehouse(spark, root).current(LEDGER))


def address_statements(spark: SparkSession, root: str) -> DataFrame:
    """Return a per-height statement with a running balance for each requested address."""
    warehouse = Warehouse(spark, root)
    requests = broadcast_if_small(warehouse.read(ADDRESS_REQUESTS))
    requested_rows = skew_join(
        warehouse.read(LEDGER), requests, ["address"], "left_semi"
    )
    return balances.statements(get_latest_rows(requested_rows, LEDGER.key))


def monthly_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    """Return each address's opening and closing balance for every month in which it was active."""
    return balances.monthly_balances(Warehouse(spark, root).current(LEDGER))


def top_balances(spark: SparkSession, root: str) -> DataFrame:
    """Return the top 100 addresses by balance, with their UTXO counts."""
    return balances.get_richest_addresses(Warehouse(spark, root).current(LEDGER))


def unspent_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Return all unspent outputs (UTXOs) in the ledger."""
    return coins.unspent_coins(Warehouse(spark, root).current(LEDGER))


def spend_links(spark: SparkSession, root: str) -> DataFrame:
    """Return each spent output with its funding and spending transactions and its age when spent."""
    return coins.build_spend_links(Warehouse(spark, root).current(LEDGER))


def count_addresses_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Count stored ledger rows and exact distinct addresses per month.

    The ``count-addresses`` command exports this as CSV or JSON, with options to filter months or omit row counts.
    """
    return activity.count_monthly_addresses(Warehouse(spark, root).read(LEDGER))


def count_addresses_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Count stored ledger rows and exact distinct addresses per stored block.

    ``count-addresses --by block`` exports this as CSV or JSON, with options to filter months or omit row counts.
    """
    warehouse = Warehouse(spark, root)
    return activity.addresses_by_block(warehouse.read(LEDGER), warehouse.read(HEADERS))


def new_addresses_per_block(spark: SparkSession, root: str) -> DataFrame:
    """Count active, new, returning and cumulative distinct addresses at each height."""
    return activity.compute_address_growth(Warehouse(spark, root).current(LEDGER))


def block_address_roles(spark: SparkSession, root: str) -> DataFrame:
    """Count active addresses at each height by role: spender, receiver or both."""
    return activity.count_address_roles(Warehouse(spark, root).current(LEDGER))


def block_at_each_height(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest block at each height and the number of blocks stored at that height."""
    return blocks.get_blocks_by_height(Warehouse(spark, root).current(HEADERS))


def month_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Return each month's height range and the height at which the next monthly load resumes."""
    return blocks.month_boundaries(Warehouse(spark, root).read(HEADERS))


def block_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summarize transactions, fees, transferred value and unique addresses at each height."""
    return blocks.block_summaries(*map(Warehouse(spark, root).current, STORE_TABLES))


def high_value_movements(spark: SparkSession, root: str) -> DataFrame:
    """Return the top 100 months, blocks and transactions by total output value."""
    return movements.get_largest_movements(Warehouse(spark, root).current(OUTPUTS))


def top_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Return the top 100 outputs by value for each month."""
    return movements.get_largest_outputs(Warehouse(spark, root).current(OUTPUTS))


def transaction_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return each transaction's input and output totals and any difference not explained by its fee."""
    warehouse = Warehouse(spark, root)
    return movements.compute_transaction_totals(
        *map(warehouse.current, (TRANSACTIONS, INPUTS, OUTPUTS))
    )


def lookup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return the transactions matching each lookup request, flagging those that exist in the graph."""
    warehouse = Warehouse(spark, root)
    requests = warehouse.read(LOOKUP_REQUESTS)
    matches = lookups.match_current_rows(
        warehouse.stored(TRANSACTIONS), requests, _TX_ID_COLUMNS
    )
    return lookups.add_in_graph_flag(matches, warehouse.read(TX_VERTICES))


def lookup_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Return the ledger rows matching each lookup request."""
    warehouse = Warehouse(spark, root)
    columns = (
        "address",
        "direction",
        "txid",
        "source_index",
        "block_height",
        "block_time",
        "address_month",
        "utxo_txid",
        "utxo_vout",
        "value_delta",
    )
    return lookups.match_current_rows(
        warehouse.stored(LEDGER), warehouse.read(LOOKUP_REQUESTS), columns
    )


def list_missing_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Return the first 100 outputs and first 100 inputs excluded from the ledger because they have no address.

    The ``missing-addresses`` command exports these as JSON Lines, with options for side, height and limit.
    """
    warehouse = Warehouse(spark, root)
    outputs = listings.outputs_without_address(warehouse.read(OUTPUTS))
    return outputs.union(listings.inputs_without_address(warehouse.read(INPUTS)))


def ledger_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the 2,000-row pages a graph loader would read for each month of the ledger."""
    return listings.summarize_ledger_pages(Warehouse(spark, root).read(LEDGER))


def sample_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Return a deterministic audit sample of 20 stored heights."""
    return sampling.sample_blocks(Warehouse(spark, root).read(HEADERS))


def sample_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return a deterministic audit sample of five transactions per month."""
    sample = sampling.sample_transactions(Warehouse(spark, root).current(TRANSACTIONS))
    return sample.select("transaction_month", "place", *_TX_ID_COLUMNS)


def sample_spend_chains(spark: SparkSession, root: str) -> DataFrame:
    """Return a deterministic audit sample of five spend chains (an output and the input spending it) per month."""
    return sampling.sample_chains(Warehouse(spark, root).read(LEDGER)).selectExpr(
        "address_month",
        "place",
        "address",
        "txid AS spending_txid",
        "source_index AS input_index",
        "utxo_txid AS prev_txid",
        "utxo_vout AS prev_vout",
        "value AS input_value",
        "output_value",
        "output_month",
    )


def approx_unique_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct address counts."""
    return estimates.estimate_daily_unique_addresses(
        Warehouse(spark, root).read(LEDGER)
    )


def approx_high_value_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Estimate monthly quantile thresholds for identifying high-value outputs."""
    return estimates.estimate_value_quantiles(Warehouse(spark, root).current(OUTPUTS))


def approx_hub_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Return addresses with at least 0.1% of all ledger rows, which make graph traversals expensive."""
    return estimates.find_hub_addresses(Warehouse(spark, root).read(LEDGER))
