"""Queries that train and apply models on the warehouse at ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.learning import anomalies, fees, segments
from ledgerloom.sources.tables import EDGE_TABLES, LEDGER, TRANSACTIONS
from ledgerloom.sources.warehouse import Warehouse


def learn_expected_fees(spark: SparkSession, root: str) -> DataFrame:
    """Return each non-coinbase transaction's recorded fee and the fee predicted from its size, structure and time."""
    return fees.predict_fees(Warehouse(spark, root).current(TRANSACTIONS))


def learn_address_segments(spark: SparkSession, root: str) -> DataFrame:
    """Return each address's activity metrics and assign it to one of eight segments."""
    return segments.segment_addresses(Warehouse(spark, root).current(LEDGER))


def learn_suspicious_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return each transaction's anomaly score and top contributing feature."""
    store = Warehouse(spark, root)
    source_dfs = (
        store.current(TRANSACTIONS),
        store.current(LEDGER),
        *map(store.read, EDGE_TABLES),
    )
    return anomalies.score_transactions(
        anomalies.build_transaction_features(*source_dfs)
    )
