"""Ledger and graph analytics for UTXO blockchains, built on Apache Spark."""

__version__ = "0.1.0"
