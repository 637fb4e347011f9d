"""Tabular processing: block flattening, balances, UTXOs, block statistics, lookups and sampling."""
