"""The address-transaction graph: projection from the ledger, traversal and clustering.

Paths and clusters only show that addresses are connected through transactions. They do not
establish whose coins moved or who owns an address.
"""
