"""Store consistency checks, and reconciliation of the store against the node and the graph against the store."""
