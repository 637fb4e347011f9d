"""Multi-step batch jobs that write tables or files. Each can be safely interrupted and rerun."""
