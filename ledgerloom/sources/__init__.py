"""Reading and writing: table definitions, Parquet warehouses, node documents, CSV and reports."""
