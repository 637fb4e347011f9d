"""SQL expressions for amounts, calendar columns, vertex ids and text."""
