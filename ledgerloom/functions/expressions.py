"""Helpers for building SQL expressions.

Arguments must be column names or SQL defined in this library. User-supplied values
are passed to Spark as literals instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import desc, expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def struct_expr(**members: str) -> str:
    """Build a ``named_struct`` expression with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in members.items())
        + ")"
    )


def inline_structs(structs: Iterable[str]) -> str:
    """Build an ``inline`` generator expression that emits one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def quote_literals(labels: Iterable[str]) -> str:
    """Format labels as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(f"'{label}'" for label in labels)


def case_when_label(default: str | None = None, /, **conditions: str) -> str:
    """Build a ``CASE`` expression that returns the name of the first true condition, or ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} END"
        if default is None
        else f"CASE {branches} ELSE '{default}' END"
    )


def is_empty(column: str) -> str:
    """Build a predicate that matches null and ``''``, both of which a node uses for missing values."""
    return f"({column} IS NULL OR {column} = '')"


def all_non_empty(*columns: str) -> str:
    """Build a predicate that is true if no column is null or ``''``. Whitespace counts as non-empty."""
    return (
        "("
        + " AND ".join(f"{column} IS NOT NULL AND {column} <> ''" for column in columns)
        + ")"
    )


def at_most(column: str, upper_bound: int | None) -> str:
    """Build an inclusive upper-bound predicate. It is always false if the bound is None."""
    return "false" if upper_bound is None else f"({column} <= {upper_bound:d})"


def sort_columns(sort_keys: Iterable[str]) -> list[Column]:
    """Convert sort keys such as ``["value DESC", "txid"]`` to columns for ``orderBy`` and ``repartitionByRange``."""
    return [
        desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else expr(key)
        for key in sort_keys
    ]
