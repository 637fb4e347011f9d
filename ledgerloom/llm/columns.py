"""Column expressions for a corpus, and a decorator that protects an operator's pass-through columns."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

Operator = Callable[..., DataFrame]

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def isolate_input_columns(*input_columns: str) -> Callable[[Operator], Operator]:
    """Decorate an operator so that all columns of its first argument except ``input_columns`` get positional aliases.

    This prevents name collisions between pass-through columns and the operator's own. Original names are restored
    afterwards. If the operator adds a column with the same name as a pass-through column, the new one replaces it.
    """

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
            alias_to_name = _build_column_aliases(df.columns, input_columns)
            result_df = operator(df.toDF(*alias_to_name), *args, **kwargs)
            new_columns = {
                name.lower() for name in result_df.columns if name not in alias_to_name
            }
            result_df = result_df.drop(
                *(
                    alias
                    for alias, name in alias_to_name.items()
                    if name.lower() in new_columns
                )
            )
            return result_df.toDF(
                *(alias_to_name.get(name, name) for name in result_df.columns)
            )

        return wrapper

    return decorator


def select_exact_columns(df: DataFrame, *input_columns: str) -> DataFrame:
    """Select columns by exact name, even if other columns have the same name or differ only in case."""
    return df.toDF(*_build_column_aliases(df.columns, input_columns)).select(
        *input_columns
    )


def _build_column_aliases(
    columns: list[str], input_columns: tuple[str, ...]
) -> dict[str, str]:
    """Map a unique alias to each column name. The first exact match for each input column keeps its name."""
    input_indices = {columns.index(name) for name in input_columns if name in columns}
    return {
        name if index in input_indices else f"_extra_{index}": name
        for index, name in enumerate(columns)
    }


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a key that distinguishes documents even if ``doc_id`` is null or duplicated. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but also changes other letters, so it is used only on ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), body)[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters and projections cannot re-evaluate it."""
    return inline(array(struct_col))
