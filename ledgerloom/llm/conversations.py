"""Group conversation turns into rows of bounded size, and aggregate results per conversation.

The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Nearly every conversation fits in
one row, but a missing or reused id can skew a third of all turns onto one key. Long conversations are therefore
numbered with a range-partitioned sort and split into *parts* that separate tasks can process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.columns import select_exact_columns
from ledgerloom.llm.workers import ship_library
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.operators.ranking import add_row_numbers
from ledgerloom.sources.scratch import materialize

TURNS_PER_PART = 256

_TURN_SORT_COLUMNS = ("turn", "role", "text")


class GroupedConversations(NamedTuple):
    """Single-part conversations (``short``) and the parts of multi-part conversations (``long``).

    Both DataFrames have ``conversation``, a struct wrapping ``conv_id`` for use as a null-safe join key; the 0-based
    ``part`` index; the total number of ``parts``; and ``turns``, an array of ``turn``, ``role`` and ``text`` structs.
    """

    short: DataFrame
    long: DataFrame


def group_turns(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> GroupedConversations:
    """Group turns by conversation, sorted by ``turn`` (nulls first) with ties broken by role and text.

    Null roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation.
    Duplicate rows are kept.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    turns = select_exact_columns(df, "conv_id", *_TURN_SORT_COLUMNS).selectExpr(
        "struct(conv_id) AS conversation",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    part_counts = turns.groupBy("conversation").agg(
        *aliased_columns(parts=f"(count(*) - 1) DIV {turns_per_part:d} + 1")
    )
    oversized = broadcast_if_small(materialize(part_counts.where("parts > 1")))
    sorted_turns = aliased_columns(
        turns=f"sort_array(collect_list(struct({', '.join(_TURN_SORT_COLUMNS)})))"
    )

    short_df = (
        skew_join(turns, oversized, ["conversation"], "left_anti")
        .groupBy("conversation")
        .agg(*sorted_turns)
    )
    short_df = short_df.selectExpr("conversation", "0L AS part", "1L AS parts", "turns")
    if oversized.isEmpty():
        return GroupedConversations(short_df, short_df.limit(0))
    numbered = add_row_numbers(
        skew_join(turns, oversized, ["conversation"]),
        ["conversation"],
        _TURN_SORT_COLUMNS,
        ["parts", *_TURN_SORT_COLUMNS],
    )
    by_part = numbered.groupBy(
        "conversation",
        *aliased_columns(part=f"(place - 1) DIV {turns_per_part:d}"),
        "parts",
    )
    return GroupedConversations(short_df, materialize(by_part.agg(*sorted_turns)))


def combine_parts(
    parts: DataFrame,
    sum_cols: Sequence[str],
    hash_cols: Sequence[str],
    concat_cols: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Aggregate rows with ``part`` and ``parts`` columns into one row per ``conv_id``.

    ``sum_cols`` are summed and ``concat_cols`` are concatenated in part order. Each of ``hash_cols`` becomes the
    SHA-256 of its non-empty strings joined by ``separator``. SHA-256 cannot be computed in parallel, so the parts of
    a long conversation are streamed through it sequentially.
    """
    hash_exprs = (f"sha2({name}, 256) AS {name}" for name in hash_cols)
    short_df = parts.where("parts = 1").selectExpr(
        "conv_id", *sum_cols, *concat_cols, *hash_exprs
    )
    schema = short_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def combine_conversation(conv_id: Any, conv_parts: Iterable[dict]) -> dict:
        sums, strings = dict.fromkeys(sum_cols, 0), {name: [] for name in concat_cols}
        hashers = {name: hashlib.sha256() for name in hash_cols}
        started_cols = set()
        for part in conv_parts:
            sums = {
                name: None if None in (total, part[name]) else total + part[name]
                for name, total in sums.items()
            }
            for name in concat_cols:
                strings[name].append(part[name])
            for name in filter(part.get, hash_cols):
                hashers[name].update(
                    separator.encode() + part[name]
                    if name in started_cols
                    else part[name]
                )
                started_cols.add(name)
        string_values = {name: "".join(strings[name]) for name in concat_cols} | {
            name: hashers[name].hexdigest() for name in hash_cols
        }
        return {
            "conv_id": conv_id,
            **{name: _to_long_or_none(total) for name, total in sums.items()},
            **string_values,
        }

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (part for batch in batches for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [combine_conversation(conv_id, conv_parts)], arrow_schema
            )

    ship_library(parts.sparkSession)
    binary_exprs = (f"binary({name}) AS {name}" for name in hash_cols)
    long_df = parts.where("parts > 1").selectExpr(
        "conv_id", "part", *sum_cols, *concat_cols, *binary_exprs
    )
    sorted_df = long_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return short_df.unionByName(sorted_df.mapInArrow(combine_partition, schema))


def _to_long_or_none(value: int | None) -> int | None:
    return value if value is not None and value.bit_length() < 64 else None
