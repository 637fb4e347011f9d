"""Pack documents into training sequences by minimum bin slack, splitting only those that exceed the capacity.

Each sequence starts with the longest remaining piece and is filled with the combination of other pieces that
minimizes slack (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). Pieces are hash
partitioned into pools that are packed in parallel, each large enough to contain every length needed to fill a gap.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.columns import let, select_exact_columns, isolate_input_columns
from ledgerloom.llm.tokens import ID_BYTES, TokenizerConfig
from ledgerloom.llm.workers import single_block_batches, map_text_batches, ship_library
from ledgerloom.operators.joins import repartition_evenly
from ledgerloom.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
PIECES_PER_POOL = 16_384


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerConfig, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A null or empty text yields one piece containing
    the end-of-document id. Each row is a separate document, regardless of its ``doc_id``. Other columns are ignored.
    """

    def build_piece(ids: Column, index: Column) -> Column:
        start = index.cast("long") * capacity
        piece_ids = substring(
            ids, (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
        )
        return struct(
            index.alias("piece"), start.alias("start"), piece_ids.alias("ids")
        )

    def split_into_pieces(ids: Column) -> Column:
        last_index = ((F.length(ids) - 1) / (capacity * ID_BYTES)).cast("int")
        return transform(
            sequence(lit(0), last_index), lambda index: build_piece(ids, index)
        )

    token_ids = map_text_batches(
        docs.sparkSession,
        lambda texts: pa.array(tokenizer.encode(texts), pa.binary()),
        "binary",
    )
    pieces_df = select_exact_columns(docs, "doc_id", "text").select(
        "doc_id", inline(let(token_ids, split_into_pieces))
    )
    return pieces_df.selectExpr(
        "doc_id", "piece", "start", f"length(ids) DIV {ID_BYTES} AS length", "ids"
    )


@isolate_input_columns("length")
def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing columns with those names.

    Only ``length`` is read; a length that is null or outside 1 to ``capacity`` raises ``ValueError``. Duplicate rows
    are packed separately, and pieces of equal length are interchangeable. Empty input returns an empty result.
    """
    with single_block_batches(pieces.sparkSession):
        numbered_df = materialize(
            pieces.withColumn("number", monotonically_increasing_id())
        )
    total_count, valid_count = numbered_df.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity:d})"
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("number", "descending")])
        lengths = pool["length"].to_pylist()
        row_ids_by_length = defaultdict(list)
        for row_id, length in zip(pool["number"].to_pylist(), lengths):
            row_ids_by_length[length].append(row_id)
        assignments = []
        for combination in pack_lengths(lengths, capacity):
            sequence_id = row_ids_by_length[combination[0]][-1]
            offset = 0
            for length in combination:
                assignments.append(
                    {
                        "number": row_ids_by_length[length].pop(),
                        "sequence_id": sequence_id,
                        "offset": offset,
                    }
                )
                offset += length
        return pa.Table.from_pylist(assignments)

    ship_library(pieces.sparkSession)
    pooled_df = numbered_df.selectExpr(
        "number",
        "length",
        f"pmod(xxhash64(number), {total_count // pieces_per_pool + 1}) AS pool",
    )
    schema = "number long, sequence_id long, offset long"
    assignments_df = (
        repartition_evenly(pooled_df, ["pool"])
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return numbered_df.join(assignments_df, "number").drop("number")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *aliased_columns(pieces="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids"
    )
    return grouped_df.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths of each sequence. A combination stays optimal, so it is reused while enough pieces remain."""
    remaining_counts = Counter(lengths)
    available = sorted(remaining_counts)
    while available:
        longest = available[-1]
        slack = capacity - longest
        candidates = (
            length
            for length in reversed(available[: bisect_right(available, slack)])
            for _ in range(
                min(remaining_counts[length] - (length == longest), slack // length)
            )
        )
        combination = [longest, *_best_subset_sum(candidates, slack)]
        required_counts = Counter(combination)
        repeats = min(
            remaining_counts[length] // count
            for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            remaining_counts[length] -= count * repeats
            if not remaining_counts[length]:
                available.remove(length)
        yield from [combination] * repeats


def _best_subset_sum(candidates: Iterator[int], max_sum: int) -> list[int]:
    """Return the subset of candidates with the largest sum not exceeding ``max_sum``, preferring earlier candidates.

    Bit s of ``reachable_sums`` is set if some subset of the candidates seen so far sums to s.
    """
    reachable_sums = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in candidates:
        history.append((length, reachable_sums))
        reachable_sums |= (reachable_sums << length) & mask
        if reachable_sums >> max_sum:
            break
    subset = []
    target = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not (previous_sums >> target) & 1:
            subset.append(length)
            target -= length
    return subset
