"""Store a corpus as files of grammar-compressed token ids that support random access.

Each *shard* has its own grammar and is small enough to compress in memory. A file is a concatenation of shards.
A folder contains these files and ``manifest``, a Parquet table with each shard's ``file``, its ``offset`` in that file,
its ``start`` in the corpus and its ``n_tokens``. All numbers are little-endian, and a shard has these sections in order:

    header        magic bytes; document, terminal, rule and symbol counts; maximum expansion length
    documents     document ids; id validity flags; the start token offset of each document and the final end offset
    index         the token offset of every 256th symbol
    terminals     the token id of each terminal
    lengths       the expansion length in tokens of each terminal and rule, bit-packed at the minimum width
    rules         the two symbols of each rule, bit-packed
    symbols       the compressed sequence, bit-packed
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from ledgerloom.llm.arrays import lengths_to_offsets, low_bits
from ledgerloom.llm.columns import select_exact_columns, row_key
from ledgerloom.llm.grammar import MIN_GAIN, Grammar, compress
from ledgerloom.llm.task_files import create_output_folder, open_file, write_file
from ledgerloom.llm.tokens import ID_BYTES, TokenizerConfig
from ledgerloom.llm.workers import BLOCK_BYTES, blocks, ship_library, text_bytes
from ledgerloom.operators.joins import repartition_evenly
from ledgerloom.operators.ranking import add_running_aggregate
from ledgerloom.sources.folders import Location
from ledgerloom.sources.scratch import materialized

MAGIC = b"LLPAIRS1"
SYMBOLS_PER_INDEX_ENTRY = 256
TARGET_FILE_BYTES = 512 << 20

_HEADER = struct.Struct("<8s5Q")


class _PackedShard(NamedTuple):
    content: bytes
    n_tokens: int


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerConfig,
    shard_text_bytes: int = BLOCK_BYTES,
    min_gain: float = MIN_GAIN,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize all documents and write them to a new folder in ascending order of the integer ``doc_id``.

    Every row is written, including duplicates. Null ids sort last, and ties are broken by text hash. A null or empty
    text encodes to just the end-of-document id. Documents are never split, so a very long one produces a large shard.
    Other columns are ignored. Empty input produces an empty manifest. ``min_gain`` trades time for size, as in
    ``compress``. Each task holds one shard in memory at a time and starts a new file once ``file_bytes`` is reached.
    """
    docs, root = select_exact_columns(docs, "doc_id", "text"), Location(
        docs.sparkSession, folder
    )
    uri = create_output_folder(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (
            (doc_id.as_py(), text.as_py())
            for batch in batches
            for doc_id, text in zip(*batch.columns)
        )
        row_blocks = blocks(rows, shard_text_bytes, size=lambda row: len(row[1]) + 16)
        shards = (_encode_shard(block, tokenizer, min_gain) for block in row_blocks)
        next_shard_id = partition_id << 32
        for file_index, first_shard in enumerate(shards):
            entries = _write_shard_file(
                uri,
                f"shards-{partition_id:06d}-{file_index:05d}",
                chain([first_shard], shards),
                file_bytes,
            )
            yield entries.add_column(
                0, "place", pa.array(next_shard_id + np.arange(len(entries)))
            )
            next_shard_id += len(entries)

    ship_library(docs.sparkSession)
    # Salt the range key with the source partition id so that heavily duplicated rows are split across partitions.
    keyed_df = docs.select(
        row_key().alias("key"),
        text_bytes().alias("text"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [col("key.doc_id").asc_nulls_last(), col("key.text_hash")]
    sorted_df = keyed_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    sorted_df = sorted_df.selectExpr("bigint(key.doc_id) AS doc_id", "text")
    with materialized(
        sorted_df.mapInArrow(
            write_partition, "place long, file string, offset long, n_tokens long"
        )
    ) as shards_df:
        cumulative_df = add_running_aggregate(
            shards_df, [], "place", "n_tokens", "total"
        )
        manifest = cumulative_df.selectExpr(
            "file", "offset", "total - n_tokens AS start", "n_tokens"
        )
        manifest.write.parquet((root / "manifest").path)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document in a folder as ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``ids``."""
    root = Location(spark, folder)
    uri = root.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{uri}/{entry['file']}") as file:
                shard = TokenShard(file, entry["offset"])
                ids = shard.tokens(0, shard.bounds[-1])
            encoded_docs = [
                ids[start:end].tobytes() for start, end in pairwise(shard.bounds)
            ]
            columns = [
                shard.doc_ids,
                entry["start"] + shard.bounds[:-1],
                np.diff(shard.bounds),
                encoded_docs,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    ship_library(spark)
    manifest = repartition_evenly(
        spark.read.parquet((root / "manifest").path), ["start"]
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Reader for one shard. Document i has id ``doc_ids[i]`` and spans the tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile, offset: int = 0) -> None:
        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(np.dtype(dtype).itemsize * count), dtype, count
            )

        def read_bit_packed(count: int, bit_width: int) -> np.ndarray:
            return _unpack_bits(
                file.read(_packed_size_bytes(count, bit_width)), count, bit_width
            )

        file.seek(offset)
        magic, num_docs, num_terminals, num_rules, self._symbols, max_expansion = (
            _HEADER.unpack(file.read(_HEADER.size))
        )
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self._width = (num_terminals + num_rules).bit_length()
        self.doc_ids = pa.array(
            read_array("<i8", num_docs), mask=~read_array("?", num_docs)
        )
        self.bounds = read_array("<i8", num_docs + 1)
        self._marks = read_array("<i8", -(-self._symbols // SYMBOLS_PER_INDEX_ENTRY))
        self._grammar = Grammar(
            terminals=read_array("<u4", num_terminals),
            lengths=read_bit_packed(
                num_terminals + num_rules, max_expansion.bit_length()
            ),
            rules=read_bit_packed(2 * num_rules, self._width).reshape(-1, 2),
        )
        self._file, self._symbols_at = file, file.tell()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, reading only the symbols between the enclosing index entries."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(
                f"the shard has tokens 0 to {self.bounds[-1]}, not {start} to {end}"
            )
        index_entry = int(np.searchsorted(self._marks, start, side="right")) - 1
        first_symbol = index_entry * SYMBOLS_PER_INDEX_ENTRY
        num_symbols = (
            min(
                int(np.searchsorted(self._marks, end)) * SYMBOLS_PER_INDEX_ENTRY,
                self._symbols,
            )
            - first_symbol
        )
        content = self._file.read_at(
            _packed_size_bytes(num_symbols, self._width),
            self._symbols_at + first_symbol * self._width // 8,
        )
        ids = self._grammar.expand(_unpack_bits(content, num_symbols, self._width))
        return ids[start - self._marks[index_entry] : end - self._marks[index_entry]]


def _write_shard_file(
    uri: str, stem: str, shards: Iterator[_PackedShard], file_bytes: int
) -> pa.RecordBatch:
    """Write shards to one file until it reaches ``file_bytes``; return each shard's ``file``, ``offset`` and ``n_tokens``."""
    offsets, token_counts = [0], []

    def iter_chunks() -> Iterator[bytes]:
        for shard in shards:
            yield shard.content
            offsets.append(offsets[-1] + len(shard.content))
            token_counts.append(shard.n_tokens)
            if offsets[-1] >= file_bytes:
                return

    file_name = write_file(uri, stem, ".pairs", iter_chunks())
    return pa.record_batch(
        {
            "file": [file_name] * len(token_counts),
            "offset": offsets[:-1],
            "n_tokens": token_counts,
        }
    )


def _encode_shard(
    docs: Sequence[tuple[int | None, bytes]],
    tokenizer: TokenizerConfig,
    min_gain: float,
) -> _PackedShard:
    doc_ids, texts = zip(*docs)
    encoded_docs = tokenizer.encode(texts)
    return _PackedShard(
        b"".join(_serialize_shard_sections(doc_ids, encoded_docs, min_gain)),
        sum(map(len, encoded_docs)) // ID_BYTES,
    )


def _serialize_shard_sections(
    doc_ids: Sequence[int | None], encoded_docs: Sequence[bytes], min_gain: float
) -> list[bytes]:
    grammar, symbols = compress(np.frombuffer(b"".join(encoded_docs), "<u4"), min_gain)
    bit_width = len(grammar.lengths).bit_length()
    max_expansion = int(grammar.lengths.max())
    return [
        _HEADER.pack(
            MAGIC,
            len(doc_ids),
            len(grammar.terminals),
            len(grammar.rules),
            len(symbols),
            max_expansion,
        ),
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes(),
        bytes(doc_id is not None for doc_id in doc_ids),
        lengths_to_offsets(np.fromiter(map(len, encoded_docs), np.int64) // ID_BYTES)
        .astype("<i8")
        .tobytes(),
        lengths_to_offsets(grammar.lengths.take(symbols))[:-1:SYMBOLS_PER_INDEX_ENTRY]
        .astype("<i8")
        .tobytes(),
        grammar.terminals.tobytes(),
        _pack_bits(grammar.lengths, max_expansion.bit_length()),
        _pack_bits(grammar.rules.ravel(), bit_width),
        _pack_bits(symbols, bit_width),
    ]


def _packed_size_bytes(count: int, bit_width: int) -> int:
    return -(-count * bit_width // 8)


def _pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack each value into ``bit_width`` bits, least significant bit first."""
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bits[:, :bit_width], bitorder="little").tobytes()


def _unpack_bits(content: bytes, count: int, bit_width: int) -> np.ndarray:
    if len(content) < _packed_size_bytes(count, bit_width):
        raise ValueError("the token shard is cut short")
    int64_windows = np.ndarray(len(content), "<i8", content + bytes(8), strides=1)
    bit_offsets = np.arange(count) * bit_width
    return low_bits(int64_windows[bit_offsets >> 3] >> (bit_offsets & 7), bit_width)
