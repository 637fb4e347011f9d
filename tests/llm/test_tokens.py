"""Tests for tokenization, sequence packing and token shard storage."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries, tokens
from ledgerloom.llm.grammar import compress
from ledgerloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_lengths,
    pack,
)
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.task_files import open_file, write_file
from ledgerloom.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from ledgerloom.llm.tokens import TokenizerConfig
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    frame,
    plain_ids,
    generate_text,
    to_multiset,
    with_extra_columns,
)

# Whitespace, punctuation, letters with special lowercasing rules, and combining characters.
CHARACTERS = " \t\n\x0b\x1c\x85\xa0\0.,'!$<|>-09aAsStJİıΣςßẞǅéÉ終😀\u212a\u0301\u030c\u0338\u1100\u1161"
FRAGMENTS = [*CHARACTERS, "<|endoftext|>", "the"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    path = str(Path(TokenizerConfig.default().path).with_name(name))
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    for texts in (
        fuzzed_texts,
        [generate_text(1, 2000), "<|ENDOFTEXT|>"],
        [""],
        [" ", ""],
    ):
        assert TokenizerConfig(path).encode([text.encode() for text in texts]) == [
            plain_ids(text, path) for text in texts
        ]


@pytest.mark.parametrize("seed", range(20))
def test_pack_lengths_maximizes_fill_given_longest_chunk(seed):
    rng = random.Random(seed)
    remaining = [rng.randint(1, 40) for _ in range(11)]
    for combination in pack_lengths(list(remaining), 40):
        remaining.remove(longest := max(remaining))
        subset_sums = (
            sum(subset)
            for size in range(len(remaining) + 1)
            for subset in combinations(remaining, size)
        )
        assert sum(combination) == longest + max(
            total for total in subset_sums if longest + total <= 40
        )
        for length in combination[1:]:
            remaining.remove(length)
    assert not remaining


@pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
def test_packed_chunks_cover_all_tokens_without_gaps(spark, request, tables):
    root = request.getfixturevalue(tables)
    expected = Counter()
    for doc in read_table(spark, root, "documents").collect():
        ids = plain_ids(doc.text)
        for chunk_index, byte_offset in enumerate(range(0, len(ids), 4 * 4096)):
            chunk_ids = ids[byte_offset : byte_offset + 4 * 4096]
            expected[
                doc.doc_id,
                chunk_index,
                byte_offset // 4,
                len(chunk_ids) // 4,
                zlib.crc32(chunk_ids),
            ] += 1
    chunks = queries.packed_pieces(spark, root).orderBy("offset").collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected

    seq_lengths = defaultdict(int)
    for chunk in chunks:
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) < 1.005 * sum(seq_lengths.values()) / 4096 + 1
    )


def test_assembles_sequences_from_multiple_pools(spark):
    docs_df = frame(
        spark, [(doc_id, generate_text(doc_id, words=doc_id)) for doc_id in range(30)]
    )
    chunks_df = chunk_documents(
        with_extra_columns(docs_df, "piece", "ids", "TEXT"),
        TokenizerConfig.default(),
        capacity=32,
    )
    packed_df = pack(
        with_extra_columns(chunks_df, "number", "pool", "offset"),
        capacity=32,
        pieces_per_pool=20,
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ends = [*sequence.offsets[1:], 32]
        for doc_id, start, end in zip(sequence.doc_ids, sequence.offsets, ends):
            actual[doc_id, bytes(sequence.ids[4 * start : 4 * end])] += 1
    assert actual == Counter(rows(chunks_df, "doc_id", "ids")) and set(
        rows(packed_df, "number")
    ) == {("number",)}


@pytest.mark.parametrize("length", ["NULL", "0", "33"])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 32"):
        pack(spark.range(1).selectExpr(f"int({length}) AS length"), capacity=32)


@pytest.mark.parametrize(
    "ids, at_most",
    [
        ([7], 1),
        ([5] * 1001, 15),
        ([1, 2, 3] * 500, 20),
        ([0, 0, 0, 70_000] * 9, 12),
        (list(range(300)), 300),
        (random.Random(1).choices(range(4), k=20_000), 9000),
    ],
)
def test_grammar_compression_round_trips_within_size_limit(ids, at_most):
    grammar, symbols = compress(np.array(ids, "<u4"))
    assert grammar.expand(symbols).tolist() == ids and len(symbols) <= at_most


@pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
def test_shards_round_trip_all_documents_in_order(spark, request, tables):
    root = request.getfixturevalue(tables)
    stored = queries.stored_tokens(spark, root).orderBy("start").collect()
    encoded = [
        (doc.doc_id, plain_ids(doc.text))
        for doc in read_table(spark, root, "documents").collect()
    ]
    assert Counter(
        (doc.doc_id, doc.n_tokens, doc.ids_crc32) for doc in stored
    ) == Counter((doc_id, len(ids) // 4, zlib.crc32(ids)) for doc_id, ids in encoded)
    assert [doc.start for doc in stored] == [
        0,
        *accumulate(doc.n_tokens for doc in stored[:-1]),
    ]
    assert stored == sorted(
        stored, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)
    )


def test_shard_supports_random_access_reads(spark, tmp_path):
    docs_df = with_extra_columns(
        frame(spark, EDGE_CASE_DOCUMENTS), "key", "origin", "DOC_ID"
    )
    write_token_shards(
        docs_df,
        str(tmp_path),
        TokenizerConfig.default(),
        shard_text_bytes=2000,
        file_bytes=1,
    )
    expected = Counter((doc[0], plain_ids(doc[1])) for doc in EDGE_CASE_DOCUMENTS)
    assert (
        to_multiset(read_token_shards(spark, str(tmp_path)).select("doc_id", "ids"))
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(tmp_path), TokenizerConfig.default())

    largest_path = max(tmp_path.glob("*.pairs"), key=lambda path: path.stat().st_size)
    with open_file(str(largest_path)) as file:
        shard = TokenShard(file)
        all_tokens = shard.tokens(0, shard.bounds[-1])
        rng = random.Random(1)
        ranges = [sorted(rng.choices(range(len(all_tokens)), k=2)) for _ in range(20)]
        for start, end in [
            (0, 0),
            (len(all_tokens) - 1, len(all_tokens)),
            (len(all_tokens), len(all_tokens)),
            *ranges,
        ]:
            assert shard.tokens(start, end).tolist() == all_tokens[start:end].tolist()
    assert largest_path.stat().st_size < len(all_tokens)
    with pytest.raises(ValueError, match="cut short"):
        TokenShard(pa.BufferReader(largest_path.read_bytes()[:-3])).tokens(
            0, len(all_tokens)
        )


def test_shard_files_roll_over_at_size_limit(spark, tmp_path):
    texts = [generate_text(i, words=40) for i in range(200)]
    docs_df = frame(spark, list(enumerate(texts)))
    write_token_shards(
        docs_df,
        str(tmp_path),
        TokenizerConfig.default(),
        shard_text_bytes=500,
        file_bytes=10_000,
    )
    stored = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    assert [(doc.doc_id, doc.ids) for doc in stored] == list(
        enumerate(map(plain_ids, texts))
    )
    assert [doc.start for doc in stored] == [
        0,
        *accumulate(doc.n_tokens for doc in stored[:-1]),
    ]

    shards = rows(spark.read.parquet(str(tmp_path / "manifest")), "file", "offset")
    files = {path.name for path in tmp_path.glob("*.pairs")}
    assert {name for name, _ in shards} == files and 1 < len(files) < len(shards) / 4
    assert max(offset for _, offset in shards) < 10_000


def test_write_file_is_atomic_and_idempotent(tmp_path):
    def failing_stream():
        yield b"half"
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_file(str(tmp_path), "part", ".bin", failing_stream())
    names = {
        write_file(str(tmp_path), "part", ".bin", [b"half", b" and half"])
        for _ in range(2)
    }
    assert {path.name: path.read_bytes() for path in tmp_path.glob("part*")} == {
        names.pop(): b"half and half"
    }


def test_zero_min_gain_compresses_until_no_pair_qualifies():
    noise = np.random.default_rng(1).integers(100, 40_000, 50_000)
    ids = np.concatenate([noise, np.tile(np.arange(64), 8)]).astype("<u4")
    (_, default_symbols), (grammar, exhaustive_symbols) = compress(ids), compress(
        ids, min_gain=0
    )
    assert len(exhaustive_symbols) < len(noise) + 64 < len(
        default_symbols
    ) and np.array_equal(grammar.expand(exhaustive_symbols), ids)
