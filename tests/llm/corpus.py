"""A small synthetic corpus made up mostly of edge cases."""

from __future__ import annotations

import random
import re
import string
import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerloom.llm.tokens import TokenizerConfig

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())}),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    ),
}
SYLLABLES = "ba de ki lo mu ne pa ri so tu wa zé ön".split()
EDGE_CASE_COLUMN_NAMES = ("_extra_0", "_key_hash", "a.b c")
FOOTER = "Follow us on the moon"


def generate_text(seed: int, words: int = 80, per_line: int = 20) -> str:
    """Generate deterministic text of random pseudo-words, distinct for each seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Replace ``edits`` randomly chosen words and return the text as a single line."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


QUESTION = generate_text(900, 25, per_line=25)
LONG_TEXT = generate_text(901, 60_000)

EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, f"{generate_text(doc_id)}\n{FOOTER}", "en", "web")
        for doc_id in range(9)
    ),
    (9, f"  {FOOTER.upper()}\t\r\n{generate_text(9)}\n\n\n{FOOTER}", "en", None),
    (10, None, "en", "web"),
    (11, "", None, None),
    (12, " \n\t\x0b\x0c\r", "en", "web"),
    (13, "?!", "en", "web"),
    (14, "one", "en", "web"),
    (15, LONG_TEXT, None, "web"),
    (
        16,
        f"{generate_text(16)} {QUESTION.upper().replace('É', 'é').replace('Ö', 'ö')}! {generate_text(17)}",
        "en",
        "web",
    ),
    (
        17,
        "a b c a b c d ÉÉ x İ K 😀 #$% <|endoftext|> J̌ it's\nsame\nsame\n \n ",
        "fr",
        "web",
    ),
    (
        18,
        f"CC BY-NC. {generate_text(18)} ALL RIGHTS\nreserved, cc cc by by; the GNU General Public License",
        "en",
        "web",
    ),
    (19, generate_text(19, 300, per_line=300), "en", "web"),
    (20, replace_random_words(generate_text(19, 300), seed=1, edits=2), "en", "web"),
    (21, generate_text(21), "en", "web"),
    (21, generate_text(21), "en", "web"),
    (22, generate_text(22), "en", "web"),
    (22, generate_text(23), "en", "web"),
    (None, generate_text(24), "en", "web"),
    (None, generate_text(21), "en", "web"),
    (-5, "buy now " * 40, "en", "web"),
]
EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "benchmark": [
        (2, QUESTION),
        *[(10, QUESTION)] * 2,
        (3, "B, c; A"),
        (None, "same same"),
        (4, None),
        (5, "?"),
    ],
    "labels": [
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (10, 0),
        (11, 0),
        (22, 1),
        (-5, 0),
        (777, 1),
        (3, 9),
    ],
    "pages": [
        (5, "https://a.example/", "<p>twin</p>"),
        (3, "https://b.example/ä ö\r\nWARC-Type: forged", "<p>twin</p>"),
        (None, "https://c.example/", "<p>twin</p>"),
        (6, None, None),
        (7, "", ""),
        (8, "https://d.example/", "WARC/1.1\r\n\r\n終わり\r\n\r\n"),
        (8, "https://d.example/", "WARC/1.1\r\n\r\n終わり\r\n\r\n"),
        (9, "https://e.example/", LONG_TEXT * 2),
    ],
}


def table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema; omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows))


def write_corpus(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every corpus table as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each of ``names`` and ``EDGE_CASE_COLUMN_NAMES``, with its name as the value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*names, *EDGE_CASE_COLUMN_NAMES))
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def split_normalised_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def plain_ids(text: str | None, path: str | None = None) -> bytes:
    """Encode the whole text directly with the tokenizer and return the packed token IDs, ending with the EOS ID."""
    ids = (
        _tokenizer(path or TokenizerConfig.default().path)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    return struct.pack(f"<{len(ids) + 1}I", *ids, 1)
