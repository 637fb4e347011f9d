"""Tokenize conversations into token ids and a loss mask for supervised fine-tuning.

Each turn has five *segments*: the opening marker, the role plus a newline, the text, the closing marker and a newline.
Segments are encoded separately so that no token crosses a mask boundary. Markers are inserted as special token ids
that ordinary text can never produce. Marker strings are also escaped in roles and texts, so a decoded conversation
can be passed to another tokenizer without allowing turn injection.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import get_binary_buffers, lengths_to_offsets
from ledgerloom.llm.columns import expand_struct, isolate_input_columns
from ledgerloom.llm.conversations import TURNS_PER_PART, combine_parts, group_turns
from ledgerloom.llm.workers import map_rows

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default vocabulary: splits text into words before BPE merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# BPE merging is quadratic in word length, so long texts are encoded in chunks, split before a space where possible.
_CHUNK_PATTERN = re.compile(r".{1,4096}(?:\Z|(?<=\S)(?= ))|.{1,4096}", re.DOTALL)
_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 2


@dataclass(frozen=True)
class ChatTemplate:
    """A byte-level BPE vocabulary and the markers that delimit a turn. The ranks file must exist on every executor.

    The markers use the two ids after the vocabulary. The loss mask covers the text of ``learned_role`` turns and, if
    ``learn_closing`` is set, their closing marker, so the model learns when to stop. Disable ``learn_empty`` to
    exclude empty turns, such as those inserted during repair, which would train the model to give empty responses.
    """

    ranks_path: str
    word_pattern: str = WORD_PATTERN
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learned_role: str = "assistant"
    learn_closing: bool = True
    learn_empty: bool = True

    def __post_init__(self) -> None:
        heads, tails = {marker[:1] for marker in self.markers}, [marker[1:] for marker in self.markers]
        if self.opening == self.closing or not all(tails) or "\\" in heads or {*heads, "\\"} & set("".join(tails)):
            raise ValueError("markers must differ, have no backslash, and not repeat a marker's first character")

    @classmethod
    def default(cls) -> ChatTemplate:
        """Return a template for the default vocabulary, located via the TOKENIZER_DIR environment variable."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))

    @property
    def markers(self) -> tuple[str, str]:
        return self.opening, self.closing

    def learns(self, role: str, text: str) -> bool:
        """Return whether a turn is included in the loss mask."""
        return role == self.learned_role and (self.learn_empty or text != "")


def format_chats(df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with token ``ids`` and a ``loss_mask`` of one byte per token.

    Ids are little-endian 32-bit integers. Concatenating the parts gives the same result for any ``turns_per_part``.

    Ordering, null handling and tie-breaking follow ``group_turns``. Every row becomes a turn, including empty and
    duplicate rows, and text is never truncated. Invalid UTF-8 bytes are replaced with U+FFFD. Other columns are
    ignored, and empty input produces empty output.
    """
    short_df, long_df = group_turns(df, turns_per_part)
    messages = F.expr("transform(turns, turn -> array(make_valid_utf8(turn.role), make_valid_utf8(turn.text)))")
    tokens = map_rows(
        df.sparkSession, lambda turns: _get_tokenizer(template).assemble(turns), "ids binary, loss_mask binary", messages
    )
    return short_df.unionByName(long_df).select("conversation.conv_id", "part", "parts", expand_struct(tokens))


@isolate_input_columns("ids", "loss_mask")
def read_chats(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode ``ids`` and ``loss_mask`` into three new columns, replacing existing columns with the same names.

    The ``formatted`` column is the full text, including markers and escapes. ``turns`` holds the original roles and
    texts. ``loss_text`` is the original text covered by the loss mask, excluding special tokens.
    """
    decoded = map_rows(
        formatted.sparkSession,
        lambda ids, mask: _get_tokenizer(template).take_apart(ids, mask),
        "formatted string, turns array<struct<role string, text string>>, loss_text string",
        *("ids", "loss_mask"),
    )
    return formatted.select("*", expand_struct(decoded))


def build_chat_report(decoded_df: DataFrame) -> DataFrame:
    """Summarize ``read_chats`` output per conversation: size metrics and hashes of the turns and the loss text."""
    metrics = aliased_columns(
        n_turns="bigint(size(turns))",
        turns_sha256=r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')",
        loss_chars="bigint(length(loss_text))",
        loss_sha256="loss_text",
        formatted_chars="bigint(length(formatted))",
        n_tokens="bigint(length(loss_mask))",
    )
    df = decoded_df.select("conv_id", *metrics, "part", "parts")
    size_columns = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
    return combine_parts(df, size_columns, ["turns_sha256", "loss_sha256"]).select(*df.drop("part", "parts").columns)


class _ChatTokenizer:
    """Encodes and decodes conversations for a template. The vocabulary is loaded once per worker."""

    def __init__(self, template: ChatTemplate) -> None:
        with open(template.ranks_path, "rb") as ranks_file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file)}
        self._template, self._opening_id, self._closing_id = template, len(ranks), len(ranks) + 1
        self._encoding = tiktoken.Encoding(
            "chat", pat_str=template.word_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._pieces = pa.array([*sorted(ranks, key=ranks.get), *map(str.encode, template.markers)], pa.large_binary())
        self._newline = self._encode("\n")
        # Escaping adds one backslash after a marker's first character, on top of any that are already there.
        patterns = (rf"{re.escape(marker[0])}\\*{re.escape(marker[1:])}" for marker in template.markers)
        self._marker = re.compile("|".join(patterns))

    def assemble(self, turns: Sequence[Sequence[str]]) -> tuple[bytes, bytes]:
        """Encode (role, text) pairs into packed token ids and a loss mask."""
        segments = []
        for role, text in turns:
            header = self._escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n"
            content = self._encode(header), self._encode(self._escape(text))
            segments += [self._opening_id], *content, [self._closing_id], self._newline
        offsets = lengths_to_offsets(np.fromiter(map(len, segments), np.int64))
        loss_turns = np.flatnonzero([self._template.learns(*turn) for turn in turns])
        loss_segments = loss_turns * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        deltas = np.zeros(offsets[-1], np.int8)
        deltas[offsets[loss_segments]] += 1
        deltas[offsets[loss_segments + 1 + self._template.learn_closing]] -= 1
        return np.fromiter(chain.from_iterable(segments), "<u4").tobytes(), deltas.cumsum(dtype=np.int8).tobytes()

    def take_apart(self, packed_ids: bytes, loss_mask: bytes) -> tuple[str, list[tuple[str, str]], str]:
        """Decode packed token ids and a loss mask into the formatted text, the turns and the loss text."""
        ids = np.frombuffer(packed_ids, "<u4")
        offsets, buffer = get_binary_buffers(self._pieces.take(ids))
        content = buffer.to_pybytes()

        def decode_spans(starts: np.ndarray, ends: np.ndarray) -> list[str]:
            return [self._unescape(content[start:end].decode()) for start, end in zip(offsets[starts], offsets[ends])]

        turns = []
        for turn in decode_spans(np.flatnonzero(ids == self._opening_id) + 1, np.flatnonzero(ids == self._closing_id)):
            role, _, text = turn.partition("\n")
            turns.append((re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], role), text))
        is_loss_text = np.frombuffer(loss_mask, bool) & (ids < self._opening_id)
        boundaries = np.flatnonzero(np.diff(is_loss_text, prepend=False, append=False))
        return content[: offsets[-1]].decode(), turns, "".join(decode_spans(boundaries[::2], boundaries[1::2]))

    def _encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._encoding.encode_ordinary, _CHUNK_PATTERN.findall(text))))

    def _escape(self, text: str) -> str:
        return self._marker.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def _unescape(self, text: str) -> str:
        return self._marker.sub(lambda match: match[0].replace("\\", "", 1), text)


@lru_cache(maxsize=2)
def _get_tokenizer(template: ChatTemplate) -> _ChatTokenizer:
    return _ChatTokenizer(template)
