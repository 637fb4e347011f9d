"""Tokenize texts using a ``tokenizers`` library file. Token ids are serialized as little-endian 32-bit integers."""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import to_bytes_list, build_binary_array, get_binary_buffers
from ledgerloom.llm.words import CASE_SENSITIVE_TABLE, split_words

ID_BYTES = 4
DEFAULT_TOKENIZER = "word_bpe_49k.json"
MEMO_BYTES = 40 << 20

# Sample text used to detect whether a tokenizer is sensitive to case, surrounding whitespace or adjacent words.
_PROBE_TEXT = "The  THE the\tIt's\n\nisn't,  (naïve) x2 3.14... New York; e.g. a-b Unbelievably!!\r\n\x0b\x0c終わり。 end"


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer file path, which must be available on every executor, and the end-of-document token id."""

    path: str
    end_id: int = 1

    @classmethod
    def default(cls) -> TokenizerConfig:
        """Return the config for the word-level vocabulary in the folder set by the TOKENIZER_DIR environment variable."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text without truncation or added special tokens, then append ``end_id``."""
        end_bytes = self.end_id.to_bytes(ID_BYTES, "little")
        return [ids + end_bytes for ids in _load_encoder(self.path).encode(texts)]


class _CachingEncoder:
    """An encoder that caches token ids per word.

    A tokenizer spends nearly all its time on words it has already encoded. If it lowercases its input and encodes
    each word independently, a text's ids can be built by concatenating the cached ids of its words. Any other
    tokenizer fails the probe check and falls back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model.tokenize
        self._alphabet = _CharNormalizer(tokenizer)
        self._parts = self._ids = pa.array([], pa.large_binary())
        special_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(
            char for char in string.punctuation if char not in special_tokens
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                special_tokens,
                special_tokens.upper(),
                *(f"word{char}" for char in string.punctuation),
            ]
        ).encode()
        self._goes_by_words = self._by_words([probe]) == self._by_texts([probe])

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        return self._by_words(texts) if self._goes_by_words else self._by_texts(texts)

    def _by_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        return to_bytes_list(_pack_token_ids(map(self._encode_text, texts)))

    def _by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        words = split_words(texts, CASE_SENSITIVE_TABLE)
        parts = self._stems_and_marks(words.vocabulary).dictionary_encode()
        token_ids_by_word = _concat_by_offsets(
            self._recall(parts.dictionary).take(parts.indices),
            np.arange(0, len(parts) + 1, 2),
        )
        return to_bytes_list(
            _concat_by_offsets(token_ids_by_word.take(words.ids), words.bounds)
        )

    def _stems_and_marks(self, words: pa.Array) -> pa.Array:
        """Split each word into its stem and any trailing punctuation after a letter, so "Word," and "word" share a stem."""
        bounds, content = get_binary_buffers(words)
        stems = pc.ascii_rtrim(words.view(pa.large_string()), self._marks).view(
            pa.large_binary()
        )
        ends_with_letter = pc.ascii_is_alpha(
            pc.binary_slice(stems, -1).view(pa.large_string())
        )
        part_offsets = np.repeat(bounds, 2)[1:]
        part_offsets[1::2] = np.where(
            ends_with_letter,
            bounds[:-1] + pc.binary_length(stems).to_numpy(),
            bounds[1:],
        )
        parts = build_binary_array(part_offsets, content).view(pa.large_string())
        return pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts).view(
            pa.large_binary()
        )

    def _recall(self, parts: pa.Array) -> pa.Array:
        """Look up the token ids of distinct word parts, encoding and caching any cache misses."""
        # Frequent words tend to be seen early, so evict the newer half when the cache is full.
        while self._parts.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._parts, self._ids = (
                column[: len(column) // 2] for column in (self._parts, self._ids)
            )
        input_indices = pc.index_in(self._parts, value_set=parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._parts) + np.arange(len(misses))
        new_ids = _pack_token_ids(
            map(self._encode_part, to_bytes_list(parts.take(misses)))
        )
        self._parts, self._ids = pa.concat_arrays(
            [self._parts, parts.take(misses)]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_part(self, part: bytes) -> list[int]:
        normalized = (
            part.decode()
            if part.isalpha()
            else self._alphabet.spell(part.decode(errors="replace"))
        )
        return (
            [token.id for token in self._model(normalized)]
            if normalized
            else self._encode_text(part)
        )

    def _encode_text(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


class _CharNormalizer(dict):
    """A per-character cache of normalization and pre-tokenization, which cost several times as much as the model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def spell(self, word: str) -> str | None:
        """Return the word normalized for the model, or None unless it consists of letters that normalize independently."""
        if not (word.isalpha() and unicodedata.is_normalized("NFC", word)):
            return None
        normalized = word.translate(self)
        return None if " " in normalized else normalized

    def __missing__(self, code_point: int) -> str:
        """Normalize a character between two letters and cache the result, or a space if it splits or alters them."""
        self[code_point] = " "
        if self._normalizer is not None and self._splitter is not None:
            pre_tokens = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(f"a{chr(code_point)}a")
            )
            if (
                len(pre_tokens) == 1
                and pre_tokens[0][0][0] == pre_tokens[0][0][-1] == "a"
            ):
                self[code_point] = pre_tokens[0][0][1:-1]
        return self[code_point]


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(Tokenizer.from_file(path))


def _concat_by_offsets(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive ``bounds`` without copying the data."""
    value_offsets, content = get_binary_buffers(values)
    return build_binary_array(value_offsets.take(bounds), content)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Serialize each list of token ids as one binary value."""
    all_ids, bounds = [], [0]
    for ids in id_lists:
        all_ids += ids
        bounds.append(len(all_ids))
    return build_binary_array(
        np.array(bounds) * ID_BYTES, np.array(all_ids, "<u4").tobytes()
    )
