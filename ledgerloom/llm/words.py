"""Vectorized tokenization of a block of texts into word IDs, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.arrays import to_bytes_list, build_binary_array, lengths_to_offsets

_ALL_BYTES = [bytes([value]) for value in range(256)]

# ``bytes.translate`` tables that map every separator to a space. The case-sensitive table splits on ASCII whitespace.
# The normalizing table keeps runs of ASCII letters, digits and non-ASCII bytes, and lowercases A-Z.
CASE_SENSITIVE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _ALL_BYTES)
NORMALIZING_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" "
    for byte in _ALL_BYTES
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated words of several texts, dictionary-encoded as ``ids`` into a ``vocabulary``.

    The words of text i are ``ids[bounds[i]:bounds[i + 1]]``. ``extents`` holds each word's start and exclusive
    end byte offsets in the concatenated input, where text i starts at ``origins[i]``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    extents: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Hashes are stable across blocks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(self.vocabulary)), np.uint64
        )


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Tokenize UTF-8 texts using ``CASE_SENSITIVE_TABLE`` or ``NORMALIZING_TABLE``."""
    translated = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(translated, np.uint8) != ord(" ")
    word_spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    encoded = build_binary_array(
        lengths_to_offsets(word_spans[:, 1] - word_spans[:, 0]),
        translated.translate(None, b" "),
    ).dictionary_encode()
    text_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
    bounds = np.searchsorted(word_spans.ravel(), text_offsets) // 2
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, bounds, word_spans, text_offsets
    )
