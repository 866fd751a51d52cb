"""Tokenize a batch of texts and dictionary-encode it so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfscope.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on runs of ASCII whitespace. Null or blank texts produce no tokens."""
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        lengths = words.value_lengths().fill_null(0).to_numpy()
        return cls.numbered(words.flatten(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each distinct word. Hashes are stable across batches."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
