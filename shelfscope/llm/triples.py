"""An exact inverted index of word trigrams for measuring lexical overlap between passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfscope.llm.arrays import (
    chain_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sliding_reduce,
)
from shelfscope.llm.latent import PASSAGE_WORDS, Passages

TRIGRAM_SIZE = 3
# A prefilter on this many leading hash bits rejects most trigrams without a binary search.
_FILTER_HASH_BITS = 20
# Passage pairs counted per chunk, to bound memory for trigrams that occur in many passages.
_PAIRS_AT_ONCE = 1 << 21


def _hashes(passages: Passages, ngram_size: int) -> np.ndarray:
    terms = passages.terms.astype(np.uint64)
    return sliding_reduce(chain_hashes(terms, terms), ngram_size, chain_hashes)


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_HASH_BITS)).view(np.int64)


def _get_passage_ngrams(
    passages: Passages, positions: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (passage index, index into sorted `positions`) for each n-gram a passage contains."""
    ends = np.minimum(
        passages.starts + PASSAGE_WORDS, passages.offsets[passages.owners + 1]
    )
    first_indices = np.searchsorted(positions, passages.starts)
    counts = np.maximum(
        np.searchsorted(positions, ends - ngram_size, "right") - first_indices, 0
    )
    return parent_indices(lengths_to_offsets(counts)), concat_ranges(
        first_indices, counts
    )


class TrigramIndex:
    """Inverted index from each word trigram to the passages that contain it.

    Texts shorter than a trigram need a separate index with `ngram_size` set to their length. That
    index covers only texts of exactly that length.
    """

    def __init__(self, passages: Passages, ngram_size: int = TRIGRAM_SIZE):
        hashes = _hashes(passages, ngram_size)
        short_text_starts = passages.offsets[:-1][
            np.diff(passages.offsets) == ngram_size
        ]
        starts = (
            np.arange(len(hashes)) if ngram_size == TRIGRAM_SIZE else short_text_starts
        )
        passage_ids, indices = _get_passage_ngrams(passages, starts, ngram_size)
        positions = starts[indices]
        self._n_passages = len(passages)
        self._width = ngram_size
        self._hashes, ngram_ids = np.unique(hashes[positions], return_inverse=True)
        postings = np.unique(ngram_ids << 32 | passage_ids)
        self._offsets = run_offsets(postings >> 32)
        self._holders = postings & 0xFFFFFFFF
        self._sieve = np.zeros(1 << _FILTER_HASH_BITS, bool)
        self._sieve[_hash_to_slots(self._hashes)] = True

    def _known_triples(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return (passage index, n-gram id) for each n-gram of `passages` found in the index."""
        hashes = _hashes(passages, self._width)
        positions = np.flatnonzero(self._sieve[_hash_to_slots(hashes)])
        ngram_ids = np.searchsorted(self._hashes, hashes[positions], "right") - 1
        is_indexed = self._hashes[ngram_ids] == hashes[positions]
        rows, indices = _get_passage_ngrams(
            passages, positions[is_indexed], self._width
        )
        return rows, ngram_ids[is_indexed][indices]

    def shared(self, passages: Passages, block_size: int) -> Iterator[np.ndarray]:
        """Count each passage's n-grams in each indexed one, yielding `block_size` rows at once."""
        rows, ngram_ids = self._known_triples(passages)
        starts = self._offsets[ngram_ids]
        lengths = self._offsets[ngram_ids + 1] - starts
        chunk_size = max(_PAIRS_AT_ONCE // lengths.max(initial=1), 1)
        for block_start in range(0, len(passages), block_size):
            counts = np.zeros(
                (min(block_size, len(passages) - block_start), self._n_passages),
                np.uint8,
            )
            low, high = np.searchsorted(rows, [block_start, block_start + block_size])
            for chunk_start in range(low, high, chunk_size):
                chunk = slice(chunk_start, min(chunk_start + chunk_size, high))
                flat_indices = np.repeat(
                    (rows[chunk] - block_start) * self._n_passages, lengths[chunk]
                )
                flat_indices += self._holders[
                    concat_ranges(starts[chunk], lengths[chunk])
                ]
                np.add.at(counts.ravel(), flat_indices, np.uint8(1))
            yield counts
