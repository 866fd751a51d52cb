"""Vocabulary and merge rules of a byte-level BPE tokenizer, with vectorized batch encoding."""

from __future__ import annotations

import json
from array import array
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfscope.llm.arrays import (
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)

# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_NO_MERGE = np.iinfo(np.uint32).max
_NO_SYMBOL = -1
# Words longer than this many bytes are merged with a priority queue. Both paths give the same ids.
LONG_WORD_THRESHOLD = 256


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class MergeRules:
    """BPE vocabulary and merge rules loaded from a `tokenizer.json` file.

    `tokens` maps each token id to its bytes, and `specials` maps each added token to its id.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {id_: token for token, id_ in self.specials.items()}
        for token, id_ in vocab.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = bytes(map(_CHAR_TO_BYTE.get, token))
        self.tokens = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
        )

        raw_merges = spec["model"]["merges"]
        pairs = (pair.split() if isinstance(pair, str) else pair for pair in raw_merges)
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        self._pairs = pd.Index(left * len(self.tokens) + right)

        ranks = np.arange(len(merges))
        creation_ranks = np.full(len(self.tokens), -1)
        creation_ranks[self._merged] = ranks
        if (np.maximum(creation_ranks[left], creation_ranks[right]) > ranks).any():
            raise ValueError("a merge comes before one that makes its parts")

    def _ranks(
        self, ids: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the symbol at each position with the next symbol in its word."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        ranks = self._pairs.get_indexer(
            ids[positions] * len(self.tokens) + ids[next_positions]
        )
        can_merge = (
            (ranks >= 0)
            & (next_positions > positions)
            & (word_indices[positions] == word_indices[next_positions])
        )
        return np.where(can_merge, ranks, _NO_MERGE).astype(np.uint32)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_queued(self, symbols: np.ndarray) -> np.ndarray:
        """Encode one word using a linked list of symbols and a priority queue of pairs by rank.

        A merge only creates pairs with later ranks, so each rank is processed once.
        """
        pair_to_rank = self._rank_of
        vocab_size = len(self.tokens)
        length = len(symbols)
        ids = array("i", symbols.astype(np.intc).tobytes())
        prev_pos = array("i", range(-1, length))
        next_pos = array("i", range(1, length + 1))
        positions_by_rank, rank_heap = {}, []

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] == _NO_SYMBOL or next_pos[pos] == length:
                return None
            return pair_to_rank.get(ids[pos] * vocab_size + ids[next_pos[pos]])

        def enqueue_pair(pos: int) -> None:
            if (rank := get_rank(pos)) is None:
                return
            if rank not in positions_by_rank:
                positions_by_rank[rank] = array("i")
                heappush(rank_heap, rank)
            positions_by_rank[rank].append(pos)

        for pos in range(length):
            enqueue_pair(pos)
        while rank_heap:
            rank = heappop(rank_heap)
            merged_id = int(self._merged[rank])
            for pos in sorted(positions_by_rank.pop(rank)):
                if get_rank(pos) == rank:
                    removed_pos = next_pos[pos]
                    ids[pos], ids[removed_pos] = merged_id, _NO_SYMBOL
                    next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                        next_pos[removed_pos],
                        pos,
                    )
                    enqueue_pair(prev_pos[pos])
                    enqueue_pair(pos)
        token_ids = np.frombuffer(ids, np.intc)
        return token_ids[token_ids != _NO_SYMBOL]

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Each iteration applies every word's lowest-ranked merge from left to right. This rescans a
        word once per distinct merge, so long words are encoded separately first.
        """
        offsets, data = unpack_binary_array(words)
        ids = self._byte_ids[data]
        word_indices = parent_indices(offsets).astype(np.int32)
        output_ids = [ids[:0]]
        output_word_indices = [word_indices[:0]]
        is_long = np.diff(offsets) > LONG_WORD_THRESHOLD
        for word_index in np.flatnonzero(is_long):
            output_ids.append(
                self._merge_queued(ids[offsets[word_index] : offsets[word_index + 1]])
            )
            output_word_indices.append(
                np.full(len(output_ids[-1]), word_index, np.int32)
            )
        in_short_word = ~is_long[word_indices]
        ids = ids[in_short_word]
        word_indices = word_indices[in_short_word]

        ranks = self._ranks(ids, word_indices, np.arange(len(ids)))
        while len(ids):
            word_offsets = run_offsets(word_indices)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~active)
            output_ids.append(ids[finished])
            output_word_indices.append(word_indices[finished])

            positions = np.flatnonzero((ranks == min_ranks) & active)
            # Pairs overlap within a run of identical symbols, so merge only every other pair.
            run_start = np.maximum.accumulate(
                positions * (np.diff(positions, prepend=-2) != 1)
            )
            positions = positions[(positions - run_start) & 1 == 0]
            ids[positions] = self._merged[ranks[positions]]
            active[positions + 1] = False

            remaining = np.flatnonzero(active)
            ids = ids[remaining]
            word_indices = word_indices[remaining]
            ranks = ranks[remaining]
            merged_positions = np.searchsorted(remaining, positions)
            stale_positions = np.concatenate(
                [merged_positions, merged_positions[merged_positions > 0] - 1]
            )
            ranks[stale_positions] = self._ranks(ids, word_indices, stale_positions)

        word_indices = np.concatenate(output_word_indices)
        ids = np.concatenate(output_ids)[
            np.argsort(word_indices, kind="stable")
        ].astype(np.int32)
        return to_list_array(
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))), ids
        )
