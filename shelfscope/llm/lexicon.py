"""A minimal acyclic finite-state transducer (FST) from words to token ids, memory-mapped from disk.

Each arc consumes one byte and emits the ids already determined by the prefix read so far. Emitting
outputs as early as possible lets words with a common suffix share states (Mihov and Maurel, "Direct
Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from shelfscope.llm.arrays import (
    unpack_binary_array,
    unpack_list_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

TokenIds = tuple[int, ...]

# End-of-word marker. Its arcs lead to the single accepting state.
END_SYMBOL = 256
N_SYMBOLS = 257


def compile_lexicon(entries: Mapping[bytes, TokenIds]) -> bytes:
    """Compile `entries` into an Arrow IPC file of arcs, sorted by state and symbol.

    The last state is the start state.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for symbol, group in groupby(words, lambda word: word[depth : depth + 1]):
            group_words = list(group)
            output_prefix = commonprefix([entries[word] for word in group_words])
            target = (
                build_state(group_words, depth + 1, len(output_prefix)) if symbol else 0
            )
            arcs.append(
                (symbol[0] if symbol else END_SYMBOL, target, output_prefix[n_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    entries = {b"": (), **entries}
    build_state(sorted(entries), 0, 0)
    table = pa.record_batch(
        {
            "key": [
                state * N_SYMBOLS + arc[0]
                for arcs, state in states.items()
                for arc in arcs
            ],
            "target": [arc[1] for arcs in states for arc in arcs],
            "ids": pa.array(
                [arc[2] for arcs in states for arc in arcs], pa.list_(pa.int32())
            ),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled FST. The file is memory-mapped, so all workers on a machine share its pages."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._ids = arcs["ids"]
        self.n_states = int(self._keys[-1]) // N_SYMBOLS + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Run a vectorized lookup, returning a mask of the accepted words and their token ids."""
        offsets, data = unpack_binary_array(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END_SYMBOL)
        starts = offsets[:-1] + np.arange(len(words))
        lengths = np.diff(offsets) + 1
        arc_path = np.full(len(symbols), -1)
        positions = starts
        states = np.full(len(words), self.n_states - 1)
        while len(positions):
            keys = states * N_SYMBOLS + symbols[positions]
            arcs = np.searchsorted(self._keys[:-1], keys)
            found = self._keys[arcs] == keys
            arc_path[positions[found]] = arcs[found]
            active = found & (symbols[positions] != END_SYMBOL)
            positions = positions[active] + 1
            states = self._targets[arcs[active]]

        accepted = arc_path[starts + lengths - 1] >= 0
        accepted_arcs = arc_path[concat_ranges(starts[accepted], lengths[accepted])]
        id_offsets, ids = unpack_list_array(self._ids.take(accepted_arcs))
        return accepted, to_list_array(
            id_offsets[lengths_to_offsets(lengths[accepted])], ids
        )
