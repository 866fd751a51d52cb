"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

This is a vectorized, batch-at-a-time equivalent of the standard byte-level pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from shelfscope.llm.arrays import unpack_binary_array
from shelfscope.llm.words import TokenizedTexts

LETTER, NUMBER, SYMBOL, BLANK = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


@cache
def _character_kind(character: str) -> int:
    """Classify a character using `tokenizers`, as Unicode versions differ on thousands of letters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for kind, sample in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return kind
    return BLANK


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of UTF-8 text."""
    ascii_kinds = bytes(_character_kind(chr(code % 128)) for code in range(256))
    kinds = np.frombuffer(bytearray(data).translate(ascii_kinds), np.uint8)
    multibyte_idx = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[multibyte_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_codes, inverse = np.unique(code_points, return_inverse=True)
    multibyte_kinds = np.array(
        [_character_kind(chr(code)) for code in unique_codes], np.uint8
    )
    kinds[multibyte_idx] = multibyte_kinds[inverse][
        np.cumsum(data[multibyte_idx] >= 0xC0) - 1
    ]
    return kinds


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    content = data.tobytes()
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_ranges = pairwise(offsets) if present_tokens else ()
    return [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(content, start, end)
    ]


def _mark_whitespace_boundaries(
    boundaries: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    hard_boundaries: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching it to the word if a space."""
    last_idx = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    boundaries[last_idx + 1] = data[last_idx] != ord(" ")
    while (is_continuation := data[last_idx] & 0xC0 == 0x80).any():
        last_idx -= is_continuation
    boundaries[last_idx] = True


def _mark_contraction_boundaries(
    boundaries: np.ndarray, data: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    """Make each contraction a single pre-token when its apostrophe starts at a boundary."""
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes[apostrophes + len(contraction) <= len(data)]
        for i in range(1, len(contraction)):
            starts = starts[
                (data[starts + i] == contraction[i]) & ~hard_boundaries[starts + i]
            ]
        boundaries[starts + 1] = False
        boundaries[starts + len(contraction)] = True


def split_pretokens(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> TokenizedTexts:
    """Split each text into pre-tokens, as bytes. A special token is always a single pre-token."""
    offsets, data = unpack_binary_array(texts)
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[
        np.array(special_spans, np.int64).ravel()
    ] = True

    kinds = _byte_kinds(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= kinds[1:] != kinds[:-1]
    _mark_whitespace_boundaries(boundaries, data, kinds == BLANK, hard_boundaries)
    _mark_contraction_boundaries(boundaries, data, hard_boundaries)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False

    pretoken_offsets = np.flatnonzero(boundaries)
    buffers = [
        None,
        pa.py_buffer(pretoken_offsets.astype(np.int32)),
        pa.py_buffer(data),
    ]
    pretokens = pa.Array.from_buffers(pa.binary(), len(pretoken_offsets) - 1, buffers)
    return TokenizedTexts.numbered(
        pretokens, np.searchsorted(pretoken_offsets, offsets)
    )
