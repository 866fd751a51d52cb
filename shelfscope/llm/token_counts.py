"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi pass
tracks only the best score and its token count, so it needs no lattice or backtracking.

Edge cases follow the tokenizer's rules. Score ties go to the path with the longest final piece.
An out-of-vocabulary character scores the minimum piece score minus 10. A run of such characters
counts as one unknown token, or as one token per byte if the vocabulary supports byte fallback.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfscope.llm.workers import with_computed_columns

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
WORD_CACHE_SIZE = 1 << 18

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")


@dataclass
class UnigramModel:
    """Scored vocabulary pieces. `normalize` preprocesses text, e.g. spaces to `SPACE_MARKER`."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = str

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the pieces, scores and normaliser of a SentencePiece file as a unigram model."""
        model = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model.normalize)

    def __reduce__(self):
        """Pickle without cached state, so each worker builds its own automaton and word cache."""
        return type(self), (self.scores, self.byte_fallback, self.normalize)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _words_are_independent(self) -> bool:
        """True if no token can cross a word boundary."""
        has_inner_spaces = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores
        )
        return SPACE_MARKER in self.scores and not has_inner_spaces

    @cached_property
    def _count_word(self) -> Callable[[str], int]:
        return lru_cache(WORD_CACHE_SIZE)(self._viterbi)

    def _viterbi(self, text: str) -> int:
        """Return the best path's token count. Matches arrive by end position, longest first."""
        best_scores, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        finalized_pos, unknown_end = 0, None

        def score_unknown_chars(start: int, end: int) -> None:
            nonlocal unknown_end
            for pos in range(start, end):
                score = best_scores[pos] + self._unknown_score
                if score > best_scores[pos + 1]:
                    follows_unknown = unknown_end == pos
                    n_new = (
                        len(text[pos].encode())
                        if self.byte_fallback
                        else int(not follows_unknown)
                    )
                    unknown_end = pos + 1
                    best_scores[unknown_end], counts[unknown_end] = (
                        score,
                        counts[pos] + n_new,
                    )

        for last_pos, (length, score) in self._automaton.iter(text):
            if finalized_pos < last_pos:
                score_unknown_chars(finalized_pos, last_pos)
            end = last_pos + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
            finalized_pos = end if length == 1 else last_pos
        score_unknown_chars(finalized_pos, len(text))
        return counts[-1]

    def count(self, text: str | None) -> int:
        normalized = self.normalize(text) if text else ""
        if self._words_are_independent:
            return sum(map(self._count_word, _WORD_PATTERN.findall(normalized)))
        return self._viterbi(normalized)


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace `n_tokens`, the token count of `text`, without a shuffle.

    A null or empty text has zero tokens. All rows are preserved. Scores are summed in double
    precision to match the tokenizers library. Texts are never truncated, and empty input produces
    empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch(texts: pa.Array):
        return [[broadcast_model.value.count(text) for text in texts.to_pylist()]]

    return with_computed_columns(docs, ["text"], count_batch, "n_tokens long")
