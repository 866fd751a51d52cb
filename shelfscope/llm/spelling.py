"""Group the spelling variants in a corpus using blocked Gram matrices.

Two words are *neighbours* if their edit distance is one (an insertion, deletion or substitution).
Their letter count vectors then have a squared distance of at most two, and their lengths differ by
at most one. Words of each length therefore form a block with those one letter shorter. A matrix
product gives all squared distances in a block, and candidate pairs are verified letter by letter.

A large vocabulary has too many words of one length for an all-pairs comparison. Neighbours match
on both sides of the edit, so an oversized block can be split without losing pairs: once keyed on
the left half of its words, for edits in the right half, and once the other way round. This repeats
until every block is small. A pair is emitted only by the block whose edit range contains the first
position at which the words differ, so it appears exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import run_offsets
from shelfscope.llm.frames import Steps, materialize
from shelfscope.llm.workers import map_sorted_groups
from shelfscope.operators.joins import union_all

LATIN_LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
BLOCK_WORDS = 2048

# A substitution decrements one letter count and increments another.
_MAX_DISTANCE = 2
# Larger alphabets share count buckets. Collisions cannot push neighbours beyond _MAX_DISTANCE.
_MAX_LETTERS = 128
_DISTANCE_BATCH_ROWS = 128
_MAX_BATCH_LETTERS = 1 << 22


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least `min_length` letters in `text`.

    `letters` is the body of a regex character class, and only A to Z are lowercased. Null or empty
    texts produce no rows, long texts are not truncated, and other columns are ignored.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), 0)
    token = F.col("run")
    lowercased = F.when(
        token.rlike("[A-Z]"), F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    exploded = docs.select("doc_id", F.explode(tokens).alias("run"))
    return exploded.select("doc_id", lowercased.otherwise(token).alias("word"))


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 3
) -> DataFrame:
    """Return (word, n) for words meeting `min_length` and `min_count`. Duplicate rows count."""
    counts = words.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return counts.filter(F.col("n") >= max(min_count, 1))


def find_candidate_pairs(
    counts: np.ndarray, block_ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row pairs that share a block and have a squared distance of at most two.

    Appending the squared norm and a 1 to each row lets one product compute |a|² - 2 a·b + |b|².
    """
    sq_norms = np.einsum("ij,ij->i", counts, counts)[:, None]
    ones = np.ones_like(sq_norms)
    exact_dtype = np.float32 if 4 * sq_norms.max() < 2**24 else np.float64
    rows = np.hstack([counts, sq_norms, ones]).astype(exact_dtype)
    columns = np.hstack([-2 * counts, ones, sq_norms]).astype(exact_dtype)
    for start in range(0, len(rows), _DISTANCE_BATCH_ROWS):
        batch_slice = slice(start, start + _DISTANCE_BATCH_ROWS)
        distances = rows[batch_slice] @ columns[start : block_ends[batch_slice][-1]].T
        candidates = np.flatnonzero(distances <= _MAX_DISTANCE)
        pairs = start + np.stack(np.divmod(candidates, distances.shape[1]))
        yield pairs[:, (pairs[0] < pairs[1]) & (pairs[1] < block_ends[pairs[0]])]


class _EncodedWords:
    """Words of `length` or `length - 1` letters, encoded as zero-padded rows of letter ids."""

    def __init__(self, words: pa.Array, length: int):
        code_points = (
            np.array(words.to_pylist(), f"U{length}")
            .view(np.uint32)
            .reshape(-1, length)
        )
        letter_ids = np.cumsum(np.bincount(code_points.ravel()) > 0)
        self._is_short = is_short = pc.utf8_length(words).to_numpy() < length
        self._flush_left = letter_ids.astype(np.min_scalar_type(letter_ids[-1]))[
            code_points
        ]
        self._flush_left[is_short, -1] = 0
        self._flush_right = self._flush_left.copy()
        self._flush_right[is_short] = np.roll(self._flush_left[is_short], 1, axis=1)

    def letter_counts(self) -> np.ndarray:
        letters = self._flush_left
        width = min(int(letters.max()), _MAX_LETTERS)
        bins = width * np.arange(len(letters))[:, None] + letters % width
        return np.bincount(bins[letters > 0], minlength=width * len(letters)).reshape(
            -1, width
        )

    def edit_places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first mismatch index per pair of distinct words, or -1 if not neighbours."""
        first = (self._flush_left[left] != self._flush_left[right]).argmax(1)
        reversed_mismatches = (self._flush_right[left] != self._flush_right[right])[
            :, ::-1
        ]
        last = reversed_mismatches.shape[1] - 1 - reversed_mismatches.argmax(1)
        # Pairs of two short words are compared in the block for their own length.
        return np.where(
            (last <= first) & ~(self._is_short[left] & self._is_short[right]), first, -1
        )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, blocks: np.ndarray
) -> Iterator[list[pa.Array]]:
    lengths = batch["length"].to_numpy()
    block_ends = np.repeat(blocks[1:], np.diff(blocks))
    for first, last in pairwise(run_offsets(lengths)):
        rows, chunk_size = batch[first:last], max(
            _MAX_BATCH_LETTERS // lengths[first], 1
        )
        encoded = _EncodedWords(rows["word"], lengths[first])
        start = rows["start"].to_numpy()
        end = rows["end"].to_numpy()
        for pairs in find_candidate_pairs(
            encoded.letter_counts(), block_ends[first:last] - first
        ):
            for offset in range(0, pairs.shape[1], chunk_size):
                left, right = pairs[:, offset : offset + chunk_size]
                edit_position = encoded.edit_places(left, right)
                in_range = (start[left] <= edit_position) & (edit_position < end[left])
                yield [
                    rows[name].take(idx[in_range])
                    for idx in (left, right)
                    for name in ("word", "n")
                ]


def _split_blocks(members: DataFrame) -> DataFrame:
    """Explode each row into two, one for each half of its edit range."""
    start, end = F.col("start"), F.col("end")
    middle = F.shiftright(start + end, 1)
    halves = F.array(
        F.struct(start, middle.alias("end")), F.struct(middle.alias("start"), end)
    )
    return members.select("word", "n", "length", F.inline(halves))


def _assign_blocks(words: DataFrame, max_block_size: int) -> DataFrame:
    """Return one row per word and block. A block covers edits in [start, end) for one `length`."""
    word_length = F.length("word")
    start = F.col("start")
    end = F.col("end")
    prefix = F.left("word", start)
    suffix = F.right("word", F.col("length") - end)
    members = words.withColumn(
        "length", F.explode(F.array(word_length, word_length + 1))
    )
    members = members.withColumns({"start": F.lit(0), "end": F.col("length")})
    final_blocks = []
    while True:
        members = members.withColumn(
            "block", F.xxhash64("length", start, end, prefix, suffix)
        )
        sizes = (
            members.filter(end - start > 1)
            .groupBy("block")
            .agg(F.count("*").alias("crowd"))
        )
        oversized, metrics = Steps().save(
            sizes.filter(F.col("crowd") > max_block_size), n=F.count("*")
        )
        if not metrics["n"]:
            return union_all([*final_blocks, members])
        flagged = materialize(members.join(oversized, "block", "left"))
        final_blocks.append(flagged.filter(F.isnull("crowd")).drop("crowd"))
        members = _split_blocks(flagged.filter(F.isnotnull("crowd")))


def find_similar_word_pairs(
    words: DataFrame, max_block_size: int = BLOCK_WORDS
) -> DataFrame:
    """Return (word, n, other, other_n) once for each pair of words at edit distance one.

    `words` must be a materialized table of distinct (word, n). Blocks larger than `max_block_size`
    are split, which does not affect the result.
    """
    members = _assign_blocks(
        words.select("word", "n").filter(F.col("word") != ""), max_block_size
    )
    schema = "word string, n long, other string, other_n long"
    return map_sorted_groups(
        members, ["length", "start", "end", "block"], _verify_candidate_pairs, schema
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find each word's root by pointer jumping. `n` grows along a chain, so there are no cycles."""
    steps, has_form = Steps(), F.isnotnull("form")
    resolved = forms.withColumns(
        {"root": F.coalesce("form", "word"), "moved": has_form}
    )
    while True:
        resolved, metrics = steps.save(resolved, n_moved=F.count_if("moved"))
        if not metrics["n_moved"]:
            return resolved
        next_roots = (
            resolved.filter(has_form).select("word", "root").toDF("root", "further")
        )
        updates = {
            "root": F.coalesce("further", "root"),
            "moved": F.isnotnull("further"),
        }
        resolved = (
            resolved.join(next_roots, "root", "left")
            .withColumns(updates)
            .drop("further")
        )


def group_variants(
    counts: DataFrame, min_ratio: float = 2, max_block_size: int = BLOCK_WORDS
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each word in `counts` (word, n).

    A word's `form` is the most frequent of its `n_near` neighbours, with ties broken by code-point
    order, provided it is at least `min_ratio` times as frequent as the word. Otherwise `form` and
    `form_n` are null. `root` is the last word in the chain of forms.

    Counts for the same word are summed. Null and empty words, words without a positive total and
    other columns are ignored, and empty input gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    totals = (
        counts.filter(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))
    )
    words = materialize(totals.filter("n > 0"))

    def make_directed_pair(word_col: str, other_col: str, other_n_col: str):
        candidate = F.struct(
            (-F.col(other_n_col)).alias("minus_n"), F.col(other_col).alias("word")
        )
        return F.struct(F.col(word_col).alias("word"), candidate.alias("rival"))

    directed_pairs = F.array(
        make_directed_pair("word", "other", "other_n"),
        make_directed_pair("other", "word", "n"),
    )
    neighbours = (
        find_similar_word_pairs(words, max_block_size)
        .select(F.inline(directed_pairs))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("rival").alias("best"))
    )
    best_n = -F.col("best.minus_n")
    meets_min_ratio = best_n >= min_ratio * F.col("n")
    forms = words.join(neighbours, "word", "left").select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(meets_min_ratio, F.col("best.word")).alias("form"),
        F.when(meets_min_ratio, best_n).alias("form_n"),
    )
    return _resolve_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
