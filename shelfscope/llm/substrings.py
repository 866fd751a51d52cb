"""Exact substring deduplication using a prefix-partitioned, word-level suffix tree.

The full tree is never materialized. Each suffix is assigned a variable-length prefix, the prefixes
are bucketed into groups that fit in task memory, and each task builds the subtrees for its group.

- A prefix ends at the suffix's minimizer: the 5-gram with the lowest hash in its first `min_words`
  words. Suffixes that share those words therefore share a prefix, so no node at that depth is
  split across groups.
- The minimizer (the `ending` column) is the partition key. Adjacent suffixes usually share a
  minimizer, so they are shuffled together as one text *segment*. This shuffles about 3 times the
  corpus size, compared with `min_words` times for one copy per suffix.
- A key with too many suffixes for one group is *skewed*. Its prefixes are extended to the full
  depth, which spreads them across all groups, and its segments and suffixes are deduplicated.

Hashes are only used for partitioning. The subtrees compare actual words, so the result is exact.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    chain_hashes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sliding_reduce,
    window_starts,
)
from shelfscope.llm.frames import (
    Steps,
    hash_bucket,
    materialize,
    text_key,
    join_on_text_key,
)
from shelfscope.llm.words import TokenizedTexts
from shelfscope.llm.workers import map_batches, map_groups, with_computed_columns
from shelfscope.operators.joins import union_all

PARTITION_KEY_WORDS = 5
# A run is `n_suffixes` consecutive suffixes of the text `key`, beginning at word index `start`.
_RUN_SCHEMA = "key binary, start int, n_suffixes int"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, ending long, text string"


def _join_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the words in each [start, end) range as a space-separated string."""
    all_words = to_list_array([0, len(words.codes)], words.vocabulary.take(words.codes))
    joined = pc.binary_join(all_words, " ")[0].as_buffer().to_pybytes()
    byte_offsets = lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes] + 1
    )
    spans = zip(byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist())
    return pa.array([joined[start:end] for start, end in spans], pa.binary()).view(
        pa.string()
    )


def _split_into_segments(
    depth: int, ending_words: int, keys: pa.Array, origins: pa.Array, texts: pa.Array
):
    """Split texts into segments, one per run of consecutive suffixes with the same minimizer."""
    words = TokenizedTexts.split(texts)
    ngram_hashes = sliding_reduce(
        words.vocabulary_hashes()[words.codes], ending_words, chain_hashes
    )
    offsets, suffixes = window_starts(words.offsets, depth)
    minimizers = sliding_reduce(ngram_hashes, depth - ending_words + 1, np.minimum)[
        suffixes
    ]
    suffix_rows = parent_indices(offsets)
    runs = run_offsets(suffix_rows, minimizers)
    run_rows = suffix_rows[runs[:-1]]
    run_starts = suffixes[runs[:-1]]
    n_suffixes = np.diff(runs)
    return [
        keys.take(run_rows),
        origins.to_numpy()[run_rows] + run_starts - words.offsets[run_rows],
        n_suffixes,
        minimizers[runs[:-1]].view(np.int64),
        _join_word_ranges(words, run_starts, run_starts + n_suffixes + depth - 1),
    ]


def find_repeated_suffixes(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first `depth` symbols with another of the `suffixes`.

    Builds the suffix tree top-down. Each level partitions the leaves of every node by their next
    symbol. Children with a single leaf are pruned, and the rest become the nodes of the next level
    (Giegerich et al., "Efficient Implementation of Lazy Suffix Trees", 2003).
    """
    nodes = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        edges = nodes << 32 | symbols[suffixes + level]
        order = np.argsort(
            edges, kind="stable" if level > PARTITION_KEY_WORDS else "quicksort"
        )
        n_leaves = np.diff(run_offsets(edges[order]))
        is_internal = n_leaves > 1
        suffixes = suffixes[order[np.repeat(is_internal, n_leaves)]]
        nodes = np.repeat(np.flatnonzero(is_internal), n_leaves[is_internal])
    return np.sort(suffixes)


def _find_repeated_runs(depth: int, pieces: pa.RecordBatch):
    """Return the runs of suffixes whose first `depth` words repeat within a group of segments."""
    words = TokenizedTexts.split(pieces["text"])
    leaves = find_repeated_suffixes(
        words.codes, window_starts(words.offsets, depth)[1], depth
    )
    leaf_rows = np.searchsorted(words.offsets, leaves, "right") - 1
    runs = run_offsets(leaf_rows, leaves - np.arange(len(leaves)))
    run_rows = leaf_rows[runs[:-1]]
    run_starts = leaves[runs[:-1]]
    start = pieces["start"].to_numpy()[run_rows] + run_starts - words.offsets[run_rows]
    return [pieces["key"].take(run_rows), start, np.diff(runs)]


def _fold(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate segments by text, returning the runs of all duplicates and the distinct segments.

    Identical segments follow the same paths in the tree, so one representative is enough.
    """
    representative = F.min(F.struct("key", "start", "n_suffixes", "ending")).alias(
        "first"
    )
    distinct = materialize(
        pieces.groupBy("text").agg(F.count("*").alias("n_copies"), representative)
    )
    duplicates = pieces.join(distinct.filter("n_copies > 1"), "text", "left_semi")
    return materialize(duplicates.drop("ending", "text")), distinct.select(
        "first.*", "text"
    )


def _extend_prefixes(
    skewed_segments: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Re-key skewed segments by full-depth prefix; return duplicate runs and distinct suffixes."""
    duplicate_segments, segments = _fold(skewed_segments)
    texts = segments.select("key", "start", "text")
    duplicate_suffixes, suffixes = _fold(
        materialize(
            map_batches(
                texts, partial(_split_into_segments, depth, depth), _SEGMENT_SCHEMA
            )
        )
    )
    return duplicate_segments.unionByName(duplicate_suffixes), suffixes


def _merge_overlapping_runs(runs: DataFrame, depth: int) -> DataFrame:
    """Merge each text's overlapping runs, deduplicating them first to avoid hot keys."""
    spans = runs.groupBy("key", "start").agg(
        (F.col("start") + F.max("n_suffixes") + depth - 1).alias("end")
    )
    window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("opens").over(window))
        .groupBy("key", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats"))
    )


def find_repeats(
    docs: DataFrame, min_words: int = 35, group_suffixes: int = 200_000, waves: int = 3
) -> DataFrame:
    """Return `key` and `repeats` (maximal spans of repeated words) for each text with repeats.

    Each group holds about `group_suffixes` suffixes. Groups are processed in `waves` passes, so
    shuffle files hold only one pass's segments at a time. Neither setting affects the result.
    """
    steps = Steps()
    texts = docs.select(text_key().alias("key"), F.lit(0).alias("start"), "text")
    segments, segment_metrics = steps.save(
        map_batches(
            texts,
            partial(
                _split_into_segments, min_words, min(PARTITION_KEY_WORDS, min_words)
            ),
            _SEGMENT_SCHEMA,
        ),
        n_suffixes=F.sum("n_suffixes"),
    )
    skewed_keys, skew_metrics = Steps().save(
        segments.groupBy("ending")
        .agg(F.sum("n_suffixes").alias("load"))
        .filter(F.col("load") > group_suffixes // 2)
        .select("ending"),
        n_endings=F.count("*"),
    )
    runs = []
    if skew_metrics["n_endings"]:
        duplicate_runs, extended = _extend_prefixes(
            segments.join(skewed_keys, "ending", "left_semi"), min_words
        )
        segments = segments.join(skewed_keys, "ending", "left_anti").unionByName(
            extended
        )
        runs.append(duplicate_runs)

    n_groups = math.ceil((segment_metrics["n_suffixes"] or 1) / group_suffixes)
    bucketed = segments.withColumn("group", hash_bucket(n_groups, "ending")).drop(
        "ending"
    )
    for wave in range(min(waves, n_groups)):
        wave_segments = bucketed.filter(F.col("group") % waves == wave)
        runs.append(
            materialize(
                map_groups(
                    wave_segments,
                    ["group"],
                    partial(_find_repeated_runs, min_words),
                    _RUN_SCHEMA,
                )
            )
        )
    return steps.save(_merge_overlapping_runs(union_all(runs), min_words))[0]


def _strip_repeated_spans(texts: pa.Array, repeats: pa.ListArray):
    words = TokenizedTexts.split(texts)
    starts, ends = (field.to_numpy() for field in repeats.flatten().flatten())
    text_starts = np.repeat(words.offsets[:-1], repeats.value_lengths().to_numpy())
    keep_mask = np.ones(len(words.codes), bool)
    keep_mask[concat_ranges(text_starts + starts, ends - starts)] = False
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    kept_text = pc.binary_join(
        to_list_array(offsets, words.vocabulary.take(words.codes[keep_mask])), " "
    )
    return [words.lengths, words.lengths - np.diff(offsets), kept_text]


def remove_repeats(
    docs: DataFrame, min_words: int = 35, **tuning_options: int
) -> DataFrame:
    """Remove every `min_words`-word sequence in `text` that occurs more than once in the corpus.

    Adds or replaces `repeats` (spans of word indices, end-exclusive), `n_words`, `n_removed` and
    `kept_text` (the remaining words joined by single spaces). Words are split on ASCII whitespace
    and compared without normalisation. `tuning_options` are passed to `find_repeats`.

    All occurrences are removed, including those within a single text, and duplicate rows count as
    repeats of each other. A null text has zero words. All rows are preserved and ids are ignored.
    Texts are never truncated, and empty input produces empty output.
    """
    docs_with_repeats = join_on_text_key(
        docs, find_repeats(docs, min_words, **tuning_options)
    )
    return with_computed_columns(
        docs_with_repeats.withColumn("repeats", F.coalesce("repeats", F.array())),
        ["text", "repeats"],
        _strip_repeated_spans,
        "n_words long, n_removed long, kept_text string",
    )
