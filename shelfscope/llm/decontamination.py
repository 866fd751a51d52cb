"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Each corpus passage is compared with the benchmark passages by cosine similarity in a latent space.
Surrounding text can dilute the similarity of a short item, so passages that share a few word
trigrams are also candidates. A verbatim copy is always a candidate, regardless of benchmark size.

Around each candidate passage, the window that best covers the item is then verified. It is a *copy*
if their longest common subsequence (LCS) spans most of the item, and a *paraphrase* if the LCS is
shorter but the item's answer is also present. Both require half of the item's words by IDF weight,
so scattered common words never match. Otherwise, a long n-gram shared with the item is a *quote*,
however small a fraction of the item it is. Items too short for these checks to rule out a chance
match must appear in full.

The corpus is tokenised once, and a single latent space is fitted to it and the full benchmark. Only
the search runs per shard, over the stored terms, so shard size does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from shelfscope.llm.frames import (
    Steps,
    hash_bucket,
    materialize,
    text_key,
    join_on_text_key,
)
from shelfscope.llm.latent import (
    OTHER,
    PACKED_SCHEMA,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from shelfscope.llm.triples import TRIGRAM_SIZE, TrigramIndex
from shelfscope.llm.words import TokenizedTexts
from shelfscope.llm.workers import map_batches, map_partitions
from shelfscope.operators.joins import union_all

_MATCH_SCHEMA = "key binary, item_id long, kind string, cosine double, lcs_share double"
# Number of corpus passages scored against the benchmark in one matrix multiplication.
_PASSAGES_PER_BLOCK = 1024
# The benchmark vocabulary is broadcast, so its size is capped.
MAX_VOCABULARY_BYTES = 64 << 20

# Matches a character of a script written without spaces; word length in these is approximate.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_CHARACTERS_PER_WORD = 3
# Apostrophes and invisible characters do not split words. Any other non-alphanumeric character is
# a separator, as is a line break or tab escaped in JSON or source code.
_INTRA_WORD_PATTERN = r"['’\p{Cf}]+"
_WORD_SEPARATOR_PATTERN = r"\\[nrt]|[^\pL\pN\pM]"


@dataclass(frozen=True)
class RetrievalSettings:
    """Latent space parameters, match thresholds and benchmark shard size.

    Shares are fractions of the item's words. An item with no answer uses its last `closing_words`
    words instead. A run of `quote_words` consecutive item words matches regardless of its share.
    Items shorter than `min_common_words` words must match in full. Words beyond `max_columns` share
    TF-IDF matrix columns. Together with `shard_characters`, this bounds the broadcast size.
    """

    rank: int = 256
    svd_passes: int = 2
    min_cosine: float = 0.45
    min_coverage: float = 0.5
    min_common_words: int = 6
    copy_share: float = 0.6
    paraphrase_share: float = 0.3
    closing_words: int = 3
    shard_characters: int = 500_000
    quote_words: int = 13
    max_columns: int = 32_768


def _segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Pad unspaced-script characters with spaces. All of them take at least three UTF-8 bytes."""
    offsets, data = unpack_binary_array(texts)
    has_wide_chars = np.diff(np.searchsorted(np.flatnonzero(data >= 0xE0), offsets)) > 0
    if not has_wide_chars.any():
        return texts
    segmented = pc.replace_substring_regex(
        texts.filter(has_wide_chars), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return pc.replace_with_mask(texts, pa.array(has_wide_chars), segmented)


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise into lowercase words, processing each distinct ASCII-whitespace chunk only once."""
    chunks = TokenizedTexts.split(_segment_unspaced_scripts(texts))
    lowercased = pc.utf8_lower(chunks.vocabulary)
    needs_cleaning = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleaning), _INTRA_WORD_PATTERN, ""
    )
    cleaned = pc.replace_substring_regex(cleaned, _WORD_SEPARATOR_PATTERN, " ")
    words = TokenizedTexts.split(
        pc.replace_with_mask(lowercased, needs_cleaning, cleaned)
    )
    lengths = words.lengths[chunks.codes]
    codes = words.codes[concat_ranges(words.offsets[chunks.codes], lengths)]
    return TokenizedTexts(
        words.vocabulary, codes, lengths_to_offsets(lengths)[chunks.offsets]
    )


def _encode_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.ListArray:
    words = _tokenize_words(texts)
    term_ids = pc.index_in(words.vocabulary, vocabulary).fill_null(OTHER).to_numpy()
    return to_list_array(words.offsets, term_ids[words.codes])


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length (bit-parallel; Crochemore et al., 2001)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    full_mask = unmatched = (1 << len(left)) - 1
    for term in right:
        if matched := unmatched & position_masks.get(term, 0):
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


def _ngrams(terms: Sequence[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)))


class _BenchmarkItem:
    """A benchmark item encoded as term ids, with a normalised IDF weight per distinct term.

    `grain` is the number of terms per word, which is greater than one for unspaced scripts.
    """

    def __init__(
        self,
        item_id: int,
        terms: list[int],
        answer: list[int],
        terms_per_word: float,
        idf: np.ndarray,
    ):
        self.item_id = item_id
        self.terms = terms
        self.answer = answer
        self.grain = terms_per_word
        distinct_terms = sorted(set(terms))
        term_idf = idf.take(distinct_terms, mode="wrap")
        self.weights = dict(zip(distinct_terms, (term_idf / term_idf.sum()).tolist()))

    def coverage(self, terms: Sequence[int]) -> float:
        return sum(map(self.weights.get, self.weights.keys() & terms))

    def best_stretch(self, region: list[int]) -> list[int]:
        """Return the window, 1.5 times the item's length, with the highest IDF coverage."""
        window_size = len(self.terms) * 3 // 2
        term_counts = dict.fromkeys(self.weights, 0)
        coverage, best_coverage, best_end = 0.0, 0.0, 0
        for end, term in enumerate(region, 1):
            if (
                end > window_size
                and (evicted := region[end - window_size - 1]) in term_counts
            ):
                term_counts[evicted] -= 1
                coverage -= self.weights[evicted] * (term_counts[evicted] == 0)
            if term in term_counts:
                term_counts[term] += 1
                coverage += self.weights[term] * (term_counts[term] == 1)
                if coverage >= best_coverage - 1e-9:
                    best_coverage, best_end = coverage, end
        return region[max(best_end - window_size, 0) : best_end]

    def is_answered_in(self, region: list[int]) -> bool:
        answer_length = len(self.answer)
        return any(
            region[start : start + answer_length] == self.answer
            for start in range(len(region))
        )

    def is_quoted_in(self, region: list[int], ngram_size: int) -> bool:
        # Cheap pre-filter: few regions have this many consecutive item terms, in any order.
        if b"\1" * ngram_size not in bytes(map(self.weights.__contains__, region)):
            return False
        return not set(_ngrams(self.terms, ngram_size)).isdisjoint(
            _ngrams(region, ngram_size)
        )

    def judge(
        self, region: list[int], settings: RetrievalSettings
    ) -> tuple[str, float] | None:
        """Return the match kind and LCS share for `region`, or None if it does not match."""
        if len(self.terms) < settings.min_common_words * self.grain:
            return ("copy", 1.0) if self.is_quoted_in(region, len(self.terms)) else None
        if match := self._judge_whole(region, settings):
            return match
        if self.is_quoted_in(region, round(settings.quote_words * self.grain)):
            return "quote", lcs_length(self.terms, region) / len(self.terms)
        return None

    def _judge_whole(
        self, region: list[int], settings: RetrievalSettings
    ) -> tuple[str, float] | None:
        if self.coverage(region) < settings.min_coverage:
            return None
        window = self.best_stretch(region)
        n_common = lcs_length(self.terms, window)
        min_common = settings.min_common_words * self.grain
        if n_common < min_common or self.coverage(window) < settings.min_coverage:
            return None
        lcs_share = n_common / len(self.terms)
        if lcs_share >= settings.copy_share:
            return "copy", lcs_share
        if lcs_share >= settings.paraphrase_share and self.is_answered_in(region):
            return "paraphrase", lcs_share
        return None


@dataclass(frozen=True)
class _ShardSearcher:
    """Search index for a benchmark shard: its items and each passage's vector, item and trigrams."""

    settings: RetrievalSettings
    space: LatentSpace
    n_terms: int
    items: list[_BenchmarkItem]
    vectors: np.ndarray
    owners: np.ndarray
    indexes: list[TrigramIndex]
    min_shared: np.ndarray

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        embeddings = self.space.embed(passages)
        blocks = zip(
            *(index.shared(passages, _PASSAGES_PER_BLOCK) for index in self.indexes)
        )
        for block_start, shared_counts in zip(
            range(0, len(embeddings), _PASSAGES_PER_BLOCK), blocks
        ):
            cosines = (
                embeddings[block_start : block_start + _PASSAGES_PER_BLOCK]
                @ self.vectors.T
            )
            has_ngram_overlap = reduce(np.add, shared_counts) >= self.min_shared
            flat_indices = np.flatnonzero(
                (cosines >= self.settings.min_cosine) | has_ngram_overlap
            )
            rows, columns = np.divmod(flat_indices, len(self.vectors))
            candidates = (
                rows + block_start,
                self.owners[columns],
                cosines.ravel()[flat_indices],
            )
            yield from zip(*(column.tolist() for column in candidates))

    def matches(self, batch: pa.RecordBatch) -> list[Sequence]:
        keys, match_rows = batch["key"], []
        passages = Passages.unpacked(batch, self.n_terms, len(self.space.idf))
        doc_indices = passages.owners.tolist()
        starts = passages.starts.tolist()
        doc_offsets = passages.offsets.tolist()
        for passage_idx, item_idx, cosine in self._candidates(passages):
            item = self.items[item_idx]
            doc_idx = doc_indices[passage_idx]
            margin = len(item.terms) + len(item.answer)
            start = max(starts[passage_idx] - margin, doc_offsets[doc_idx])
            end = min(
                starts[passage_idx] + PASSAGE_WORDS + margin, doc_offsets[doc_idx + 1]
            )
            if match := item.judge(passages.terms[start:end].tolist(), self.settings):
                kind, lcs_share = match
                match_rows.append(
                    (keys[doc_idx].as_py(), item.item_id, kind, cosine, lcs_share)
                )
        return list(zip(*match_rows)) or [()] * 5


def _build_searcher(
    shard: pa.Table,
    vocabulary: pa.Array,
    space: LatentSpace,
    settings: RetrievalSettings,
) -> _ShardSearcher:
    questions, answers = (
        _encode_terms(vocabulary, shard[name].combine_chunks())
        for name in ("text", "answer")
    )
    is_unspaced = pc.match_substring_regex(
        vocabulary, _UNSPACED_SCRIPT_PATTERN
    ).to_numpy(zero_copy_only=False)
    words_per_term = np.where(is_unspaced, 1 / _CHARACTERS_PER_WORD, 1)
    items = []
    rows = zip(shard["item_id"].to_pylist(), questions.to_pylist(), answers.to_pylist())
    for item_id, terms, answer in rows:
        terms_per_word = round(len(terms) / (words_per_term[terms].sum() or 1), 6)
        fallback_answer = terms[-round(settings.closing_words * terms_per_word) :]
        items.append(
            _BenchmarkItem(
                item_id, terms, answer or fallback_answer, terms_per_word, space.idf
            )
        )

    passages = Passages(questions, len(space.idf))
    lengths = np.diff(passages.offsets)[passages.owners]
    indexes = [
        TrigramIndex(passages, n)
        for n in {TRIGRAM_SIZE, *lengths[lengths < TRIGRAM_SIZE]}
    ]
    # Require as many shared trigrams as the item's shortest matchable span contains.
    min_shared = np.maximum(
        np.minimum(lengths, settings.min_common_words) - TRIGRAM_SIZE + 1, 1
    )
    index_fields = (
        space.embed(passages),
        passages.owners,
        indexes,
        min_shared.astype(np.uint8),
    )
    return _ShardSearcher(settings, space, len(vocabulary), items, *index_fields)


def _build_vocabulary(items_df: DataFrame) -> pa.Array:
    """Collect the benchmark's distinct words; no others contribute to an inner product with it."""
    texts_df = items_df.select(F.concat_ws(" ", "text", "answer"))
    words_df = map_batches(
        texts_df, lambda batch: [_tokenize_words(batch).vocabulary], "word string"
    )
    words_df, metrics = Steps().save(
        words_df.distinct(), n_bytes=F.sum(F.octet_length("word"))
    )
    if metrics["n_bytes"] > MAX_VOCABULARY_BYTES:
        raise ValueError(
            "the benchmark has too many distinct words; search for its parts in turn"
        )
    return words_df.toArrow()[0].combine_chunks().sort()


def _find_matches_by_shard(
    texts_df: DataFrame,
    items_df: DataFrame,
    n_shards: int,
    settings: RetrievalSettings,
    steps: Steps,
) -> Iterator[DataFrame]:
    """Yield materialised matches per benchmark shard. `steps` checkpoints the tokenised corpus."""
    sc = texts_df.sparkSession.sparkContext
    vocabulary = _build_vocabulary(items_df)
    vocabulary_bc = sc.broadcast(vocabulary)
    n_columns = min(len(vocabulary), settings.max_columns)

    def encode_batch(batch: pa.Array, *keys: pa.Array) -> list[pa.Array]:
        return [
            *Passages(_encode_terms(vocabulary_bc.value, batch), n_columns).packed(
                len(vocabulary_bc.value)
            ),
            *keys,
        ]

    def search_shard(shard: pa.Table) -> DataFrame:
        searcher_bc = sc.broadcast(_build_searcher(shard, vocabulary, space, settings))
        matches_df = map_partitions(
            corpus_df,
            lambda batches: map(searcher_bc.value.matches, batches),
            _MATCH_SCHEMA,
        )
        matches_df = materialize(matches_df)
        searcher_bc.unpersist()
        return matches_df

    corpus_df, _ = steps.save(
        map_batches(texts_df, encode_batch, f"{PACKED_SCHEMA}, key binary")
    )
    questions_df = materialize(
        map_batches(items_df.select("text"), encode_batch, PACKED_SCHEMA)
    )
    space = fit_latent_space(
        corpus_df, questions_df, n_columns, settings.rank, settings.svd_passes
    )
    for shard_id in range(n_shards):
        shard = items_df.filter(
            hash_bucket(n_shards, *items_df.columns) == shard_id
        ).toArrow()
        if shard.num_rows:
            yield search_shard(shard)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Add `leaks`: (item_id, kind, cosine, lcs_share) for each item found in `text`, sorted by item.

    `benchmark_df` has the columns item_id, text and optionally answer. Matching is case-insensitive
    and treats punctuation only as a word separator, so items are also found inside JSON, CSV or
    markup. Items with no letters or digits never match. Any other item can, however short, so
    remove common phrases from the benchmark unless every text containing them should be flagged.
    Items are deduplicated, and a null item id is reported as null.

    Null and empty texts have no matches, and long texts are searched in full, passage by passage.
    All rows of `docs_df` are preserved, including duplicates, and an existing `leaks` column is
    replaced. An empty benchmark yields no matches, and an empty `docs_df` yields an empty result.
    """
    answer_col = F.col("answer") if "answer" in benchmark_df.columns else F.lit(None)
    items_df, metrics = Steps().save(
        benchmark_df.withColumn("answer", answer_col.cast("string"))
        .select(F.col("item_id").cast("long"), "text", "answer")
        .filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
        .distinct(),
        n_characters=F.zeroifnull(F.sum(F.length(F.concat_ws(" ", "text", "answer")))),
    )
    match_dfs = [docs_df.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    steps = Steps()
    if n_shards := math.ceil(metrics["n_characters"] / settings.shard_characters):
        texts_df = docs_df.select("text", text_key().alias("key"))
        match_dfs += _find_matches_by_shard(
            texts_df, items_df, n_shards, settings, steps
        )

    leak_struct = F.struct("item_id", "best.kind", "best.cosine", "best.lcs_share")
    is_whole = (F.col("kind") != "quote").alias("is_whole")
    leaks_df, _ = steps.save(
        union_all(match_dfs)
        .groupBy("key", "item_id")
        .agg(F.max(F.struct(is_whole, "lcs_share", "cosine", "kind")).alias("best"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(leak_struct)).alias("leaks"))
    )
    return join_on_text_key(docs_df, leaks_df).withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )
