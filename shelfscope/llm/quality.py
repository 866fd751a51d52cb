"""A supervised text classifier on averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). A word is
the mean of its own vector and those of its character n-grams, and a text the mean of its words and
bigrams. All vectors come from one hashed table, and a softmax layer gives class probabilities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    chain_hashes,
    unpack_list_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    sliding_reduce,
    window_starts,
)
from shelfscope.llm.frames import Steps, hash_bucket
from shelfscope.llm.words import TokenizedTexts
from shelfscope.llm.workers import map_groups, with_computed_columns

CHAR_NGRAM_SIZES = (3, 4, 5)
# All repeated-word bigrams share this feature, so repetition is detected for unseen words too.
REPEATED_WORD_FEATURE = 0


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. At most `max_examples` labelled texts are used, untruncated."""

    max_examples: int = 12_000
    examples_per_shard: int = 2_000
    n_classes: int = 2
    hash_bits: int = 17
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.5
    seed: int = 0


class _Features:
    """Embedding table indices for the words, subwords and bigrams in a batch of texts."""

    def __init__(self, texts: pa.Array, hash_bits: int):
        self._shift = np.uint64(64 - hash_bits)
        self.words = words = TokenizedTexts.split(texts)
        hashes = words.vocabulary_hashes()
        self.subword_owners, self.subword_rows = self._subwords(hashes)
        self.subwords_per_word = np.bincount(self.subword_owners)

        self.pair_offsets, starts = window_starts(words.offsets, 2)
        first = hashes[words.codes[starts]]
        second = hashes[words.codes[starts + 1]]
        self.pair_rows = self._rows(chain_hashes(first, second))
        self.pair_rows[first == second] = REPEATED_WORD_FEATURE
        self.parts_per_text = np.maximum(2 * words.lengths - 1, 1)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _subwords(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = self.words.vocabulary.to_numpy(zero_copy_only=False)
        delimited = f"<{'><'.join(words)}>".encode("utf-32-le")
        code_points = np.frombuffer(delimited, np.uint32).astype(np.uint64)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 2
        )
        word_indices = [np.arange(len(words))]
        hashes = [word_hashes]
        for ngram_size in CHAR_NGRAM_SIZES:
            offsets, starts = window_starts(word_offsets, ngram_size)
            word_indices.append(parent_indices(offsets))
            hashes.append(sliding_reduce(code_points, ngram_size, chain_hashes)[starts])
        return np.concatenate(word_indices), self._rows(np.concatenate(hashes))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean-pool `values`, one per embedding table row, over the features of each text."""
        words = self.words
        n_texts = len(self.parts_per_text)
        per_word = np.bincount(self.subword_owners, values[self.subword_rows])
        per_word = per_word / self.subwords_per_word
        word_sums = np.bincount(
            parent_indices(words.offsets), per_word[words.codes], n_texts
        )
        pair_sums = np.bincount(
            parent_indices(self.pair_offsets), values[self.pair_rows], n_texts
        )
        return (word_sums + pair_sums) / self.parts_per_text

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices of a single text and their weights in `means`."""
        per_word = np.bincount(self.words.codes) / self.subwords_per_word
        weights = np.concatenate(
            [per_word[self.subword_owners], np.ones(len(self.pair_rows))]
        )
        all_indices = np.concatenate([self.subword_rows, self.pair_rows])
        indices, inverse = np.unique(all_indices, return_inverse=True)
        weights = np.bincount(inverse, weights) / self.parts_per_text[0]
        return indices.astype(np.int32), weights.astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """An embedding table (hash buckets by dimensions) and the softmax layer's weights and bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, training: TrainingSettings) -> SubwordClassifier:
        """Initialise a model that predicts uniform class probabilities."""
        shape = (training.dimensions, training.n_classes)
        return cls(
            np.zeros((1 << training.hash_bits, training.dimensions), np.float32),
            np.random.default_rng(training.seed).standard_normal(shape, np.float32),
            np.zeros(training.n_classes, np.float32),
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.embeddings, self.output, self.bias

    def learn(
        self, indices: np.ndarray, weights: np.ndarray, label: int, rate: float
    ) -> None:
        """Apply one gradient descent step on the cross-entropy loss of a single text."""
        vectors = self.embeddings.take(indices, axis=0)
        hidden = weights @ vectors
        gradient = _softmax(hidden @ self.output + self.bias)
        gradient[label] -= 1
        gradient *= rate
        self.embeddings[indices] = vectors - np.outer(weights, self.output @ gradient)
        self.output[:] -= np.outer(hidden, gradient)
        self.bias[:] -= gradient


def _fit_shard(training: TrainingSettings, examples: pa.RecordBatch) -> list[pa.Array]:
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    texts = examples["text"]
    labels = examples["label"].to_numpy()
    bags = [
        _Features(texts[i : i + 1], training.hash_bits).bag() for i in range(len(texts))
    ]
    rng = np.random.default_rng(training.seed)
    epochs = max(training.epochs, math.ceil(training.min_steps / len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    model = SubwordClassifier.untrained(training)
    for step, i in enumerate(order):
        model.learn(
            *bags[i], labels[i], training.learning_rate * (1 - step / len(order))
        )
    return [to_list_array([0, param.size], param.ravel()) for param in model.parameters]


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> SubwordClassifier:
    """Fit on `docs` (doc_id, text) and `labels` (doc_id, label), with classes numbered from 0.

    The examples with the smallest id hashes are hash-partitioned into shards. Each shard runs SGD
    from the same initial weights, and the models are averaged (Zinkevich et al., 2010).

    Null ids, and labels that are null or out of range, are ignored. Rows are deduplicated, and an
    id with several texts uses the first in sort order. If there are no examples, the untrained
    model is returned.
    """
    sampled_labels, metrics = Steps().save(
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").between(0, training.n_classes - 1))
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training.max_examples),
        n_examples=F.count("*"),
    )
    initial_model = SubwordClassifier.untrained(training)
    n_shards = math.ceil(metrics["n_examples"] / training.examples_per_shard)
    if not n_shards:
        return initial_model
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("shard", hash_bucket(n_shards, "doc_id"))
    )
    shard_params = map_groups(
        examples,
        ["shard"],
        partial(_fit_shard, training),
        "embeddings array<float>, output array<float>, bias array<float>",
    ).toArrow()
    averaged_params = (
        unpack_list_array(column.combine_chunks())[1]
        .reshape(-1, *param.shape)
        .mean(axis=0)
        for column, param in zip(shard_params.columns, initial_model.parameters)
    )
    return SubwordClassifier(*averaged_params)


def classify(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.3, label: int = 1
) -> DataFrame:
    """Add `score`, the probability of `label` given `text`, and a binary `predicted` column.

    `predicted` is 1 when `score` >= `threshold`. Null or empty texts are scored from the bias only.
    All rows are kept, and existing columns with these names are replaced. No shuffle is needed.
    Texts are never truncated, and empty input gives an empty result.
    """
    hash_bits = len(model.embeddings).bit_length() - 1
    bias = model.bias
    # Mean pooling and the output layer are both linear, so project the embedding table only once.
    class_weights = docs.sparkSession.sparkContext.broadcast(
        model.output.T @ model.embeddings.T
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = _Features(texts, hash_bits)
        logits = np.stack(
            [features.means(weights) for weights in class_weights.value], axis=1
        )
        score = _softmax(logits + bias)[:, label]
        return [score, (score >= threshold).astype(np.int32)]

    return with_computed_columns(
        docs, ["text"], score_batch, "score double, predicted int"
    )
