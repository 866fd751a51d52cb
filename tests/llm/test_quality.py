from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from shelfscope.llm import queries
from shelfscope.llm.arrays import chain_hashes
from shelfscope.llm.quality import (
    SubwordClassifier,
    TrainingSettings,
    _Features,
    classify,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_document_rows,
    documents,
    prose,
    read_sample_rows,
    split_words,
    write_corpus,
)
from tests.support import frame, collect_rows, sample_dir

LABEL_SCHEMA = "doc_id long, label int"
FAST_TRAINING = TrainingSettings(min_steps=600)


def shouted(seed):
    return " ".join(f"{word.upper()}!!" for word in prose(seed, 40).split())


def stuttered(seed):
    return " ".join(word for word in prose(seed, 4).split() for _ in range(15))


def test_held_out_recall_is_high_for_each_class(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, sample_dir("sf0.01")))
    assert len(rows) == len(read_sample_rows("documents", "doc_id"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in rows
    )
    held_out = [
        (labels[id_], predicted)
        for id_, is_held_out, _, predicted in rows
        if is_held_out and id_ in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in held_out
                    if actual == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    doc_rows = make_document_rows(
        (i, prose(i, 40) if i % 2 else shouted(i)) for i in range(40)
    )

    def compute_scores(flipped_ids):
        labels = [(i, (i + (i in flipped_ids)) % 2, 0) for i in range(40)]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=doc_rows, labels=labels
        )
        return collect_rows(queries.quality_scores(spark, data_dir))

    baseline = compute_scores(flipped_ids=set())
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert held_out_ids and compute_scores(flipped_ids=held_out_ids) == baseline


def test_shard_averaged_multiclass_model_classifies_unseen_texts(spark):
    text_generators = (shouted, lambda seed: prose(seed, 40), stuttered)
    docs = documents(spark, [text_generators[i % 3](i) for i in range(150)])
    labels = frame(spark, LABEL_SCHEMA, [(i, i % 3) for i in range(120)])
    model = train_classifier(
        docs, labels, TrainingSettings(100, 40, n_classes=3, min_steps=1000)
    )
    predictions = collect_column_by_id(
        classify(docs, model, threshold=0.5, label=2), "predicted"
    )
    assert predictions[120:] == [0, 0, 1] * 10


def test_scoring_and_training_compute_the_same_feature_means():
    texts = [*EDGE_CASE_TEXTS, prose(1, 50), stuttered(2)]
    values = np.random.default_rng(0).random(256)
    bags = [_Features(pa.array([text], pa.string()), 8).bag() for text in texts]
    expected = [weights @ values[indices] for indices, weights in bags]
    assert _Features(pa.array(texts), 8).means(values) == pytest.approx(expected)


def test_edge_case_rows_are_all_scored(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, prose(0, 200_000), shouted(1)], "score", "PREDICTED"
    )
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (3, 1),
        (3, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (5, 7),
        (7, 0),
    ]
    model = train_classifier(
        docs.union(docs), frame(spark, LABEL_SCHEMA, edge_case_labels), FAST_TRAINING
    )
    scores = collect_column_by_id(classify(docs, model), "score")
    assert len(scores) == 8 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = train_classifier(docs, frame(spark, LABEL_SCHEMA, []))
    assert set(collect_column_by_id(classify(docs, model), "score")) == {0.5}


def make_random_model() -> SubwordClassifier:
    rng = np.random.default_rng(1)
    return SubwordClassifier(*map(rng.standard_normal, [(256, 4), (4, 2), (2,)]))


def test_sgd_step_matches_numerical_gradient():
    indices = np.array([3, 200])
    weights = np.array([0.25, 0.75])

    def loss(model: SubwordClassifier) -> float:
        logits = weights @ model.embeddings[indices] @ model.output + model.bias
        return np.logaddexp.reduce(logits) - logits[1]

    before = make_random_model()
    after = make_random_model()
    after.learn(indices, weights, label=1, rate=1.0)
    for param_index, position in [
        (0, (3, 0)),
        (0, (200, 3)),
        (0, (4, 0)),
        (1, (2, 1)),
        (2, 0),
    ]:
        perturbed = make_random_model()
        perturbed.parameters[param_index][position] += 1e-6
        step = (
            before.parameters[param_index][position]
            - after.parameters[param_index][position]
        )
        assert step == pytest.approx((loss(perturbed) - loss(before)) / 1e-6, abs=1e-5)


def test_scores_match_reference_implementation(spark):
    def combine_hashes(first: int, second: int) -> int:
        return int(
            chain_hashes(np.array([first], np.uint64), np.array([second], np.uint64))[0]
        )

    def hash_ngram(ngram: str) -> int:
        half = 1 << (len(ngram) - 1).bit_length() >> 1
        return (
            combine_hashes(hash_ngram(ngram[:half]), hash_ngram(ngram[-half:]))
            if half
            else ord(ngram)
        )

    def reference_score(text: str | None) -> float:
        words, vectors = split_words(text), []
        hashes = [xxh3_64_intdigest(word.encode()) for word in words]
        for padded, word_hash in zip((f"<{word}>" for word in words), hashes):
            ngrams = [
                padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)
            ]
            vectors.append(
                model.embeddings[
                    [h >> 56 for h in (word_hash, *map(hash_ngram, ngrams))]
                ].mean(0)
            )
        vectors += [
            model.embeddings[(a != b) * combine_hashes(a, b) >> 56]
            for a, b in pairwise(hashes)
        ]
        logits = np.mean(vectors or [np.zeros(4)], axis=0) @ model.output + model.bias
        return 1 / (1 + np.exp(logits[0] - logits[1]))

    model = make_random_model()
    texts = [*EDGE_CASE_TEXTS, prose(1, 50), shouted(2), stuttered(3)]
    scores = collect_column_by_id(classify(documents(spark, texts), model), "score")
    assert scores == pytest.approx(list(map(reference_score, texts)))
