import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm import queries
from shelfscope.llm.decontamination import RetrievalSettings, find_leaks, lcs_length
from shelfscope.llm.latent import (
    OTHER,
    PACKED_SCHEMA,
    PASSAGE_WORDS,
    GramMatrix,
    Passages,
    SparseRows,
    HybridMatrix,
    fit_latent_space,
)
from shelfscope.llm.tables import read_table
from shelfscope.llm.triples import TrigramIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    extract_physical_plans,
    frame,
    recorded_events,
    collect_rows,
    sample_dir,
)

SHORT_LISTS = st.lists(st.integers(0, 3), max_size=12).map(tuple)


@cache
def lcs_by_recursion(one, other):
    if not one or not other:
        return 0
    if one[0] == other[0]:
        return 1 + lcs_by_recursion(one[1:], other[1:])
    return max(lcs_by_recursion(one[1:], other), lcs_by_recursion(one, other[1:]))


@given(SHORT_LISTS, SHORT_LISTS)
def test_lcs_length_matches_recursive_reference(one, other):
    assert lcs_length(one, other) == lcs_by_recursion(one, other)


def multiply_by_gram_matrix(matrix: HybridMatrix, basis):
    return matrix.transposed_times(matrix @ basis, len(basis))


@pytest.mark.parametrize(
    "n_rows, filled", [(0, 1), (5, 0), (1, 1), (400, 0.02), (400, 1)]
)
def test_hybrid_matrix_products_match_dense_products(n_rows, filled):
    rng = np.random.default_rng(2)
    shape = (n_rows, 90)
    basis = rng.standard_normal((90, 6), np.float32)
    matrix = rng.random(shape) * (rng.random(shape) < filled / np.arange(1, 91))
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    hybrid = HybridMatrix(
        SparseRows(offsets, columns, matrix[rows, columns].astype(np.float32))
    )
    np.testing.assert_allclose(hybrid @ basis, matrix @ basis, atol=1e-4)
    np.testing.assert_allclose(
        multiply_by_gram_matrix(hybrid, basis), matrix.T @ matrix @ basis, atol=1e-3
    )


def packed(spark, texts, n_terms):
    columns = Passages(pa.array(texts)).packed(n_terms)
    return frame(spark, PACKED_SCHEMA, zip(*(column.to_pylist() for column in columns)))


@pytest.mark.parametrize("n_terms", [127, 700, 40_000])
def test_distributed_gram_matrix_product_matches_local_product(spark, n_terms):
    rng = np.random.default_rng(3)
    texts = [
        rng.integers(OTHER, n_terms, length).tolist() for length in (0, 1, 65, 3_000)
    ]
    texts += [[OTHER] * 70, [n_terms - 1] * 200]
    idf = 1 + rng.random(n_terms, np.float32)
    basis = rng.standard_normal((n_terms, 3), np.float32)
    gram = GramMatrix(packed(spark, texts, n_terms).repartition(2), 2, idf)
    expected = multiply_by_gram_matrix(Passages(pa.array(texts)).tf_idf(idf), basis)
    np.testing.assert_allclose(gram @ basis, expected, atol=1e-3)


@pytest.mark.parametrize("fan_in", [2, 32])
def test_randomised_svd_captures_same_energy_as_exact_svd(spark, monkeypatch, fan_in):
    monkeypatch.setattr("shelfscope.llm.latent.FAN_IN", fan_in)
    rng = np.random.default_rng(0)
    texts = [(rng.integers(0, 12, 90) + 10 * (i % 5)).tolist() for i in range(60)]
    benchmark_passages = Passages(pa.array(texts[:5]))
    corpus = packed(spark, texts, 52).repartition(3)
    space = fit_latent_space(
        corpus, packed(spark, texts[:5], 52), n_terms=52, rank=5, passes=2
    )

    passage_sets = (Passages(pa.array(texts)), benchmark_passages)
    matrix = np.vstack(
        [(p.tf_idf(space.idf) @ np.eye(52)) / len(p) ** 0.5 for p in passage_sets]
    )
    exact_energy = np.sum(np.linalg.svd(matrix).S[:5] ** 2)
    assert np.sum((matrix @ space.basis) ** 2) == pytest.approx(exact_energy, rel=1e-3)


def test_tree_aggregation_matches_single_partition_latent_space(spark, monkeypatch):
    monkeypatch.setattr("shelfscope.llm.latent.FAN_IN", 2)
    texts = (np.random.default_rng(1).zipf(1.3, (70, 80)) % 1_500).tolist()
    corpus = packed(spark, texts, 1_500)
    benchmark = packed(spark, texts[:5], 1_500)
    single_basis, tree_basis = (
        fit_latent_space(
            corpus.repartition(n_partitions), benchmark, n_terms=1_500, rank=4, passes=2
        ).basis
        for n_partitions in (1, 7)
    )
    np.testing.assert_allclose(
        np.abs(single_basis.T @ tree_basis), np.eye(4), atol=1e-3
    )


def test_flags_sample_documents_with_high_ngram_overlap(spark):
    def extract_ngrams(text):
        words = text.lower().split()
        return set(zip(words, words[1:], words[2:], words[3:]))

    items = {
        item_id: extract_ngrams(text)
        for item_id, text in read_sample_rows("benchmark", "item_id", "text")
    }
    result = queries.benchmark_leaks(spark, sample_dir("sf0.01"))
    item_ids_by_doc = dict(collect_rows(result, "doc_id", "item_ids"))
    assert any(item_ids_by_doc.values())
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        doc_ngrams = extract_ngrams(text)
        assert item_ids_by_doc[doc_id] == [
            i for i, item in items.items() if len(doc_ngrams & item) > len(item) / 3
        ]


@pytest.mark.parametrize("shard_characters", [500_000, 3_000], ids=["whole", "sharded"])
def test_flags_only_copies_and_paraphrases_with_answers(spark, shard_characters):
    items = [(i, prose(i, 30), f"answer{i}") for i in range(20)] + [
        (20, prose(20, 200), None)
    ]
    items += [items[0], (None, prose(21, 14), None)]
    items += [(30, None, None), (31, "?!", ""), (32, "one", "")]

    def pad_with_prose(text):
        return f"{prose(1000 + len(text), 77)} {text} {prose(5000 + len(text), 90)}"

    def paraphrase(item_id):
        words = items[item_id][1].split()
        return replace_random_words(" ".join(words[15:] + words[:15]), 0, 3)

    cases = {text: [] for text in EDGE_CASE_TEXTS} | {
        "one": [(32, "copy")],
        pad_with_prose(items[0][1]): [(0, "copy")],
        pad_with_prose(items[1][1].upper().replace(" ", "!! | ")): [(1, "copy")],
        pad_with_prose(replace_random_words(items[2][1], 0, 7)): [(2, "copy")],
        pad_with_prose(f"{paraphrase(3)} so it is Answer3."): [(3, "paraphrase")],
        pad_with_prose(f"{paraphrase(4)} so it is answer9"): [],
        pad_with_prose(" ".join(random.Random(0).sample(items[5][1].split(), 30))): [],
        pad_with_prose("answer6"): [],
        pad_with_prose(f"{items[20][1]} {items[7][1]}"): [(7, "copy"), (20, "copy")],
        f"{prose(99, 50_000)} {prose(21, 14)}": [(None, "copy")],
    }
    cases |= {
        f"{prose(200 + i, 40 + i)} {items[8][1]}": [(8, "copy")] for i in range(64)
    }
    benchmark = with_conflicting_columns(
        frame(spark, "item_id long, text string, answer string", items)
    )
    docs = documents(spark, [*cases, *cases], "leaks")
    settings = RetrievalSettings(shard_characters=shard_characters)
    leaks = collect_column_by_id(find_leaks(docs, benchmark, settings), "leaks")
    actual = [
        [(leak["item_id"], leak["kind"]) for leak in doc_leaks] for doc_leaks in leaks
    ]
    assert actual == [*cases.values()] * 2


def test_counts_shared_trigrams_exactly(monkeypatch):
    def iter_trigrams(passages):
        for start, text_index in zip(passages.starts, passages.owners):
            terms = passages.terms[start : passages.offsets[text_index + 1]][
                :PASSAGE_WORDS
            ].tolist()
            yield list(zip(terms, terms[1:], terms[2:]))

    monkeypatch.setattr("shelfscope.llm.triples._PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(4)
    lengths = (0, 1, 2, 3, 64, 65, 300, 1)
    indexed, query = (
        Passages(pa.array([rng.integers(min_term, 5, n).tolist() for n in lengths]))
        for min_term in (0, OTHER)
    )
    indexed_sets = [set(trigrams) for trigrams in iter_trigrams(indexed)]
    expected = [
        [sum(t in indexed_set for t in trigrams) for indexed_set in indexed_sets]
        for trigrams in iter_trigrams(query)
    ]
    assert np.vstack(list(TrigramIndex(indexed).shared(query, 4))).tolist() == expected


def test_finds_every_short_item_in_full_shard(spark):
    """The injected items use common words, so the rarer surrounding words get higher IDF weights."""
    items = [prose(i, 15 + i % 6, 100 if i < 180 else 5000) for i in range(4_950)]
    assert 0.95 < sum(map(len, items)) / RetrievalSettings().shard_characters <= 1
    injected = items[:120] + [
        replace_random_words(item, 0, len(item.split()) // 5) for item in items[120:180]
    ]
    texts = [
        f"{prose(10_000 + i, 60 + i % 32)} {item} {prose(20_000 + i, 70)}"
        for i, item in enumerate(injected)
    ]
    benchmark = frame(spark, "item_id long, text string", enumerate(items))
    docs = documents(spark, [*texts, prose(30_000, 20_000, 100)])
    leaks = collect_column_by_id(find_leaks(docs, benchmark), "leaks")
    actual = [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks]
    assert actual == [[i] for i in range(len(injected))] + [[]]


def test_finds_long_quotes_regardless_of_item_coverage(spark):
    items = [prose(0, 59), prose(1, 1_000)]

    def slice_item(item_id, start, end):
        return " ".join(items[item_id].split()[start:end])

    cases = {
        slice_item(0, 0, 35): [(0, "quote", 35 / 59)],
        slice_item(1, 300, 700): [(1, "quote", 0.4)],
        slice_item(0, 20, 33): [(0, "quote", 13 / 59)],
        slice_item(0, 20, 32): [],
        f"{slice_item(0, 20, 27)} other {slice_item(0, 27, 34)}": [],
        f"{slice_item(0, 0, 20)} {'other ' * 300}{items[0]}": [(0, "copy", 1.0)],
    }
    for i in range(64):
        cases[f"{'other ' * i}{slice_item(1, 7 * i, 7 * i + 13)}{' other' * 70}"] = [
            (1, "quote", 0.013)
        ]
    benchmark = frame(spark, "item_id long, text string", enumerate(items))
    leaks = collect_column_by_id(
        find_leaks(documents(spark, list(cases)), benchmark), "leaks"
    )
    actual = [
        [(leak["item_id"], leak["kind"], leak["lcs_share"]) for leak in doc_leaks]
        for doc_leaks in leaks
    ]
    assert actual == list(cases.values())


def test_finds_short_items_and_items_without_spaces(spark):
    question = "小明有十二个苹果，他把其中的三分之一送给了妹妹，又吃掉了两个，请问他现在还剩下多少个苹果？"
    items = [
        "What is the capital city?",
        "Name four rivers",
        "Why so?",
        "Zebra",
        question,
        "床前明月光",
    ]
    cases = {
        "So WHAT is the capital city, then": [0],
        "what is the other capital city": [],
        "name four rivers, zebra! Why so": [1, 2, 3],
        "name rivers four so why zebras": [],
        f"今天的作业是{question}请明天交。": [4],
        f"作业：{question.replace('苹果', '梨').replace('小明', '老王')}": [4],
        "他念道：“床前明月光”。": [5],
        "明月照在床前，光很亮。他还剩下多少个苹果？": [],
    }
    texts = [
        f"{prose(n, 60 + n)} {case} {prose(99, 80)}" for case in cases for n in range(8)
    ]
    benchmark = frame(spark, "item_id long, text string", enumerate(items))
    leaks = collect_column_by_id(
        find_leaks(documents(spark, [*items, *texts]), benchmark), "leaks"
    )
    expected = [[n] for n in range(len(items))] + [
        ids for ids in cases.values() for _ in range(8)
    ]
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == expected


def test_finds_items_delimited_by_punctuation_or_unicode_whitespace(spark):
    items = ["Who wrote the Iliad?", "What's the well-known name of H2O?"]
    # Synthetic leaks in formats commonly used to distribute benchmarks.
    cases = {
        '{"question":"Who wrote the Iliad?","answer":"Homer"}': [0],
        "17,Who wrote the Iliad?,Homer": [0],
        "<td>Who wrote the Iliad?</td>": [0],
        r"prompt='Answer this:\nWho wrote\tthe Iliad?\nA:'": [0],
        "Who\u00a0wrote\u2003the Il\u00adiad": [0],
        "Q:What’s the well known name of H2O?A:water": [1],
        "whats the well\u2011known name of h2o": [1],
        "Who wrote the Iliads?": [],
        "Who rewrote the Iliad?": [],
    }
    texts = [
        f"{prose(n, 60 + n)} {case} {prose(99, 80)}" for n, case in enumerate(cases)
    ]
    benchmark = frame(spark, "item_id long, text string", enumerate(items))
    leaks = collect_column_by_id(
        find_leaks(documents(spark, texts), benchmark), "leaks"
    )
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == list(
        cases.values()
    )


def test_retrieval_has_high_recall_against_brute_force_at_any_shard_size(
    spark, record_property
):
    """Every third word of each injected item is replaced, so only cosine similarity can retrieve it."""
    base_docs = (text.split() for (text,) in read_sample_rows("documents", "text"))
    texts = []
    benchmark = read_table(spark, sample_dir("sf0.1"), "benchmark")
    for (item,), base_words in zip(collect_rows(benchmark, "text"), base_docs):
        perturbed = [
            "other" if position % 3 == 2 else word
            for position, word in enumerate(item.split())
        ]
        texts.append(" ".join([*base_words[:70], *perturbed, *base_words[70:140]]))
    docs = documents(spark, texts)

    def collect_cosines(settings: RetrievalSettings) -> dict:
        leaks = collect_column_by_id(find_leaks(docs, benchmark, settings), "leaks")
        return {
            (n, leak["item_id"]): leak["cosine"]
            for n, doc_leaks in enumerate(leaks)
            for leak in doc_leaks
        }

    brute_force = collect_cosines(RetrievalSettings(min_cosine=-2))
    unsharded = collect_cosines(RetrievalSettings())
    record_property("found", (len(unsharded), len(brute_force)))
    assert len(brute_force) > 150 and len(unsharded.keys() & brute_force) >= 0.9 * len(
        brute_force
    )
    assert collect_cosines(RetrievalSettings(shard_characters=15_000)) == pytest.approx(
        unsharded, abs=1e-3
    )
    assert len(
        collect_cosines(RetrievalSettings(max_columns=1024)).keys() & brute_force
    ) >= 0.9 * len(brute_force)


def test_scans_documents_once_regardless_of_shard_count(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    with recorded_events(spark, tmp_path / "log") as events:
        find_leaks(docs, benchmark, RetrievalSettings(shard_characters=3_000))
    assert (
        sum("documents.parquet" in plan for plan in extract_physical_plans(events)) == 1
    )
