import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import near_copies, queries
from shelfscope.llm.minhash import MinHashLsh
from shelfscope.llm.near_copies import (
    ExactShingleSets,
    TileSettings,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, frame, collect_rows, sample_dir

BIGRAM_MINHASH = MinHashLsh(shingle_words=2)
SMALL_TILES = TileSettings(n_texts=8)


def reference_shingles(text: str | None, width: int = 2) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    rows: list[tuple[int, str | None]], width: int = 2
) -> list[tuple]:
    """Compute the near-duplicate connected components by comparing all pairs."""
    sets = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        if 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)) > 0:
            if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b)):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return [
        (i, len(sets[i]), min(components[i]), i == min(components[i])) for i in sets
    ]


def make_signature_pairs(
    n_pairs: int, n_common: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return MinHash signatures for pairs of random sets, and the row indices of each pair."""
    size = n_common + n_unique
    sets = np.random.default_rng(n_common).integers(-(2**63), 2**63, (2, n_pairs, size))
    sets[1, :, :n_common] = sets[0, :, :n_common]
    signatures = BIGRAM_MINHASH.signatures(
        size * np.arange(2 * n_pairs + 1), sets.ravel()
    )
    return signatures, np.arange(2 * n_pairs).reshape(2, -1)


@pytest.mark.parametrize("n_common, n_own", [(8, 1), (160, 20), (50, 25), (0, 30)])
def test_matching_signature_byte_count_is_binomial(n_common, n_own):
    signatures, pairs = make_signature_pairs(3000, n_common, n_own)
    match_counts = np.equal(*signatures[pairs]).sum(1)
    similarity = n_common / (n_common + 2 * n_own)
    match_prob = similarity + (1 - similarity) / 256
    assert match_counts.mean() == pytest.approx(
        BIGRAM_MINHASH.n_bytes * match_prob, abs=0.7
    )
    assert match_counts.var() == pytest.approx(
        BIGRAM_MINHASH.n_bytes * match_prob * (1 - match_prob), rel=0.1
    )


def test_posterior_matches_numerical_integration():
    similarities = (np.arange(200_000) + 0.5) / 200_000
    match_probs = similarities + (1 - similarities) / 256
    for n_matches in (0, 20, 40, 51, 64):
        likelihood = match_probs**n_matches * (1 - match_probs) ** (64 - n_matches)
        expected = likelihood[similarities >= 0.8].sum() / likelihood.sum()
        assert BIGRAM_MINHASH.posterior(64)[n_matches] == pytest.approx(
            expected, rel=1e-4
        )


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-6, 1e-9])
def test_false_negative_rate_at_threshold_is_close_to_miss_probability(
    miss_probability,
):
    lsh = MinHashLsh(miss_probability=miss_probability)
    survivor_probs, pruned_prob = np.ones(1), 0.0
    for batch, min_matches in lsh.looks:
        for _ in range(batch.start, batch.stop):
            survivor_probs = np.convolve(
                survivor_probs, [1 - lsh.agreement, lsh.agreement]
            )
        pruned_prob += survivor_probs[:min_matches].sum()
        survivor_probs[:min_matches] = 0
    n_bands, band_width = lsh.bands
    assert (1 - lsh.agreement**band_width) ** n_bands <= miss_probability
    assert miss_probability / 10 < pruned_prob <= miss_probability


def test_prunes_dissimilar_pairs_early_and_keeps_similar_pairs():
    signatures, pairs = make_signature_pairs(3000, 80, 10)
    assert BIGRAM_MINHASH.survivors(signatures, pairs).shape == pairs.shape
    assert np.equal(*BIGRAM_MINHASH.band_values(signatures)[pairs]).any(1).all()
    assert BIGRAM_MINHASH.survivors(*make_signature_pairs(3000, 50, 25)).size == 0
    signatures, pairs = make_signature_pairs(3000, 10, 45)
    signatures[:, 2 * BIGRAM_MINHASH.batch_bytes :] = 0
    assert BIGRAM_MINHASH.survivors(signatures, pairs).size == 0


def test_rejects_infeasible_lsh_settings():
    assert MinHashLsh(threshold=Fraction(1)).bands == (1, 8)
    with pytest.raises(ValueError, match="too few"):
        assert MinHashLsh(threshold=Fraction(1, 100)).bands


@pytest.mark.parametrize("width", [1, 2, 5])
def test_exact_shingle_overlaps_match_reference(width):
    texts = [
        *EDGE_CASE_TEXTS[3:],
        "ONE",
        "a b a b a b a",
        prose(1, 50, 4),
        prose(2, 50, 4),
    ]
    sets = ExactShingleSets(pa.array(texts), width)
    reference_sets = [reference_shingles(text, width) for text in texts]
    for index, shingles in enumerate(reference_sets):
        overlaps = sets.overlaps(index, np.arange(len(texts)))
        assert overlaps.tolist() == [len(shingles & other) for other in reference_sets]


@pytest.mark.parametrize(
    "tiling", [TileSettings(), SMALL_TILES], ids=["whole blocks", "small tiles"]
)
def test_components_match_brute_force(spark, configure, tiling):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    long_text = prose(9, 60_000)
    chain_words = prose(8, 260).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        replace_random_words(long_text, 1, 500),
        "a b c d e f",
        "a b c d e",
    ]
    texts += [
        replace_random_words(prose(1, 100), seed, 1 + seed % 8) for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)]
    texts += [f"{prose(2, 60)} {prose(seed, 12)}" for seed in range(100, 140)]
    result = find_near_duplicates(
        documents(spark, texts, "kept", "signature"), BIGRAM_MINHASH, tiling
    )
    expected = brute_force_components(list(enumerate(texts)))
    assert_rows(result.members, expected)
    assert collect_column_by_id(result.documents, "text") == [
        text for text, row in zip(texts, expected) if row[3]
    ]
    for left, right, n_common, n_union in collect_rows(result.links):
        left_set = reference_shingles(texts[left])
        right_set = reference_shingles(texts[right])
        assert (n_common, n_union) == (
            len(left_set & right_set),
            len(left_set | right_set),
        )
        assert 5 * n_common >= 4 * n_union


@pytest.fixture
def task_rows(monkeypatch) -> list[int]:
    """Record the number of task input rows in each pass."""
    row_counts = []
    original_links = near_copies._links

    def links_spy(tasks, *args):
        row_counts.append(tasks.count())
        return original_links(tasks, *args)

    monkeypatch.setattr(near_copies, "_links", links_spy)
    return row_counts


def test_task_rows_scale_linearly_for_large_cluster(spark, task_rows):
    texts = [replace_random_words(prose(1, 200), seed, 1) for seed in range(2000)]
    members = find_near_duplicates(
        documents(spark, texts), BIGRAM_MINHASH, SMALL_TILES
    ).members
    assert set(collect_rows(members, "component_id")) == {(0,)}
    assert sum(task_rows) < 12 * len(texts)


def test_templated_texts_below_threshold_are_not_compared_across_tiles(
    spark, task_rows
):
    texts = [f"{prose(1, 85)} {prose(seed, 15)}" for seed in range(100, 1100)]
    members = find_near_duplicates(
        documents(spark, texts), BIGRAM_MINHASH, SMALL_TILES
    ).members
    assert set(collect_rows(members, "kept")) == {(True,)} and task_rows[1] == 0


def test_cross_tile_tasks_compare_each_candidate_pair_once(spark):
    sets = [
        (7, n, 100 * (n < 30) or n, n % 2 == 0, SMALL_TILES.n_bytes // 8)
        for n in range(70)
    ]
    schema = "block long, set_id long, label long, is_distant boolean, weight int"
    tasks = near_copies._plan_cross_tile_tasks(frame(spark, schema, sets), SMALL_TILES)
    rows = sorted(collect_rows(tasks, "low_tile", "high_tile", "set_id", "tile"))
    compared = [
        (left[2], right[2])
        for left, right in combinations(rows, 2)
        if left[:2] == right[:2] == tuple(sorted((left[3], right[3])))
    ]
    candidates = (
        pair for pair in combinations(sets, 2) if not (pair[0][3] and pair[1][3])
    )
    required = {
        (left[1], right[1]) for left, right in candidates if left[2] != right[2]
    }
    assert len(set(compared)) == len(compared) and required <= set(compared)
    assert not any(
        right < 30 or (left >= 30 and left % 2 == right % 2 == 0)
        for left, right in compared
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = prose(1, 50)
    text_b = prose(2, 50)
    text_c = prose(3, 50)
    rows = [
        (None, text_a),
        (5, text_a + " end"),
        (5, text_b),
        (3, text_b),
        (3, text_b),
        (None, text_c),
    ]
    result = find_near_duplicates(frame(spark, "doc_id long, text string", rows))
    expected = [
        (None, 46, 5, False),
        (5, 47, 5, True),
        (5, 46, 3, False),
        (None, 46, None, True),
    ]
    assert_rows(result.members, expected + [(3, 46, 3, True)] * 2)
    assert_rows(result.documents, [rows[1], rows[3], rows[5]])


def test_minhash_components_query_matches_brute_force(spark):
    expected = brute_force_components(read_sample_rows("documents", "doc_id", "text"))
    assert_rows(queries.minhash_components(spark, sample_dir("sf0.01")), expected)
