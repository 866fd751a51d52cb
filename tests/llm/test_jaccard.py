from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm import queries
from shelfscope.llm.arrays import lengths_to_offsets
from shelfscope.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
    shingle_sets,
)
from shelfscope.llm.signature_tree import DualTraversal, build_tree, make_leaves
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, sample_dir

SMALL_TILE_SETTINGS = JoinSettings(tile_sets=4)


def reference_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pairs = ((a, b, n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps if n)
    return [(a, b, n, union) for a, b, n, union in pairs if n >= threshold * union]


def brute_force_components(rows):
    sets = {doc_id: set(map(hash, reference_shingles(text))) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b, *_ in brute_force_similar_pairs(sets):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def make_edge_case_texts():
    long_text = prose(1, 300).split()
    page = prose(2, 120)
    template = prose(3, 88)
    return [
        *(" ".join(long_text[shift : shift + 100]) for shift in range(0, 200, 9)),
        *(replace_random_words(page, seed, seed % 5) for seed in range(1, 40)),
        *(f"{template} {prose(100 + i // 2, 12)} end{i}" for i in range(24)),
        *(prose(4, n_words) for n_words in (104, 84, 67)),
        prose(5, 60),
        prose(5, 60).upper(),
        "É b",
        "é b",
        "TWO words",
        prose(6, 40_000),
        replace_random_words(prose(6, 40_000), 0, 50),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 10),
)
def test_traversal_finds_every_similar_pair(sets, threshold_tenths):
    sizes = [len(token_set) for token_set in sets]
    threshold = Fraction(threshold_tenths, 10)
    tokens = np.array([token for token_set in sets for token in token_set])
    tree = build_tree(make_leaves(lengths_to_offsets(sizes), tokens, sizes))
    links = DualTraversal(threshold, range(len(sets)), spanning=False).links(tree, tree)
    expected = [
        link[:3] for link in brute_force_similar_pairs(dict(enumerate(sets)), threshold)
    ]
    assert sorted((min(a, b), max(a, b), n) for a, b, n in links) == expected


def test_traversal_of_large_clusters_compares_few_node_pairs():
    texts = [
        replace_random_words(prose(seed % 4, 200), seed, 1) for seed in range(1000)
    ]
    offsets, tokens = shingle_sets(pa.array(texts), 5)
    tree = build_tree(make_leaves(offsets, tokens, np.diff(offsets).tolist()))
    traversal = DualTraversal(Fraction(4, 5), range(1000), spanning=True)
    assert len(list(traversal.links(tree, tree))) == 1000 - 4
    assert traversal.n_compared < 20 * len(texts)


def test_sample_components_match_brute_force(spark):
    result = queries.jaccard_components(spark, sample_dir("sf0.01")).drop(
        "representative_id"
    )
    assert_rows(
        result, brute_force_components(read_sample_rows("documents", "doc_id", "text"))
    )


@pytest.mark.parametrize(
    "settings", [JoinSettings(), SMALL_TILE_SETTINGS], ids=["whole", "tiled"]
)
def test_chains_templates_and_borderline_pairs_match_brute_force(spark, settings):
    texts = make_edge_case_texts()
    members = jaccard_join(documents(spark, texts, "component_id"), settings).members
    result = members.select("doc_id", "n_shingles", "component_id")
    assert_rows(result, brute_force_components(enumerate(texts)))


def test_every_link_setting_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = make_edge_case_texts()
    links = jaccard_join(
        documents(spark, texts), replace(SMALL_TILE_SETTINGS, every_link=True)
    ).links
    assert_rows(
        links,
        brute_force_similar_pairs(
            {texts.index(text): reference_shingles(text) for text in texts}
        ),
    )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text_a = prose(1, 200)
    text_b = prose(2, 50)
    text_c = prose(3, 50)
    rows = [
        (5, text_a),
        (3, replace_random_words(text_a, 0, 1)),
        (3, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, ""), (8, None)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(spark, "doc_id long, text string", rows))
    )
    assert collect_column_by_id(deduplicated, "text") == [
        replace_random_words(text_a, 0, 1),
        text_b,
        "",
        None,
        text_c,
    ]
