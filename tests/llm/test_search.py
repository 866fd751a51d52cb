import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfscope.llm.mtree import MTree
from shelfscope.llm.queries import top_inner_products
from shelfscope.llm.search import build_index, search
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, frame, recorded_events, collect_rows, sample_dir


def brute_force_top_k(vectors, queries, k, skip_own_id=False):
    for query_id, query in queries.items():
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if not (skip_own_id and vec_id == query_id)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def assert_tree_is_exact(tree, vectors, queries, k):
    result = tree.search(queries, k)
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), dict(enumerate(queries.tolist())), k
    )
    hits = list(zip(result.queries, result.ids, result.scores))
    assert hits == [(query, vec_id, score) for query, _, vec_id, score in expected]
    return result


@settings(deadline=None)
@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 60), st.just(3)), elements=st.integers(-3, 3)
    )
)
def test_search_is_exact_on_deep_trees_with_many_ties(vectors):
    tree = MTree.build(np.arange(len(vectors)), vectors, page_size=3, fanout=2)
    assert_tree_is_exact(tree, vectors, vectors[:8] - 1, k=4)


def test_pruning_skips_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (16, 8))
    vectors = np.repeat(centroids, 256, axis=0) + rng.integers(-20, 20, (4096, 8))
    tree = MTree.build(np.arange(4096), vectors, page_size=32, fanout=4)
    result = assert_tree_is_exact(tree, vectors, vectors[:20], k=5)
    assert result.n_distances < 0.2 * 20 * len(vectors)


def test_search_handles_edge_case_rows_across_trees_and_query_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-9, 9, (200, 4)).tolist())
    )
    vectors |= {vec_id: [5, 5, 5, 5] for vec_id in range(200, 300)}
    vectors |= {
        -1: [],
        -2: [7],
        -3: [1, 1, 1, 1, 9],
        -4: [2**30 + 1, 3],
        -5: [2**30 + 1, 4],
    }
    invalid_rows = [(None, [1]), (900, None), (901, [1, None]), (902, [2**40])]
    rows = [*vectors.items(), *invalid_rows, (0, vectors[0]), (-2, [8])]
    df = with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<long>", rows), "vector"
    )
    index = build_index(df, tree_size=70, page_size=8, fanout=3)
    result = search(index, df, k=6, skip_own_id=True, block_size=110)
    assert_rows(result, brute_force_top_k(vectors, vectors, 6, skip_own_id=True))


def test_search_handles_doubles_and_fewer_than_k_candidates(spark):
    vectors = {1: [0.5, 0.25], 2: [-1.5, 2.0], 3: [0.0, 0.0]}
    rows = [*vectors.items(), (4, [math.nan, 1.0]), (5, [math.inf, 0.0])]
    df = frame(spark, "vec_id long, embedding array<double>", rows)
    assert_rows(
        search(build_index(df), df, k=10), brute_force_top_k(vectors, vectors, 10)
    )


def test_shuffle_scales_linearly_on_clustered_vectors(spark, tmp_path, record_property):
    def count_shuffled_rows(n_clusters: int) -> int:
        rng = np.random.default_rng(n_clusters)
        centroids = rng.choice([-1000, 1000], (n_clusters, 32))
        vectors = rng.permutation(np.repeat(centroids, 100, axis=0))
        vectors += rng.integers(-20, 20, vectors.shape)
        df = frame(
            spark, "vec_id long, embedding array<long>", enumerate(vectors.tolist())
        )
        index = build_index(df, tree_size=200, page_size=32)
        with recorded_events(spark, tmp_path / str(n_clusters)) as events:
            hits = collect_rows(
                search(index, df.filter("vec_id % 5 = 0"), k=3, block_size=50)
            )
        expected_ids = np.argsort(-vectors[::5] @ vectors.T, axis=1, kind="stable")[
            :, :3
        ]
        assert [
            vec_id for _, _, vec_id, _ in sorted(hits)
        ] == expected_ids.ravel().tolist()
        tasks = filter(None, (event.get("Task Metrics") for event in events))
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    small = count_shuffled_rows(20)
    large = count_shuffled_rows(80)
    record_property("shuffled rows", (small, large))
    assert large < 5 * small


def test_top_inner_products_matches_brute_force(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding")
    vectors = {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows}
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    expected = brute_force_top_k(vectors, query_vectors, 20, skip_own_id=True)
    assert_rows(top_inner_products(spark, sample_dir("sf0.01")), expected)
