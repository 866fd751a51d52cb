"""Compare the skew-resistant operators with naive reference implementations."""

from itertools import combinations
from random import Random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope.operators import running
from shelfscope.operators.joins import anti_join_large, join_summary
from shelfscope.operators.keys import assign_surrogate_keys
from shelfscope.operators.pairs import generate_tiled_pairs
from shelfscope.operators.shortlists import PAGE_SIZE, top_k_unseen
from tests.support import assert_rows, frame, collect_rows


def test_chunked_window_columns_match_native_window(spark):
    random = Random(2)
    df = frame(
        spark,
        "key int, at int, value int",
        [
            (random.randrange(3), at, random.choice([None] * 9 + [at]))
            for at in random.sample(range(-500, 500), 400)
        ],
    )
    at, value = F.col("at"), F.col("value")
    columns = {
        "latest": running.last_non_null(value),
        "total": running.total(at),
        "previous": running.lag_value(at),
        "following": running.lead_value(at),
    }
    window = Window.partitionBy("key").orderBy("at")
    native_exprs = (F.last(value, True), F.sum(at), F.lag(at), F.lead(at))
    assert_rows(
        running.with_window_columns(
            df, columns, groups=["key"], chunk=F.floor(at / 20), order=["at"]
        ),
        collect_rows(df.select("*", *(expr.over(window) for expr in native_exprs))),
    )


def test_tiled_pairs_are_generated_exactly_once(spark):
    members = [(size, item) for size in (1, 2, 5, 37) for item in range(size)]
    pairs = generate_tiled_pairs(
        frame(spark, "size int, item int", members), "size", "item", tile_size=4
    )
    assert_rows(
        pairs, [(n, *pair) for n in (2, 5, 37) for pair in combinations(range(n), 2)]
    )


def test_new_names_get_consecutive_unused_surrogate_keys(spark):
    dimension = frame(spark, "id bigint, name string", [(3, "a"), (8, "b")])
    names = frame(spark, "name string", [("a",), ("A",), ("",), ("c",), ("c",)])
    referenced_ids = frame(spark, "id bigint", [(3,), (11,)])
    new_entries = dict(
        collect_rows(assign_surrogate_keys(dimension, names, [referenced_ids]))
    )
    assert (sorted(new_entries), sorted(new_entries.values())) == (
        [12, 13, 14],
        ["", "A", "c"],
    )
    assert_rows(
        assign_surrogate_keys(dimension, names.repartition(3), [referenced_ids]),
        new_entries.items(),
    )


def test_summary_join_and_anti_join(spark):
    df = frame(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    summary = frame(spark, "key string, n int", [("a", 1), ("c", 2), (None, 3)])
    assert_rows(
        join_summary(df, summary, "key", "left"),
        [("a", 1), ("a", 1), ("b", None), (None, 3)],
    )
    assert_rows(anti_join_large(df, summary, ["key"]), [("b",), (None,)])


def test_top_k_unseen_matches_brute_force(spark):
    random, n_items, k = Random(3), 4 * PAGE_SIZE, 5
    list_items = [
        (list_id, item, random.random())
        for list_id, size in enumerate([1, 3, 40, n_items])
        for item in random.sample(range(n_items), size)
    ]
    user_weights = [
        (user, n, random.random())
        for user in range(30)
        for n in random.sample(range(5), 2)
    ]
    seen = {
        (user, item)
        for user in range(30)
        for item in random.sample(
            range(n_items), random.choice([0, 9, n_items - 3, n_items])
        )
    }
    expected = []
    for user in range(30):
        candidates = [
            (weight * score, item)
            for user_id, user_list_id, weight in user_weights
            for list_id, item, score in list_items
            if user_id == user and user_list_id == list_id and (user, item) not in seen
        ]
        ranked_items = list(
            dict.fromkeys(item for _, item in sorted(candidates, reverse=True))
        )
        expected += [(user, *entry) for entry in enumerate(ranked_items[:k], 1)]
    result = top_k_unseen(
        frame(spark, "user int, list int, weight double", user_weights),
        frame(spark, "list int, item int, score double", list_items),
        frame(spark, "user int, item int", seen),
        k,
    )
    assert_rows(result, expected)
