from datetime import date
from random import Random

import numpy as np
import pytest

from shelfscope.models.ratings import RATING_SHRINKAGE, predict_ratings
from shelfscope.tables import REVIEW
from tests.support import frame, collect_rows


def test_training_reviews_are_shuffled_at_most_twice(cost_of, reviews):
    train_df = reviews(6000, 20, 30)
    test_df = reviews(10, 10, 1)
    cost = cost_of(
        lambda: predict_ratings(train_df, test_df, tolerance=0.01), broadcasts=False
    )
    assert len(cost.rows) == 10 and all(2 < row[3] < 4 for row in cost.rows)
    assert cost.n_shuffled < 2.3 * 6000


def test_customer_effects_do_not_reshuffle_reviews(cost_of, reviews):
    train_df = reviews(6000, 20, 30)
    test_df = reviews(10, 10, 1)
    cost = cost_of(
        lambda: predict_ratings(train_df, test_df, tolerance=0.01), broadcasts=False
    )
    assert len(cost.rows) == 10
    assert cost.n_shuffled < 1.1 * 6000


def test_extra_iterations_do_not_shuffle_per_product_rows(cost_of, reviews):
    train_df = reviews(6000, 2000, 30)
    test_df = reviews(10, 10, 1)
    loose_cost, tight_cost = (
        cost_of(lambda: predict_ratings(train_df, test_df, tolerance), broadcasts=False)
        for tolerance in (0.1, 1e-5)
    )
    assert loose_cost.rows != tight_cost.rows
    assert tight_cost.n_shuffled - loose_cost.n_shuffled < 200


def test_converges_with_skew_null_keys_and_duplicates(
    spark, monkeypatch, rows_per_task
):
    """Match the exact ridge solution on synthetic reviews whose product and customer IDs overlap."""
    monkeypatch.setattr("shelfscope.operators.partitions.MIN_ROWS_PER_TASK", 50)
    rows_per_task(60)
    rng, day = Random(3), date(2020, 1, 1)
    ids = [None, "", "BOT", "c:0:BOT", "p", "\u00e9", *map(str, range(20))]
    train = [
        (rng.choice(ids), customer, day, rng.randint(1, 5), 0, 0)
        for customer in ["BOT", None, ""] * 120 + ids * 8
    ]
    train += [*train[:50], ("ONLY", "BOT", day, 5, 0, 0)]
    test = [
        (asin, customer, day, None, 0, 0)
        for asin in [*ids, "ONLY"]
        for customer in [*ids, "NEW"]
    ]

    def build_design_matrix(rows):
        asins = [*ids[1:], "ONLY"]
        one_hot = [
            [row[0] == a for a in asins] + [row[1] == c for c in ids] for row in rows
        ]
        return np.array(one_hot, float)

    mean = np.mean([row[3] for row in train])
    with_asin = [row for row in train if row[0] is not None]
    x = build_design_matrix(with_asin)
    centred = np.array([row[3] for row in with_asin]) - mean
    effects = np.linalg.solve(
        x.T @ x + RATING_SHRINKAGE * np.eye(x.shape[1]), x.T @ centred
    )
    expected = {
        row[:2]: value
        for row, value in zip(test, mean + build_design_matrix(test) @ effects)
    }
    train_df, test_df = (frame(spark, REVIEW, rows) for rows in (train, test))
    result = collect_rows(predict_ratings(train_df, test_df, tolerance=1e-7))
    assert len(result) == len(test)
    assert {row[:2]: row[3] for row in result} == pytest.approx(expected, abs=1e-6)
