from pyspark.sql import functions as F

from shelfscope.models.ratings import debiased_product_ratings
from tests.support import collect_rows, write_tables
from tests.test_models import assert_fair_ratings


def test_fit_shuffles_reviews_once(cost_of, reviews):
    review = reviews(6000, 20, 30)
    metrics = cost_of(lambda: debiased_product_ratings(review), broadcasts=False)
    assert [row[1] for row in metrics.rows] == [300] * 20
    assert metrics.n_shuffled < 1.5 * 6000


def test_fit_converges_with_multiple_blocks_and_a_skewed_customer(
    reviews, monkeypatch, tmp_path
):
    """Only the skewed customer reviews most products, so some home blocks have no routing entry."""
    monkeypatch.setattr("shelfscope.operators.partitions.MIN_ROWS_PER_TASK", 50)
    review = reviews(200, 2, 3).union(
        reviews(200, 20, 200).withColumn("customer_id", F.lit("BOT"))
    )
    data_dir = write_tables(tmp_path, review=collect_rows(review))
    assert_fair_ratings(debiased_product_ratings(review), data_dir)
