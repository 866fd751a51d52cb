from shelfscope.analytics.co_reviews import co_reviewed_products
from shelfscope.plans import analyses
from shelfscope.plans.sql import load_statements
from shelfscope.tables import PRODUCT_SIMILAR
from tests.support import assert_matches_sql, frame


def test_single_customer_pairs_are_not_shuffled(spark, cost_of, reviews):
    """Ten baskets of 200 products expand to 199,000 pairs."""
    inputs = reviews(2000, 2000, 200), frame(spark, PRODUCT_SIMILAR, [])
    cost = cost_of(lambda: co_reviewed_products(*inputs))
    assert cost.rows == []
    assert cost.n_shuffled < 40_000


def test_splitting_a_hot_product_preserves_results(
    spark, folders, monkeypatch, rows_per_task
):
    monkeypatch.setattr("shelfscope.analytics.co_reviews.MAX_BASKETS", 3)
    rows_per_task(500)
    result = analyses.co_reviewed_products(spark, folders["awkward"])
    assert_matches_sql(
        result, load_statements()["co_reviewed_products"], folders["awkward"]
    )
