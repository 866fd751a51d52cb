"""Product-level reports. Each is computed for every product in its input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import rounded_mean
from shelfscope.operators.ranking import top_k, top_k_distinct
from shelfscope.tables import REVIEW_VALUES
from shelfscope.views import get_links_with_salesrank


def _top_reviews(review: DataFrame, rating_order: Column, k: int) -> DataFrame:
    order_by = [
        rating_order,
        F.desc_nulls_first("helpful"),
        "review_date",
        "customer_id",
    ]
    ranked = top_k(review, ["asin"], order_by, k)
    return ranked.select("asin", "place", "review_date", "customer_id", *REVIEW_VALUES)


def top_positive_reviews(review: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` highest-rated reviews, most helpful first on ties. Nulls sort as largest."""
    return _top_reviews(review, F.desc_nulls_first("rating"), k)


def top_negative_reviews(review: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` lowest-rated reviews, most helpful first on ties. Nulls sort as largest."""
    return _top_reviews(review, F.asc_nulls_last("rating"), k)


def better_selling_similar(
    product_similar: DataFrame, product: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` similar products with a lower salesrank, including ranks below 1."""
    better_selling = get_links_with_salesrank(product_similar, product).filter(
        F.col("salesrank") < F.col("own_rank")
    )
    ranked = top_k_distinct(better_selling, ["asin"], ["salesrank", "similar_asin"], k)
    return ranked.select("asin", "place", "similar_asin", "title", "salesrank")


def daily_avg_rating(review: DataFrame) -> DataFrame:
    """Return the non-cumulative mean rating per product and day, rounded to two decimals."""
    mean = rounded_mean(F.sum("rating"), F.count("rating"))
    return review.groupBy("asin", "review_date").agg(mean.alias("avg_rating"))
