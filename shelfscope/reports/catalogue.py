"""Catalogue-wide reports. Ties are broken by ascending key, so a top-k list never exceeds k."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import (
    merge_usefulness_totals,
    rounded_mean_usefulness,
    sum_columns,
    usefulness_total,
)
from shelfscope.operators.partitions import aggregate_in_bounded_tasks
from shelfscope.operators.ranking import top_k


def best_sellers(products: DataFrame, per: str, k: int = 10) -> DataFrame:
    """Return the `k` rows with the lowest positive salesrank for each `per`, ranked in `place`."""
    return top_k(
        products.filter(F.col("salesrank") > 0), [per], ["salesrank", "asin"], k
    )


def top_sellers_per_group(products_with_group: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` sellers per group. The input must have a `group_name` column."""
    ranked = best_sellers(products_with_group, "group_name", k)
    return ranked.select("group_name", "place", "asin", "title", "salesrank")


def reviews_per_customer(
    reviews: DataFrame, per: str = "group_name", *more: str
) -> DataFrame:
    """Count reviews by `per`, any `more` columns and customer_id, as `num_reviews`."""
    return reviews.groupBy(per, *more, "customer_id").agg(
        F.count("*").alias("num_reviews")
    )


def count_reviews_by_group(
    reviews_with_group: DataFrame, review: DataFrame | None = None
) -> DataFrame:
    """Run `reviews_per_customer` by group, keeping task size bounded as the input grows.

    `review` is the input before the group join. It is only used to size tasks without that join.
    """
    size_reference = reviews_with_group if review is None else review
    return aggregate_in_bounded_tasks(
        reviews_per_customer, reviews_with_group, "customer_id", size_reference
    )


def most_active_reviewers(
    counts: DataFrame, per: str = "group_name", k: int = 10
) -> DataFrame:
    """Return the top `k` rows of `reviews_per_customer` by review count for each `per`."""
    ranked = top_k(counts, [per], [F.desc("num_reviews"), "customer_id"], k)
    return ranked.select(per, "place", "customer_id", "num_reviews")


def top_reviewers_per_group(
    reviews_with_group: DataFrame, k: int = 10, review: DataFrame | None = None
) -> DataFrame:
    """Return the `k` customers with the most reviews for each `group_name`.

    `review` is only used to size tasks, as in `count_reviews_by_group`.
    """
    return most_active_reviewers(
        count_reviews_by_group(reviews_with_group, review), k=k
    )


def product_usefulness(review: DataFrame) -> DataFrame:
    """Aggregate to (asin, n_reviews, usefulness), the shared input of both usefulness reports."""
    return review.groupBy("asin").agg(
        F.count("*").alias("n_reviews"), usefulness_total().alias("usefulness")
    )


def category_usefulness(
    product_totals: DataFrame, category_members: DataFrame
) -> DataFrame:
    """Roll up to (category_name, n_reviews, usefulness), avoiding a per-review join fan-out."""
    return (
        category_members.join(product_totals, "asin")
        .groupBy("category_name")
        .agg(
            *sum_columns("n_reviews"),
            merge_usefulness_totals("usefulness").alias("usefulness"),
        )
    )


def _top_by_usefulness(totals: DataFrame, key: str, k: int) -> DataFrame:
    means = totals.select(
        key, rounded_mean_usefulness("usefulness").alias("avg_usefulness")
    )
    return top_k(means, [], [F.desc_nulls_first("avg_usefulness"), key], k)


def top_useful_products(
    product_totals: DataFrame, product: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` stored products by mean usefulness, joining titles only after ranking."""
    ranked = _top_by_usefulness(
        product_totals.join(product.select("asin"), "asin"), "asin", k
    )
    return product.join(F.broadcast(ranked), "asin").select(
        "place", "asin", "title", "avg_usefulness"
    )


def top_useful_categories(
    product_totals: DataFrame, category_members: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` categories by mean usefulness over all reviews of their products."""
    ranked = _top_by_usefulness(
        category_usefulness(product_totals, category_members), "category_name", k
    )
    return ranked.select("place", "category_name", "avg_usefulness")
