"""Wide summary tables with one row per product or per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import (
    mean_rating,
    rating_totals,
    sum_columns,
    usefulness,
)
from shelfscope.operators.joins import join_summary, union_all
from shelfscope.views import with_group_name

TOTAL_COLUMNS = ("n_reviews", "n_rated", "rating_sum", "n_judged", "usefulness_sum")


def _aggregate_by_product_and_customer(review: DataFrame) -> DataFrame:
    return review.groupBy("asin", "customer_id").agg(
        *rating_totals(),
        F.count(usefulness()).alias("n_judged"),
        F.sum(usefulness()).alias("usefulness_sum"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )


def _mean_usefulness() -> Column:
    return F.try_divide("usefulness_sum", "n_judged")


def product_scorecard(
    product: DataFrame,
    product_group: DataFrame,
    review: DataFrame,
    product_category: DataFrame,
    product_similar: DataFrame,
) -> DataFrame:
    """Return every product with its review statistics and its category and link counts."""
    review_stats = (
        _aggregate_by_product_and_customer(review)
        .groupBy("asin")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            F.count("*").alias("n_reviewers"),
            F.min("first_review").alias("first_review"),
            F.max("last_review").alias("last_review"),
        )
    )
    count_sources = {
        "n_categories": product_category.select("asin"),
        "n_links_out": product_similar.select("asin"),
        "n_links_in": product_similar.select(F.col("similar_asin").alias("asin")),
    }
    indicators = union_all(
        df.withColumn(name, F.lit(1)) for name, df in count_sources.items()
    )
    return (
        with_group_name(product, product_group, how="left")
        .join(review_stats, "asin", "left")
        .join(
            indicators.groupBy("asin").agg(*sum_columns(*count_sources)), "asin", "left"
        )
        .fillna(0, ["n_reviews", "n_reviewers", *count_sources])
        .select(
            "asin",
            "group_name",
            "salesrank",
            "n_reviews",
            "n_reviewers",
            mean_rating().alias("avg_rating"),
            _mean_usefulness().alias("avg_usefulness"),
            "first_review",
            "last_review",
            *count_sources,
        )
    )


def reviewer_profiles(
    review: DataFrame, product: DataFrame, product_group: DataFrame
) -> DataFrame:
    """Return each customer's activity, usefulness, favourite group and `rating_gap`.

    `rating_gap` is the average amount by which the customer's ratings exceed other customers' mean
    rating of the same products.
    """
    group_names = with_group_name(product, product_group).select("asin", "group_name")
    product_totals = review.groupBy("asin").agg(
        F.sum("rating").alias("all_sum"), F.count("rating").alias("all_rated")
    )
    leave_one_out_mean = F.try_divide(
        F.col("all_sum") - F.col("rating_sum"), F.col("all_rated") - F.col("n_rated")
    )
    product_stats = product_totals.join(group_names, "asin", "left")
    customer_group_totals = (
        join_summary(_aggregate_by_product_and_customer(review), product_stats, "asin")
        .groupBy("customer_id", "group_name")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            F.count("*").alias("n_products"),
            F.sum(F.col("rating_sum") - F.col("n_rated") * leave_one_out_mean).alias(
                "gap_sum"
            ),
            F.sum(F.when(leave_one_out_mean.isNotNull(), F.col("n_rated"))).alias(
                "n_compared"
            ),
        )
    )
    group_sort_key = F.when(
        F.isnotnull("group_name"), F.struct(-F.col("n_reviews"), "group_name")
    )
    return (
        customer_group_totals.groupBy("customer_id")
        .agg(
            *sum_columns(*TOTAL_COLUMNS, "n_products", "gap_sum", "n_compared"),
            F.min(group_sort_key)["group_name"].alias("favourite_group"),
        )
        .select(
            "customer_id",
            "n_reviews",
            "n_products",
            mean_rating().alias("avg_rating"),
            F.try_divide("gap_sum", "n_compared").alias("rating_gap"),
            _mean_usefulness().alias("avg_usefulness"),
            "favourite_group",
        )
    )
