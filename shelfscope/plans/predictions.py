"""Modelling jobs over a warehouse directory.

Each predictive job excludes a holdout set from training and also predicts on it, so that every run
can be evaluated. Reviews are held out from a cutoff date onwards, and products by ASIN suffix.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.models import manipulation, products, ratings, recommendations, segments
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REVIEW,
    UNKNOWN_GROUP,
)
from shelfscope.views import with_group_name

SPLIT_DATE = date(2024, 1, 1)
HOLDOUT_ASIN_SUFFIXES = ("3", "7")


def _is_holdout() -> Column:
    return F.substring("asin", -1, 1).isin(*HOLDOUT_ASIN_SUFFIXES)


def _split_reviews_by_date(
    spark: SparkSession, data_dir: str, cutoff: date
) -> list[DataFrame]:
    review = Warehouse(spark, data_dir).read(REVIEW)
    is_train = F.col("review_date") < cutoff
    return [review.filter(is_train), review.filter(~is_train)]


def debiased_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating, adjusted for reviewer bias and small sample size."""
    return ratings.debiased_product_ratings(Warehouse(spark, data_dir).read(REVIEW))


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = SPLIT_DATE
) -> DataFrame:
    """Predict the rating of each review on or after `cutoff`, training on earlier reviews."""
    return ratings.predict_ratings(*_split_reviews_by_date(spark, data_dir, cutoff))


def predict_review_usefulness(
    spark: SparkSession, data_dir: str, cutoff: date = SPLIT_DATE
) -> DataFrame:
    """Predict the usefulness of each review on or after `cutoff`, training on earlier reviews."""
    return ratings.predict_review_usefulness(
        *_split_reviews_by_date(spark, data_dir, cutoff)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = SPLIT_DATE
) -> DataFrame:
    """Recommend ten products per customer, using product links and reviews before `cutoff`."""
    train_reviews, _ = _split_reviews_by_date(spark, data_dir, cutoff)
    links = Warehouse(spark, data_dir).read(PRODUCT_SIMILAR)
    return recommendations.recommend_products(train_reviews, links)


def suggest_similar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new links per product, excluding the holdout products' links from training."""
    tables = (PRODUCT, PRODUCT_SIMILAR, PRODUCT_CATEGORY)
    product, links, product_category = Warehouse(spark, data_dir).read_all(*tables)
    train_links = links.filter(~_is_holdout())
    return recommendations.suggest_similar_links(product, train_links, product_category)


def classify_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the group from the title alone, for Unknown-group and holdout products."""
    product, groups = Warehouse(spark, data_dir).read_all(PRODUCT, PRODUCT_GROUP)
    known_groups = groups.filter(F.col("group_name") != UNKNOWN_GROUP)
    titled = with_group_name(
        product.filter(F.isnotnull("title")), known_groups, how="left"
    )
    is_labelled = F.isnotnull("group_name")
    is_train = is_labelled & ~_is_holdout()
    to_predict = titled.filter(~is_train).select(
        "asin", "title", is_labelled.alias("is_held_out")
    )
    return products.classify_product_group(titled.filter(is_train), to_predict).drop(
        "title"
    )


def estimate_salesrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log sales rank of unranked and holdout products."""
    product, *feature_tables = Warehouse(spark, data_dir).read_all(
        PRODUCT, REVIEW, PRODUCT_SIMILAR
    )
    is_held_out = F.coalesce(F.col("salesrank") > 0, F.lit(False)) & _is_holdout()
    masked_product = product.withColumn(
        "salesrank", F.when(~is_held_out, F.col("salesrank"))
    )
    holdout_flags = product.select("asin", is_held_out.alias("is_held_out"))
    return holdout_flags.join(
        products.estimate_salesrank(masked_product, *feature_tables), "asin"
    )


def segment_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by review volume, rating and usefulness."""
    return segments.segment_reviewers(Warehouse(spark, data_dir).read(REVIEW))


def suspicious_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for signs of rating manipulation, including the underlying counts."""
    tables = Warehouse(spark, data_dir).read_all(REVIEW, PRODUCT, PRODUCT_SIMILAR)
    return manipulation.score_suspicious_reviewers(*tables)
