"""Defaults and validation for the review and product feeds, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.rules import (
    any_null,
    is_invalid_rating,
    exceeds_int_range,
    first_matching_case,
)
from shelfscope.operators.joins import join_summary
from shelfscope.operators.ranking import first_per_key
from shelfscope.tables import (
    BY_ENTRY,
    PRODUCT_FEED,
    RAW_REVIEW_COLUMNS,
    REVIEW_KEY,
    UNKNOWN_GROUP,
    Table,
)

REVIEW_DEFAULTS = {"votes": 0, "helpful": 0}
UNKNOWN_PRODUCT = "unknown_product"

REVIEW_QUARANTINE = Table(
    "review_quarantine",
    {"entry_id": "bigint", "reason": "string", **RAW_REVIEW_COLUMNS},
    key=("entry_id",),
    lookups=[BY_ENTRY],
)
CRAWL_QUARANTINE = Table(
    "crawl_quarantine",
    {**PRODUCT_FEED.columns, "reason": "string"},
    key=("entry_id",),
    lookups=[BY_ENTRY],
)


def apply_review_defaults(reviews: DataFrame) -> DataFrame:
    """Fill omitted `votes` and `helpful` values with their defaults, preserving explicit nulls.

    A column is omitted if it is missing from the schema or listed in the row's `omitted` array.
    """
    for name, default in REVIEW_DEFAULTS.items():
        if name not in reviews.columns:
            reviews = reviews.withColumn(name, F.lit(default).cast("bigint"))
        elif "omitted" in reviews.columns:
            default_if_omitted = F.when(F.array_contains("omitted", name), default)
            reviews = reviews.withColumn(name, F.coalesce(name, default_if_omitted))
    return reviews.drop("omitted")


def prepare_review_entries(review_feed: DataFrame) -> DataFrame:
    """Return deduplicated feed entries as `entry_id` and the review columns, with defaults."""
    return (
        apply_review_defaults(review_feed)
        .select("entry_id", *RAW_REVIEW_COLUMNS)
        .distinct()
    )


def review_validation_error() -> Column:
    """Return the first row-level constraint that a review violates, or null if it is valid."""
    return first_matching_case(
        {
            "not_null": any_null(*REVIEW_KEY),
            "rating_range": is_invalid_rating(),
            "int_range": exceeds_int_range("votes", "helpful"),
        }
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that pass validation."""
    return reviews.filter(review_validation_error().isNull())


def with_review_rejection_reason(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """Add `reason`: the validation error, else UNKNOWN_PRODUCT for an unmatched ASIN, else null."""
    known_asins = product.select("asin", F.lit(True).alias("is_known"))
    reason = F.coalesce(
        review_validation_error(), F.when(F.isnull("is_known"), UNKNOWN_PRODUCT)
    )
    return (
        join_summary(reviews, known_asins, "asin", "left")
        .withColumn("reason", reason)
        .drop("is_known")
    )


def crawl_validation_error() -> Column:
    """Return the first constraint that a crawl violates, or null if it is valid."""
    return first_matching_case(
        {
            "not_null": any_null("asin", "crawled_at"),
            "int_range": exceeds_int_range("salesrank"),
        }
    )


def filter_valid_crawls(product_feed: DataFrame) -> DataFrame:
    """Return valid crawls, with a 32-bit salesrank and a non-null group. Duplicates are kept."""
    return (
        product_feed.filter(crawl_validation_error().isNull())
        .withColumn("salesrank", F.col("salesrank").try_cast("int"))
        .fillna({"group_name": UNKNOWN_GROUP})
    )


def get_latest_crawls(crawls: DataFrame) -> DataFrame:
    """Return the latest crawl per product, so late-arriving data never overrides a newer crawl."""
    return first_per_key(crawls, ["asin"], [F.desc("crawled_at"), F.desc("entry_id")])
