"""Detect editions of the same work by their identical review sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.sets import group_identical_sets
from shelfscope.tables import REVIEW_KEY


def shared_review_editions(review: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Return products whose set of (customer, date, rating) equals that of another product."""
    edition_groups = group_identical_sets(
        review.select(*REVIEW_KEY, "rating"), "asin", min_reviews
    )
    return edition_groups.filter(F.col("family_size") > 1).select(
        "asin",
        F.col("family").alias("family_asin"),
        "family_size",
        F.col("set_size").alias("n_reviews"),
    )
