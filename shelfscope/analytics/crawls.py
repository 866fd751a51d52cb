"""Product change history and as-of joins built from repeated crawls.

Each product's timeline is partitioned by hour, so a product that is crawled or reviewed very often
is still spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.clock import time_slot
from shelfscope.loading.feeds import filter_valid_crawls
from shelfscope.operators import running
from shelfscope.operators.joins import union_all
from shelfscope.operators.ranking import first_per_key
from shelfscope.sources.scratch import materialize
from shelfscope.tables import PRODUCT_VALUES


def _deduplicate_crawls(product_feed: DataFrame) -> DataFrame:
    return first_per_key(
        filter_valid_crawls(product_feed), ["asin", "crawled_at"], [F.desc("entry_id")]
    )


def _with_running_values_by_asin(
    df: DataFrame,
    columns: Mapping[str, running.ChunkedWindowFunction],
    time_col: str,
    *tiebreakers: str,
) -> DataFrame:
    hour = time_slot(time_col, minutes=60)
    return running.with_window_columns(
        df, columns, groups=["asin"], chunk=hour, order=[time_col, *tiebreakers]
    )


def product_history(product_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's title, sales rank and group.

    Consecutive crawls with the same values collapse into one row with its validity period.
    """
    tracked_values = F.struct(*PRODUCT_VALUES)
    crawls = _with_running_values_by_asin(
        _deduplicate_crawls(product_feed),
        {"before": running.lag_value(tracked_values)},
        "crawled_at",
    )
    changes = crawls.filter(~tracked_values.eqNullSafe(F.col("before"))).select(
        "asin", *PRODUCT_VALUES, F.col("crawled_at").alias("valid_from")
    )
    version_columns = {
        "version_no": running.total(F.lit(1)),
        "valid_to": running.lead_value(F.col("valid_from")),
    }
    return _with_running_values_by_asin(
        materialize(changes), version_columns, "valid_from"
    ).select(
        "asin",
        F.col("version_no").cast("int"),
        *PRODUCT_VALUES,
        "valid_from",
        "valid_to",
    )


def review_rank_asof(review_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """As-of join each review entry to its product's latest crawl at or before `received_at`.

    Crawls and reviews are unioned into one timeline and forward-filled, which avoids join fan-out.
    """
    entries = review_feed.select(
        "entry_id", "asin", F.col("received_at").alias("at")
    ).distinct()
    crawls = _deduplicate_crawls(product_feed).select(
        "asin",
        F.col("crawled_at").alias("at"),
        F.struct("crawled_at", "salesrank").alias("crawl"),
    )
    timeline = union_all([crawls, entries.filter(F.isnotnull("asin"))])
    timeline = timeline.withColumn("is_review", F.isnull("crawl"))
    filled = _with_running_values_by_asin(
        timeline, {"seen": running.last_non_null(F.col("crawl"))}, "at", "is_review"
    )
    joined = union_all([filled.filter("is_review"), entries.filter(F.isnull("asin"))])
    return joined.select("entry_id", "asin", "seen.*")
