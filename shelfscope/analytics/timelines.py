"""Time-series analyses of reviews.

Reviews are pre-aggregated by day or month, so window partition sizes are bounded by the date range,
however many reviews a product or customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfscope.functions.means import mean_rating, rating_totals, sum_columns
from shelfscope.operators.joins import union_all
from shelfscope.operators.partitions import compute_task_count

ROLLUP_LEVELS = ("group_name", "review_year", "review_month")
GRAINS = ("all", "group", "year", "month")


def _daily_totals(review: DataFrame) -> DataFrame:
    daily = review.groupBy("asin", "review_date").agg(*rating_totals())
    return daily.withColumn("day", F.unix_date("review_date"))


def _day_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("asin").orderBy("day").rangeBetween(start, end)


def _mean_rating_over(window: WindowSpec) -> Column:
    return F.try_divide(F.sum("rating_sum").over(window), F.sum("n_rated").over(window))


def running_avg_rating(review: DataFrame) -> DataFrame:
    """Compute cumulative and rolling 30-day rating counts and means per product and rating date."""
    cumulative_window = _day_range_window(Window.unboundedPreceding, 0)
    rolling_window = _day_range_window(-29, 0)
    return _daily_totals(review.filter(F.isnotnull("rating"))).select(
        "asin",
        "review_date",
        F.sum("n_rated").over(cumulative_window).alias("n_to_date"),
        _mean_rating_over(cumulative_window).alias("avg_to_date"),
        F.sum("n_rated").over(rolling_window).alias("n_30_days"),
        _mean_rating_over(rolling_window).alias("avg_30_days"),
    )


def review_bursts(
    review: DataFrame, min_reviews: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days on which a product's review count spikes.

    The count must be at least `min_reviews` and exceed the total over the preceding `prior_days`.
    """
    daily_stats = _daily_totals(review).select(
        "asin",
        "review_date",
        "n_reviews",
        F.coalesce(
            F.sum("n_reviews").over(_day_range_window(-prior_days, -1)), F.lit(0)
        ).alias("n_prior"),
        mean_rating().alias("avg_rating"),
        _mean_rating_over(_day_range_window(Window.unboundedPreceding, -1)).alias(
            "avg_before"
        ),
    )
    n_reviews = F.col("n_reviews")
    return daily_stats.filter(
        (n_reviews >= min_reviews) & (n_reviews > F.col("n_prior"))
    )


def reviewer_cohorts(review: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by month of first review."""
    active_months = review.select(
        "customer_id", F.trunc("review_date", "month").alias("month")
    ).distinct()
    months_later = F.months_between("month", "cohort_month").cast("int")
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def _add_first_occurrence_flags(
    monthly: DataFrame, key: str, n_tasks: int
) -> DataFrame:
    """For each grain, flag the first occurrence of each `key` value within each rollup cell.

    Summing the flags gives exact distinct counts without replicating the rows once per grain.
    """
    window = Window.partitionBy(key).orderBy(*ROLLUP_LEVELS)
    is_first = F.row_number().over(window) == 1
    flags = {f"{key}_{GRAINS[0]}": is_first.cast("int")}
    for grain, level in zip(GRAINS[1:], ROLLUP_LEVELS):
        is_first = is_first | (F.lag(level).over(window) != F.col(level))
        flags[f"{key}_{grain}"] = is_first.cast("int")
    return monthly.repartition(n_tasks, key).withColumns(flags).drop(key)


def review_rollup(
    reviews_with_group: DataFrame, n_reviews: int | None = None
) -> DataFrame:
    """Roll up reviews, distinct customers and products, and mean rating by group, year and month.

    `n_reviews` only determines the number of partitions. An estimate is enough and avoids a count.
    """
    n_tasks = compute_task_count(
        reviews_with_group.sparkSession, n_reviews or reviews_with_group.count()
    )
    dated = reviews_with_group.withColumns(
        {"review_year": F.year("review_date"), "review_month": F.month("review_date")}
    )
    product_keys, customer_keys = (
        (key, *ROLLUP_LEVELS) for key in ("asin", "customer_id")
    )
    monthly = {
        "asin": dated.repartition(n_tasks, *product_keys)
        .groupBy(*product_keys)
        .agg(*rating_totals()),
        "customer_id": dated.select(*customer_keys)
        .repartition(n_tasks, *customer_keys)
        .distinct(),
    }
    flagged = union_all(
        _add_first_occurrence_flags(monthly[key], key, n_tasks) for key in monthly
    )
    sum_exprs = sum_columns(
        *(name for name in flagged.columns if name not in ROLLUP_LEVELS)
    )
    n_levels = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    monthly_totals = flagged.groupBy(*ROLLUP_LEVELS).agg(*sum_exprs)
    rolled_up = monthly_totals.rollup(*ROLLUP_LEVELS).agg(
        *sum_exprs, n_levels.alias("n_levels")
    )

    def distinct_count(key: str) -> Column:
        return F.get(F.array(*(f"{key}_{grain}" for grain in GRAINS)), "n_levels")

    return rolled_up.select(
        F.get(F.lit(list(GRAINS)), "n_levels").alias("grain"),
        *ROLLUP_LEVELS,
        "n_reviews",
        distinct_count("customer_id").alias("n_reviewers"),
        distinct_count("asin").alias("n_products"),
        mean_rating().alias("avg_rating"),
    )
