"""Detect signs of rating manipulation. The score ranks accounts for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.analytics.timelines import review_bursts
from shelfscope.operators.joins import join_summary
from shelfscope.operators.pairs import to_directed_pairs
from shelfscope.operators.ranking import first_per_key
from shelfscope.operators.sets import probe_shared_members, with_pair_attributes
from shelfscope.sources.scratch import materialize, materialize_with_metrics
from shelfscope.tables import GUEST_ACCOUNT
from shelfscope.views import get_valid_links, to_undirected_edges

SIGNAL_COLUMNS = (
    "n_in_bursts",
    "n_against_crowd",
    "n_quick_repeats",
    "n_rivals_panned",
)
MIN_CONSENSUS_SIZE = 5
OUTLIER_RATING_DISTANCE = 2.0
# Two bursts of an account are paired if at most this many of its other bursts lie between them.
INCIDENTAL_BURSTS = 3


def _flag_reviews(review: DataFrame) -> DataFrame:
    """Flag reviews written in a burst (`in_burst`) and outlier ratings (`against_crowd`)."""
    bursts = review_bursts(review).select(
        "asin", "review_date", F.lit(True).alias("in_burst")
    )
    rating_stats = review.groupBy("asin").agg(
        F.sum("rating").alias("sum"), F.count("rating").alias("n")
    )
    leave_one_out_mean = F.when(
        F.col("n") > MIN_CONSENSUS_SIZE,
        (F.col("sum") - F.col("rating")) / (F.col("n") - 1),
    )
    enriched = join_summary(
        join_summary(review, rating_stats, "asin"),
        bursts,
        ["asin", "review_date"],
        "left",
    )
    is_outlier = (
        F.abs(F.col("rating") - leave_one_out_mean) >= OUTLIER_RATING_DISTANCE
    ).alias("against_crowd")
    return enriched.select(
        "customer_id", "asin", "review_date", "rating", "in_burst", is_outlier
    )


def _count_downrated_competitors(reviews: DataFrame, links: DataFrame) -> DataFrame:
    """Count, per customer, the products they rated one star that are linked to one rated five."""

    def make_cohort_key(asin_col: str, rating: Column | int) -> Column:
        return F.struct(F.col(asin_col).alias("asin"), F.lit(rating).alias("rating"))

    cohorts = reviews.filter(F.col("rating").isin(1, 5))
    cohorts = cohorts.select(
        make_cohort_key("asin", F.col("rating")).alias("camp"), "customer_id"
    ).distinct()
    cohort_sizes = cohorts.groupBy("camp").agg(F.count("*").alias("size"))
    competitor_pairs = to_directed_pairs(
        to_undirected_edges(links), "panned", "praised"
    ).select(
        make_cohort_key("panned", 1).alias("low"),
        make_cohort_key("praised", 5).alias("high"),
    )
    return (
        probe_shared_members(
            with_pair_attributes(competitor_pairs, cohort_sizes, "camp"),
            cohorts,
            "camp",
        )
        .filter("is_shared")
        .groupBy("customer_id")
        .agg(F.count_distinct("low").alias("n_rivals_panned"))
    )


def _find_coordinated_groups(daily_bursts: DataFrame) -> DataFrame:
    """Return (customer_id, crew_size): each account's largest group sharing a pair of bursts.

    Expects one burst per account and day. Group members may differ in their other bursts.
    """
    burst = F.struct("review_date", "asin", "rating")
    account_window = Window.partitionBy("customer_id").orderBy("review_date")
    next_bursts = F.collect_list(burst).over(
        account_window.rowsBetween(1, INCIDENTAL_BURSTS + 1)
    )
    burst_pairs = daily_bursts.withColumn("following", next_bursts).select(
        "customer_id", burst.alias("first"), F.explode("following").alias("second")
    )
    group_sizes = burst_pairs.groupBy("first", "second").count()
    by_account = join_summary(burst_pairs, group_sizes, ["first", "second"]).groupBy(
        "customer_id"
    )
    return by_account.agg(F.max("count").alias("crew_size"))


def _binomial_log_likelihood_ratio(
    hits: Column, trials: Column, baseline_rate: float
) -> Column:
    """Return the binomial log-likelihood ratio of a rate above `baseline_rate`, otherwise 0."""
    if not 0 < baseline_rate < 1:
        return F.lit(0.0)
    rate = hits / trials
    miss_term = F.coalesce(
        (trials - hits) * F.log((1 - rate) / (1 - baseline_rate)), F.lit(0.0)
    )
    return F.when(
        rate > baseline_rate, hits * F.log(rate / baseline_rate) + miss_term
    ).otherwise(0.0)


def score_suspicious_reviewers(
    review: DataFrame, product: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Return one row per account, except the guest account, with its `score` and signal counts.

    SIGNAL_COLUMNS count reviews that are part of a burst, have an outlier rating, repeat a product
    already reviewed that month, or give one star to a competitor of a product rated five. Each
    signal adds the log-likelihood ratio of its rate against the rate across all accounts, so an
    isolated review contributes little and a repeated pattern a lot.

    `crew_size` is the size of the largest group with which the account shares a pair of bursts,
    with the same ratings. Its logarithm is added once per review in a burst.
    """
    reviews = materialize(
        _flag_reviews(review).filter(F.col("customer_id") != GUEST_ACCOUNT)
    )
    # Keep one burst per account and day, because all editions of a work show the same burst.
    burst_reviews = reviews.filter("in_burst").select(
        "customer_id", "review_date", "asin", "rating"
    )
    daily_bursts = first_per_key(
        burst_reviews, ["customer_id", "review_date"], ["asin"]
    )
    group_sizes = _find_coordinated_groups(daily_bursts)
    competitor_counts = _count_downrated_competitors(
        reviews, get_valid_links(product_similar, product)
    )
    month = F.trunc("review_date", "month")
    accounts = (
        reviews.groupBy("customer_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if("in_burst").alias("n_in_bursts"),
            F.count_if("against_crowd").alias("n_against_crowd"),
            (F.count("*") - F.count_distinct("asin", month)).alias("n_quick_repeats"),
        )
        .join(competitor_counts, "customer_id", "left")
        .join(group_sizes, "customer_id", "left")
        .fillna({"n_rivals_panned": 0, "crew_size": 1})
    )
    rate_exprs = {
        signal: F.try_divide(F.sum(signal), F.sum("n_reviews"))
        for signal in SIGNAL_COLUMNS
    }
    accounts, baseline_rates = materialize_with_metrics(accounts, **rate_exprs)
    score = F.col("n_in_bursts") * F.log("crew_size")
    for signal in SIGNAL_COLUMNS:
        score = score + _binomial_log_likelihood_ratio(
            F.col(signal), F.col("n_reviews"), baseline_rates[signal] or 0
        )
    return accounts.withColumn("score", F.round(score, 6))
