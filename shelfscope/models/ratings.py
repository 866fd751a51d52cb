"""Debiased product ratings, and predictions for individual reviews."""

from __future__ import annotations

from statistics import mean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import usefulness
from shelfscope.functions.rules import RATING_RANGE, rating_if_valid
from shelfscope.models.effects import fit_effects
from shelfscope.operators.joins import join_summary
from shelfscope.tables import REVIEW_KEY

RATING_SHRINKAGE = 5.0
USEFULNESS_SHRINKAGE = 2.0
MIN_VOTES = 3
NEUTRAL_USEFULNESS = 0.5


def _clip_and_round(value: Column, low: float, high: float) -> Column:
    """Clip to [low, high] and round off floating-point noise that depends on summation order."""
    return F.round(F.least(F.greatest(value, F.lit(low)), F.lit(high)), 6)


def debiased_product_ratings(review: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return each product's rating, corrected for customer bias and small sample size."""
    effects = fit_effects(
        review, F.col("rating"), RATING_SHRINKAGE, tolerance, keep_customers=False
    )
    fair_rating = (F.col("effect") + effects.mean).alias("fair_rating")
    return effects.products.select(
        "asin", F.col("n_values").alias("n_ratings"), fair_rating
    )


def predict_ratings(
    train_df: DataFrame, target_df: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Predict the rating for each review key in `target_df`.

    `tolerance` is the convergence threshold for `fit_effects`.
    """
    effects = fit_effects(
        train_df,
        F.col("rating"),
        RATING_SHRINKAGE,
        tolerance,
        default=mean(RATING_RANGE),
    )
    predicted = _clip_and_round(F.col("expected"), *RATING_RANGE).alias(
        "predicted_rating"
    )
    return effects.predict(target_df.select(*REVIEW_KEY), "expected").select(
        *REVIEW_KEY, predicted
    )


def predict_review_usefulness(
    train_df: DataFrame, target_df: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Predict the share of helpful votes for each review in `target_df` from its key and rating.

    The prediction is the mean usefulness for that rating plus the product and customer effects.
    Training uses only reviews with at least MIN_VOTES votes and a valid helpful count.
    `tolerance` is the convergence threshold for `fit_effects`.
    """
    stars = rating_if_valid().alias("stars")
    labelled = train_df.filter(
        (F.col("votes") >= MIN_VOTES) & F.col("helpful").between(0, F.col("votes"))
    ).select("asin", "customer_id", stars, usefulness().alias("usefulness"))
    # At most six rows: one per valid rating, and one for reviews without a valid rating.
    baselines = F.broadcast(
        labelled.groupBy("stars").agg(F.avg("usefulness").alias("usual"))
    )
    residual = F.col("usefulness") - F.col("usual")
    train_with_baseline = join_summary(labelled, baselines, "stars")
    effects = fit_effects(
        train_with_baseline, residual, USEFULNESS_SHRINKAGE, tolerance
    )

    target_with_baseline = join_summary(
        target_df.select(*REVIEW_KEY, stars), baselines, "stars", "left"
    )
    expected = F.coalesce("usual", F.lit(NEUTRAL_USEFULNESS)) + F.col("surprise")
    predicted = _clip_and_round(expected, 0, 1).alias("predicted_usefulness")
    return effects.predict(target_with_baseline, "surprise").select(
        *REVIEW_KEY, predicted
    )
