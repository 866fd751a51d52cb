"""Approximate quantiles and frequent items, computed in one pass with fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (1, 10, 25, 50, 75, 90)
CUSTOMER_SHARDS = 16


def rank_quantiles(
    product: DataFrame,
    category_members: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate positive-salesrank percentiles per category, to relative rank error 1/`accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        category_members.join(product.filter(F.col("salesrank") > 0), "asin")
        .groupBy("category_name")
        .agg(
            F.count("*").alias("n_products"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("salesrank", fractions, accuracy).alias("salesrank"),
        )
        .select(
            "category_name",
            "n_products",
            F.inline(F.arrays_zip("percentile", "salesrank")),
        )
        .select("category_name", "percentile", "n_products", "salesrank")
    )


def find_heavy_hitter_reviewers(
    reviews_with_group: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find all customers above `min_share` of a group's reviews, and none below half that share.

    A frequent-items sketch tracking 11 / `min_share` customers has an error below a quarter of
    `min_share`, so the threshold is set at three quarters. Each group is sharded by customer to
    avoid merging the largest group's sketches in a single task.
    """
    shard = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_SHARDS))
    k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(11 / min_share))
    frequent_items = F.call_function(
        "approx_top_k", F.col("customer_id"), k, max_items_tracked
    )
    return (
        reviews_with_group.groupBy("group_name", shard)
        .agg(F.count("*").alias("n_reviews"), frequent_items.alias("frequent"))
        .withColumn(
            "group_reviews", F.sum("n_reviews").over(Window.partitionBy("group_name"))
        )
        .select("*", F.inline("frequent").alias("customer_id", "num_reviews"))
        .filter(F.col("num_reviews") > F.col("group_reviews") * (min_share * 0.75))
        .select("group_name", "customer_id", "group_reviews", "num_reviews")
    )
