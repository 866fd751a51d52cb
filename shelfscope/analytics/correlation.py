"""Correlation of sales rank with review volume and rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import join_summary
from shelfscope.operators.running import total, with_window_columns
from shelfscope.sources.scratch import materialize
from shelfscope.views import with_group_name

# Bucket width for each measure. Buckets are ranked in separate tasks.
RANK_BUCKET_WIDTHS = {"salesrank": 16384.0, "volume": 16384.0, "rating": 1 / 1024}


def _add_average_ranks(values: DataFrame) -> DataFrame:
    """Add `rank` within each (group_name, measure), giving ties their average rank.

    Only distinct values are sorted, bucket by bucket, so neither a dominant group nor a frequent
    value skews a single task.
    """
    group_cols = ["group_name", "measure"]
    bucket_widths = F.map_from_arrays(
        F.lit(list(RANK_BUCKET_WIDTHS)), F.lit(list(RANK_BUCKET_WIDTHS.values()))
    )
    value_counts = with_window_columns(
        values.groupBy(*group_cols, "value").count(),
        {"last_rank": total(F.col("count"))},
        groups=group_cols,
        chunk=F.floor(F.col("value") / bucket_widths[F.col("measure")]),
        order=["value"],
    )
    rank = (F.col("last_rank") - (F.col("count") - 1) / 2).alias("rank")
    return join_summary(
        values, value_counts.select(*group_cols, "value", rank), [*group_cols, "value"]
    )


def _spearman_rho(measure: str) -> Column:
    stddev_product = F.stddev_pop("salesrank") * F.stddev_pop(measure)
    return F.round(
        F.try_divide(F.covar_pop("salesrank", measure), stddev_product), 6
    ).alias(f"rho_{measure}")


def salesrank_review_correlation(
    product: DataFrame, product_group: DataFrame, review: DataFrame
) -> DataFrame:
    """Compute Spearman's rho of salesrank with rating count and mean rating, per product group."""
    rating_stats = (
        review.filter(F.isnotnull("rating"))
        .groupBy("asin")
        .agg(F.count("*").alias("volume"), F.avg("rating").alias("rating"))
    )
    ranked_products = (
        with_group_name(product, product_group)
        .filter(F.col("salesrank") > 0)
        .drop("title")
    )
    values = materialize(ranked_products.join(rating_stats, "asin")).unpivot(
        ["group_name", "asin"], list(RANK_BUCKET_WIDTHS), "measure", "value"
    )
    return (
        _add_average_ranks(values)
        .groupBy("group_name", "asin")
        .agg(
            *(
                F.max(F.when(F.col("measure") == m, F.col("rank"))).alias(m)
                for m in RANK_BUCKET_WIDTHS
            )
        )
        .groupBy("group_name")
        .agg(
            F.count("*").alias("n_products"),
            _spearman_rho("volume"),
            _spearman_rho("rating"),
        )
    )
