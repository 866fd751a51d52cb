"""Approximate distinct customer counts from mergeable sketches.

Customer ids are hashed before being added to a sketch, because sketches ignore empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import sum_columns
from shelfscope.sources.warehouse import Warehouse, read_files
from shelfscope.tables import PRODUCT, PRODUCT_GROUP, REVIEW, Table
from shelfscope.views import get_reviews_with_group

# Log2 of the sketch sizes. Both give a standard error of about 1%.
THETA_LG_NOM_ENTRIES = 13
HLL_LG_CONFIG_K = 14

MONTHLY_AUDIENCE = Table(
    "monthly_audience",
    {
        "group_name": "string",
        "review_month": "date",
        "n_reviews": "bigint",
        "audience": "binary",
    },
    key=("group_name", "review_month"),
)
SUMMARISED_PATHS = Table("summarised_path", {"path": "string"}, key=("path",))


def estimate_category_reviewers(
    review: DataFrame, category_members: DataFrame
) -> DataFrame:
    """Return the exact review count and approximate distinct reviewer count per category.

    One sketch is built per product and then merged by category. Theta sketches give the same
    estimate regardless of merge order.
    """
    product_sketches = review.groupBy("asin").agg(
        F.count("*").alias("n_reviews"),
        F.theta_sketch_agg(F.xxhash64("customer_id"), THETA_LG_NOM_ENTRIES).alias(
            "audience"
        ),
    )
    n_reviewers = F.theta_sketch_estimate(
        F.theta_union_agg("audience", THETA_LG_NOM_ENTRIES)
    )
    return (
        category_members.join(product_sketches, "asin")
        .groupBy("category_name")
        .agg(*sum_columns("n_reviews"), n_reviewers.alias("n_reviewers"))
    )


def build_monthly_audiences(reviews_with_group: DataFrame) -> DataFrame:
    """Build MONTHLY_AUDIENCE rows, each with a count and a HyperLogLog sketch of at most 17 kB."""
    month = F.trunc("review_date", "month").alias("review_month")
    return reviews_with_group.groupBy("group_name", month).agg(
        F.count("*").alias("n_reviews"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LG_CONFIG_K).alias("audience"),
    )


def merge_audiences(
    existing: DataFrame, new_reviews_with_group: DataFrame
) -> DataFrame:
    """Merge newly loaded reviews into the existing monthly summaries."""
    return (
        existing.unionByName(build_monthly_audiences(new_reviews_with_group))
        .groupBy(*MONTHLY_AUDIENCE.key)
        .agg(*sum_columns("n_reviews"), F.hll_union_agg("audience").alias("audience"))
    )


def update_audiences(warehouse: Warehouse, output: Warehouse) -> DataFrame:
    """Refresh the monthly summaries in `output` from `warehouse` and return them.

    If the source tables have only been appended to since the last run, the refresh is incremental.
    Sketches do not support deletion, so an update, delete or compaction triggers a full rebuild.
    """
    source_paths = {
        path for t in (REVIEW, PRODUCT, PRODUCT_GROUP) for path in warehouse.paths(t)
    }
    with output.change():
        output.create_missing([MONTHLY_AUDIENCE, SUMMARISED_PATHS])
        existing = output.read(MONTHLY_AUDIENCE)
        processed_paths = {path for (path,) in output.read(SUMMARISED_PATHS).collect()}
        if not processed_paths <= source_paths:
            existing, processed_paths = existing.limit(0), set()
        new_paths = [
            path for path in warehouse.paths(REVIEW) if path not in processed_paths
        ]
        reviews = read_files(warehouse.spark, REVIEW, new_paths)
        new_reviews = get_reviews_with_group(
            reviews, *warehouse.read_all(PRODUCT, PRODUCT_GROUP)
        )
        paths_df = output.spark.range(1).select(
            F.explode(F.lit(sorted(source_paths))).alias("path")
        )
        summaries = merge_audiences(existing, new_reviews)
        output.write(replace={MONTHLY_AUDIENCE: summaries, SUMMARISED_PATHS: paths_df})
    return output.read(MONTHLY_AUDIENCE)


def estimate_rolling_reach(audiences: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct customers over a trailing window of `months` for each summarised month."""
    months_ahead = F.col("months_ahead")
    reach = F.hll_sketch_estimate(F.hll_union_agg("audience"))
    return (
        audiences.withColumn("months_ahead", F.explode(F.lit(list(range(months)))))
        .groupBy(
            "group_name",
            F.add_months("review_month", months_ahead).alias("review_month"),
        )
        .agg(
            F.sum(F.when(months_ahead == 0, F.col("n_reviews"))).alias("n_reviews"),
            reach.alias(f"reach_{months}_months"),
        )
        .filter(F.isnotnull("n_reviews"))
    )
