"""Sketch-based estimation jobs over a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sketches import distributions, reach, twins
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import CATEGORY, PRODUCT, PRODUCT_CATEGORY, PRODUCT_GROUP, REVIEW
from shelfscope.views import get_category_members, get_reviews_with_group


def _read_grouped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_reviews_with_group(
        *Warehouse(spark, data_dir).read_all(REVIEW, PRODUCT, PRODUCT_GROUP)
    )


def approx_category_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in each category."""
    review, *categories = Warehouse(spark, data_dir).read_all(
        REVIEW, PRODUCT_CATEGORY, CATEGORY
    )
    return reach.estimate_category_reviewers(review, get_category_members(*categories))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate each group's rolling 12-month distinct customers."""
    output = Warehouse.for_output(spark, output_dir)
    return reach.estimate_rolling_reach(
        reach.update_audiences(Warehouse(spark, data_dir), output)
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales rank quantiles per category, for comparing a product with its peers."""
    product, *categories = Warehouse(spark, data_dir).read_all(
        PRODUCT, PRODUCT_CATEGORY, CATEGORY
    )
    return distributions.rank_quantiles(product, get_category_members(*categories))


def approx_heavy_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that write more than about 0.1% of a group's reviews."""
    return distributions.find_heavy_hitter_reviewers(
        _read_grouped_reviews(spark, data_dir)
    )


def approx_audience_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with nearly identical reviewer sets."""
    return twins.find_similar_audiences(Warehouse(spark, data_dir).read(REVIEW))
