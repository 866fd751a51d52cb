"""Exact analytics jobs over a warehouse directory, its feeds and its dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.analytics import (
    categories,
    co_reviews,
    correlation,
    crawls,
    editions,
    links,
    profiles,
    timelines,
)
from shelfscope.ingest import strict
from shelfscope.sources.dump_files import read_dump_lines
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_FEED,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REVIEW,
    REVIEW_FEED,
)
from shelfscope.views import get_category_members, get_reviews_with_group


def running_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative and 30-day rolling average rating per product and review date."""
    return timelines.running_avg_rating(Warehouse(spark, data_dir).read(REVIEW))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in a product's review volume and report the change in its rating."""
    return timelines.review_bursts(Warehouse(spark, data_dir).read(REVIEW))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reviewer retention, with cohorts defined by the month of the first review."""
    return timelines.reviewer_cohorts(Warehouse(spark, data_dir).read(REVIEW))


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review volume, reviewers and rating by group, year and month, with subtotals."""
    review, *group_tables = Warehouse(spark, data_dir).read_all(
        REVIEW, PRODUCT, PRODUCT_GROUP
    )
    return timelines.review_rollup(
        get_reviews_with_group(review, *group_tables), review.count()
    )


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's title, rank and group."""
    history = crawls.product_history(Warehouse(spark, data_dir).read(PRODUCT_FEED))
    output = Warehouse.for_output(spark, output_dir)
    return output.publish("product_history", history, ["asin", "version_no"])


def review_rank_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming review to its product's sales rank as of the review's arrival time."""
    return crawls.review_rank_asof(
        *Warehouse(spark, data_dir).read_all(REVIEW_FEED, PRODUCT_FEED)
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide summary row per product from its reviews, categories and links."""
    tables = (PRODUCT, PRODUCT_GROUP, REVIEW, PRODUCT_CATEGORY, PRODUCT_SIMILAR)
    return profiles.product_scorecard(*Warehouse(spark, data_dir).read_all(*tables))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's activity, rating bias, usefulness and favourite group."""
    tables = Warehouse(spark, data_dir).read_all(REVIEW, PRODUCT, PRODUCT_GROUP)
    return profiles.reviewer_profiles(*tables)


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best sellers and ten most active customers in each category."""
    warehouse = Warehouse(spark, data_dir)
    members = get_category_members(*warehouse.read_all(PRODUCT_CATEGORY, CATEGORY))
    return categories.category_leaders(members, *warehouse.read_all(PRODUCT, REVIEW))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up products and reviews over the dump's category tree, counting each once per node."""
    entries = strict.parse(read_dump_lines(spark, data_dir), ["path", "review"]).entries
    return categories.category_tree_rollup(strict.ParsedDump(materialize(entries)))


def shared_review_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify editions of the same work by their identical reviews."""
    return editions.shared_review_editions(Warehouse(spark, data_dir).read(REVIEW))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-reviewed products for each product."""
    tables = Warehouse(spark, data_dir).read_all(REVIEW, PRODUCT_SIMILAR)
    return co_reviews.co_reviewed_products(*tables)


def two_hop_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find better-selling alternatives within two hops in the similar-product graph."""
    tables = Warehouse(spark, data_dir).read_all(PRODUCT_SIMILAR, PRODUCT)
    return links.two_hop_alternatives(*tables)


def link_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each link's reciprocity and its shared neighbours, reviewers and categories."""
    tables = Warehouse(spark, data_dir).read_all(
        PRODUCT_SIMILAR, PRODUCT_CATEGORY, REVIEW
    )
    return links.link_evidence(*tables)


def salesrank_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales rank with review count and average rating, per group."""
    tables = Warehouse(spark, data_dir).read_all(PRODUCT, PRODUCT_GROUP, REVIEW)
    return correlation.salesrank_review_correlation(*tables)
