"""Standard report jobs over a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.reports import catalogue, dashboard, product
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REVIEW,
)
from shelfscope.views import (
    get_category_members,
    get_reviews_with_group,
    with_group_name,
)

FEATURED_ASIN = "0000000108"


def top_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five highest-rated reviews, breaking ties by most helpful."""
    return product.top_positive_reviews(Warehouse(spark, data_dir).read(REVIEW))


def top_negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five lowest-rated reviews, breaking ties by most helpful."""
    return product.top_negative_reviews(Warehouse(spark, data_dir).read(REVIEW))


def better_selling_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten better-selling similar products for each product."""
    tables = Warehouse(spark, data_dir).read_all(PRODUCT_SIMILAR, PRODUCT)
    return product.better_selling_similar(*tables)


def daily_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per product and review date."""
    return product.daily_avg_rating(Warehouse(spark, data_dir).read(REVIEW))


def top_sellers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each group."""
    tables = Warehouse(spark, data_dir).read_all(PRODUCT, PRODUCT_GROUP)
    return catalogue.top_sellers_per_group(with_group_name(*tables))


def top_useful_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest average review usefulness."""
    reviews, products = Warehouse(spark, data_dir).read_all(REVIEW, PRODUCT)
    return catalogue.top_useful_products(
        catalogue.product_usefulness(reviews), products
    )


def top_useful_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories with the highest average review usefulness."""
    reviews, *categories = Warehouse(spark, data_dir).read_all(
        REVIEW, PRODUCT_CATEGORY, CATEGORY
    )
    product_usefulness = catalogue.product_usefulness(reviews)
    return catalogue.top_useful_categories(
        product_usefulness, get_category_members(*categories)
    )


def top_reviewers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most reviews in each group."""
    review, *group_tables = Warehouse(spark, data_dir).read_all(
        REVIEW, PRODUCT, PRODUCT_GROUP
    )
    return catalogue.top_reviewers_per_group(
        get_reviews_with_group(review, *group_tables), review=review
    )


def dashboard_global(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four catalogue-wide reports and return the union of their rows."""
    reports = dashboard.run_dashboard(Warehouse(spark, data_dir), output_dir=output_dir)
    return dashboard.union_report_lines(spark, reports, dashboard.CATALOGUE_LINES)


def dashboard_product(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asin: str | None = FEATURED_ASIN,
) -> DataFrame:
    """Write a product's four reports, then the catalogue reports; return the product's rows."""
    reports = dashboard.run_dashboard(Warehouse(spark, data_dir), asin, output_dir)
    return dashboard.union_report_lines(spark, reports, dashboard.PRODUCT_LINES)
