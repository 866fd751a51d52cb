"""Dashboard of four product reports, if an ASIN is given, followed by four catalogue reports."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.loading.compaction import read_product, read_products
from shelfscope.operators.joins import union_all
from shelfscope.reports import catalogue, product
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse, empty
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REVIEW,
    Table,
)
from shelfscope.views import (
    get_category_members,
    get_reviews_with_group,
    with_group_name,
)

Reports = Iterator[tuple[str, DataFrame]]

# For each report, the columns renamed to `item` and `score` when reports are unioned.
PRODUCT_REPORTS = {
    "positive_reviews": {"customer_id": "item", "rating": "score"},
    "negative_reviews": {"customer_id": "item", "rating": "score"},
    "better_similar": {"similar_asin": "item", "salesrank": "score"},
    "daily_rating": {"avg_rating": "score"},
}
CATALOGUE_REPORTS = {
    "top_sellers": {"asin": "item", "salesrank": "score"},
    "useful_products": {"asin": "item", "avg_usefulness": "score"},
    "useful_categories": {"category_name": "item", "avg_usefulness": "score"},
    "top_reviewers": {"customer_id": "item", "num_reviews": "score"},
}
LINE_COLUMNS = {"item": "string", "title": "string", "score": "double"}
PRODUCT_LINES = Table(
    "product_line",
    {
        "report": "string",
        "place": "int",
        "review_date": "date",
        **LINE_COLUMNS,
        "votes": "int",
        "helpful": "int",
    },
    key=("report", "place"),
)
CATALOGUE_LINES = Table(
    "catalogue_line",
    {"report": "string", "group_name": "string", "place": "int", **LINE_COLUMNS},
    key=("report", "group_name", "place"),
)


def better_similar(warehouse: Warehouse, asin: str) -> DataFrame:
    """Return better-selling similar products, reading only this product and those it links to."""
    links = read_product(warehouse, PRODUCT_SIMILAR, asin)
    similar_asins = links.select(F.col("similar_asin").alias("asin")).filter(
        F.col("asin") != asin
    )
    products = read_product(warehouse, PRODUCT, asin), read_products(
        warehouse, PRODUCT, similar_asins
    )
    return product.better_selling_similar(links, union_all(products))


def _generate_product_reports(warehouse: Warehouse, asin: str) -> Reports:
    reviews = read_product(warehouse, REVIEW, asin)
    yield "positive_reviews", product.top_positive_reviews(reviews)
    yield "negative_reviews", product.top_negative_reviews(reviews)
    yield "better_similar", better_similar(warehouse, asin)
    day_number = F.row_number().over(Window.partitionBy("asin").orderBy("review_date"))
    yield "daily_rating", product.daily_avg_rating(reviews).withColumn(
        "place", day_number
    )


def _generate_catalogue_reports(warehouse: Warehouse) -> Reports:
    products, groups = warehouse.read_all(PRODUCT, PRODUCT_GROUP)
    yield "top_sellers", catalogue.top_sellers_per_group(
        with_group_name(products, groups)
    )
    reviews = warehouse.read(REVIEW)
    product_totals = materialize(catalogue.product_usefulness(reviews))
    yield "useful_products", catalogue.top_useful_products(product_totals, products)
    category_members = get_category_members(
        *warehouse.read_all(PRODUCT_CATEGORY, CATEGORY)
    )
    yield "useful_categories", catalogue.top_useful_categories(
        product_totals, category_members
    )
    reviews_with_group = get_reviews_with_group(reviews, products, groups)
    yield "top_reviewers", catalogue.top_reviewers_per_group(
        reviews_with_group, review=reviews
    )


def get_sort_columns(report: DataFrame) -> list[str]:
    """Return the columns to sort a report by."""
    return [name for name in ("group_name", "place") if name in report.columns]


def run_dashboard(
    warehouse: Warehouse, asin: str | None = None, output_dir: str | None = None
) -> Reports:
    """Compute the reports sequentially, write each as a table, and yield its name and DataFrame.

    An unknown ASIN produces four empty product reports. The run stops at the first failure.
    """
    output = Warehouse.for_output(warehouse.spark, output_dir)
    product_reports = _generate_product_reports(warehouse, asin) if asin else ()
    for name, report in chain(product_reports, _generate_catalogue_reports(warehouse)):
        yield name, output.publish(name, report, get_sort_columns(report))


def union_report_lines(
    spark: SparkSession, reports: Reports, table: Table
) -> DataFrame:
    """Consume all reports and union those for `table` (PRODUCT_LINES or CATALOGUE_LINES)."""
    column_mappings = PRODUCT_REPORTS if table is PRODUCT_LINES else CATALOGUE_REPORTS

    def to_report_lines(name: str, report: DataFrame) -> DataFrame:
        return report.withColumnsRenamed(column_mappings[name]).withColumn(
            "report", F.lit(name)
        )

    report_dfs = [
        to_report_lines(name, report)
        for name, report in reports
        if name in column_mappings
    ]
    return table.conform(union_all([empty(spark, table), *report_dfs]))
