"""Jobs that parse and audit a dump stored in the `dump_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.ingest import audit, lenient, strict
from shelfscope.loading import flat
from shelfscope.sources.dump_files import read_dump_lines
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import DUMP_ORDER, RAW_REVIEW_COLUMNS, Table


def parse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product record's ASIN, title, sales rank and group, keeping duplicates."""
    return lenient.product_records(read_dump_lines(spark, data_dir))


def parse_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw similar-product links, without any cleaning."""
    return lenient.parse(read_dump_lines(spark, data_dir), ["similar"]).links.drop(
        "line_no"
    )


def parse_category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tokens of every category path, including ancestors."""
    return lenient.parse(read_dump_lines(spark, data_dir), ["path"]).tokens.drop(
        "line_no"
    )


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed review lines into typed rows. Value ranges are not validated."""
    reviews = lenient.parse(read_dump_lines(spark, data_dir), ["review"]).reviews
    return reviews.select("file_id", *RAW_REVIEW_COLUMNS)


def parse_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse category paths into one row per node, with its label, id and position."""
    paths = strict.parse(read_dump_lines(spark, data_dir), ["path"]).paths
    return strict.path_nodes(materialize(paths))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products, links, tokens, reviews and distinct customers in the dump."""
    return audit.content_counts(lenient.parse(read_dump_lines(spark, data_dir)))


def validate_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file without loading it, and report why any would be rejected."""
    return audit.validate_files(read_dump_lines(spark, data_dir))


def dump_dropped_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that a load drops in `dropped_line`, with their position and reason."""
    dropped = audit.dropped_lines(read_dump_lines(spark, data_dir))
    return Warehouse.for_output(spark, output_dir).publish(
        "dropped_line", dropped, DUMP_ORDER
    )


def dump_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truncated or corrupt records by comparing their declared and actual counts."""
    return audit.count_mismatches(read_dump_lines(spark, data_dir))


def dump_reading_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the lenient and strict parsers to explain why the warehouse and flat layout differ."""
    return audit.reading_differences(read_dump_lines(spark, data_dir))


def flat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat layout's products before its length and range constraints are applied."""
    return flat.build_flat_products(
        strict.product_records(read_dump_lines(spark, data_dir))
    )


def path_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write categories keyed by source id and their bridge table; return each product's paths."""
    paths = materialize(strict.parse(read_dump_lines(spark, data_dir), ["path"]).paths)
    categories = flat.build_path_categories(paths)
    bridge = flat.build_category_bridge(paths)
    tables = {
        Table.like("path_category", categories, ["category_id"]): categories,
        Table.like("product_path_category", bridge, bridge.columns): bridge,
    }
    categories, bridge = (
        Warehouse.for_output(spark, output_dir).write(replace=tables).values()
    )
    joined = bridge.rows.join(
        categories.rows.toDF("category_id", "category_path"), "category_id"
    )
    return joined.select("asin", "category_id", "category_path")


def review_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reviews to `review_log` with a sequential id, keeping same-day duplicates."""
    reviews = materialize(
        strict.parse(read_dump_lines(spark, data_dir), ["review"]).reviews
    )
    output = Warehouse.for_output(spark, output_dir)
    return output.publish("review_log", flat.review_log(reviews), ["review_id"])
