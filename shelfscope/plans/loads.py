"""Jobs that apply `dump_lines`, the feeds or removal requests to a copy of the warehouse.

The `dim_*` and `load_*` jobs are the individual steps of a load. Referential integrity holds once
all of them have run against the same output directory; `shelfscope.loading.load` runs them
together, parent tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.ingest import lenient
from shelfscope.loading import (
    compaction,
    constraints,
    diff,
    erasure,
    export,
    feeds,
    inventory,
    merge,
    removal,
)
from shelfscope.loading.load import Batch, LoadResult, load_batch, prepare_batch
from shelfscope.sources.dump_files import DumpFiles, read_dump_lines
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.arrivals import PENDING_REVIEWS, LATE_REVIEWS
from shelfscope.streaming.loads import ENTRY_LOG, FILE_LOG
from shelfscope.streaming.sessions import SESSION_ENTRIES
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_FEED,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REMOVAL_REQUESTS,
    REVIEW,
    REVIEW_FEED,
    REVIEWER,
    WAREHOUSE_TABLES,
    Table,
)
from shelfscope.views import with_group_name

# Tables that also receive appends but are never queried for a single product.
OTHER_APPENDED_TABLES = (
    PRODUCT_GROUP,
    CATEGORY,
    REVIEWER,
    feeds.REVIEW_QUARANTINE,
    feeds.CRAWL_QUARANTINE,
    FILE_LOG,
    ENTRY_LOG,
    LATE_REVIEWS,
    PENDING_REVIEWS,
    SESSION_ENTRIES,
)


def _read_batch(spark: SparkSession, data_dir: str) -> Batch:
    return prepare_batch(DumpFiles(lenient.classify(read_dump_lines(spark, data_dir))))


def _run_load(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: Table
) -> LoadResult:
    batch = _read_batch(spark, data_dir)
    return load_batch(Warehouse(spark, data_dir).copy_to(output_dir), batch, tables)


def _select_dimension_rows(result: LoadResult, dimension: Table) -> DataFrame:
    id_column, name_column = dimension.columns
    table_load = result.tables[dimension]
    df = table_load.before.withColumn("is_new", F.lit(False))
    df = df.union(table_load.added.rows.withColumn("is_new", F.lit(True)))
    return df.select(name_column, id_column, "is_new")


def dim_product_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the dump's new groups and `Unknown`; return all groups. Existing ids never change."""
    return _select_dimension_rows(
        _run_load(spark, data_dir, output_dir, PRODUCT_GROUP), PRODUCT_GROUP
    )


def dim_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the dump's new category tokens; return all categories."""
    return _select_dimension_rows(
        _run_load(spark, data_dir, output_dir, CATEGORY), CATEGORY
    )


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the dump's new reviewers; return all its reviewers with an `is_new` flag."""
    table_load = _run_load(spark, data_dir, output_dir, REVIEWER).tables[REVIEWER]
    added = table_load.added.rows.withColumn("is_new", F.lit(True))
    return (
        table_load.offered.select("customer_id")
        .join(added, "customer_id", "left")
        .fillna(False)
    )


def load_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the dump's new products, keeping the first record of each."""
    result = _run_load(spark, data_dir, output_dir, PRODUCT_GROUP, PRODUCT)
    return with_group_name(
        result.tables[PRODUCT].added.rows, result.warehouse.read(PRODUCT_GROUP)
    )


def load_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the dump's new product-category pairs."""
    result = _run_load(spark, data_dir, output_dir, CATEGORY, PRODUCT_CATEGORY)
    added = result.tables[PRODUCT_CATEGORY].added.rows
    return added.join(result.warehouse.read(CATEGORY), "category_id").drop(
        "category_id"
    )


def load_product_similar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the new links between products in the dump."""
    return (
        _run_load(spark, data_dir, output_dir, PRODUCT_SIMILAR)
        .tables[PRODUCT_SIMILAR]
        .added.rows
    )


def load_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the dump's new reviews, keeping the first per product, customer and day."""
    return _run_load(spark, data_dir, output_dir, REVIEW).tables[REVIEW].added.rows


def dump_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that differ from the dump and that a load would not update."""
    return diff.diff_dump(Warehouse(spark, data_dir), _read_batch(spark, data_dir).dump)


def dump_dropped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links a load would drop, and whether each target exists in the warehouse."""
    product = Warehouse(spark, data_dir).read(PRODUCT)
    return diff.find_dropped_links(_read_batch(spark, data_dir).dump, product)


def product_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per product to verify that a load lost or duplicated no rows."""
    return inventory.product_inventory(Warehouse(spark, data_dir))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default omitted `votes` and `helpful` in the review feed to 0, preserving explicit nulls."""
    return feeds.prepare_review_entries(Warehouse(spark, data_dir).read(REVIEW_FEED))


def append_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the feed's valid reviews with new keys; quarantine invalid ones."""
    source = Warehouse(spark, data_dir)
    return merge.append_reviews(source.copy_to(output_dir), source.read(REVIEW_FEED))


def upsert_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the review feed, keeping the latest values; return the changed reviews."""
    source = Warehouse(spark, data_dir)
    return merge.upsert_reviews(source.copy_to(output_dir), source.read(REVIEW_FEED))


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest crawl; return every product with its merge outcome."""
    source = Warehouse(spark, data_dir)
    return merge.upsert_products(source.copy_to(output_dir), source.read(PRODUCT_FEED))


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the removal requests, cascading to dependent rows; return the counts per table."""
    source = Warehouse(spark, data_dir)
    return removal.cascade_delete(
        source.copy_to(output_dir), source.read(REMOVAL_REQUESTS)
    )


def purge_removed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Permanently erase the requested products and customers; return a receipt per request."""
    source = Warehouse(spark, data_dir)
    target = source.copy_to(output_dir, (*WAREHOUSE_TABLES, *erasure.COUNTED_TABLES))
    return erasure.purge(target, source.read(REMOVAL_REQUESTS))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the feeds and stored tables that violate each schema constraint."""
    return constraints.count_violations(
        Warehouse(spark, data_dir), constraints.PRE_MERGE_CONSTRAINTS
    )


def check_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, unique, not-null and range constraint on the seven tables."""
    return constraints.count_violations(
        Warehouse(spark, data_dir), constraints.WAREHOUSE_CONSTRAINTS
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the tables, sorted by ASIN; return the file count per product before and after."""
    warehouse = Warehouse(spark, data_dir).copy_to(output_dir)
    compaction.compact_appends(warehouse, OTHER_APPENDED_TABLES)
    return compaction.compact(warehouse)


def export_nested_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested record per product, with its links, categories and reviews."""
    output = Warehouse.for_output(spark, output_dir)
    return export.export_catalogue(Warehouse(spark, data_dir), output)


def export_catalogue_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_items: int = 1000,
) -> DataFrame:
    """Write the nested catalogue as chunked records, for stores with a document size limit."""
    output = Warehouse.for_output(spark, output_dir)
    return export.export_parts(Warehouse(spark, data_dir), output, max_items)
