"""Normalize a parsed dump into rows for the seven warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.ingest.lenient import ParsedDump
from shelfscope.operators.joins import anti_join_large, join_summary
from shelfscope.operators.keys import assign_surrogate_keys, with_surrogate_key
from shelfscope.operators.ranking import first_per_key
from shelfscope.operators.sieves import BloomFilter, are_many
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    CATEGORY,
    DUMP_ORDER,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REVIEW,
    REVIEWER,
    UNKNOWN_GROUP,
    WAREHOUSE_TABLES,
    Table,
)


def _distinct_with_first_file(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the distinct keys, each with the id of the first file that contains it."""
    return df.groupBy(*key_cols).agg(F.min("file_id").alias("file_id"))


def build_staged_rows(
    dump: ParsedDump, links_within_file: bool = False
) -> dict[Table, DataFrame]:
    """Stage rows for each table. Only groups, categories and reviewers are deduplicated here.

    A link is staged only if its target product is in the dump or, with `links_within_file`, in the
    same file. Products without a group are assigned to `UNKNOWN_GROUP`, which is always staged.
    """
    products = dump.products.fillna({"group_name": UNKNOWN_GROUP})
    product_categories = dump.tokens.withColumnRenamed("token", "category_name")
    default_group = products.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_GROUP)
    )
    join_keys = ["similar_asin", "file_id"] if links_within_file else ["similar_asin"]
    link_targets = (
        products.withColumnRenamed("asin", "similar_asin").select(*join_keys).distinct()
    )
    return {
        PRODUCT_GROUP: products.select("group_name").union(default_group).distinct(),
        CATEGORY: product_categories.select("category_name").distinct(),
        REVIEWER: _distinct_with_first_file(dump.reviews, "customer_id"),
        PRODUCT: products,
        PRODUCT_CATEGORY: product_categories,
        PRODUCT_SIMILAR: join_summary(dump.links, link_targets, join_keys),
        REVIEW: dump.reviews,
    }


def deduplicate_staged_rows(table: Table, staged: DataFrame) -> DataFrame:
    """Deduplicate on the table's key, keeping the first row in dump order."""
    return first_per_key(staged, table.key, DUMP_ORDER)


def filter_new_keys(
    warehouse: Warehouse, table: Table, df: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Return rows whose key is not in the table yet, reading only files that may contain a match.

    `origin` is a materialized DataFrame containing every key in `df`. If it is large, a Bloom
    filter on its keys prunes the existing rows before the shuffle.
    """
    if warehouse.has(table) and warehouse.paths(table):
        existing = warehouse.read_candidates(table, df.select(*table.key))
        if origin is not None and are_many(origin):
            existing = BloomFilter(table.conform(origin).select(*table.key)).sift(
                existing
            )
        return anti_join_large(df, existing, table.key)
    return df


def build_new_dimension_rows(
    warehouse: Warehouse, dimension: Table, names: DataFrame
) -> DataFrame:
    """Build rows with unused surrogate keys for the names that are not in the dimension yet."""
    children = [
        warehouse.read(table)
        for table in WAREHOUSE_TABLES
        if dimension in dict(table.foreign_keys).values() and warehouse.has(table)
    ]
    return assign_surrogate_keys(warehouse.read(dimension), names, children)


def get_rows_to_append(
    warehouse: Warehouse, table: Table, staged: DataFrame
) -> DataFrame:
    """Return the staged rows to append to a table. Its parent tables must already be loaded."""
    if table in (PRODUCT_GROUP, CATEGORY):
        return build_new_dimension_rows(warehouse, table, staged)
    if table is PRODUCT:
        products = filter_new_keys(
            warehouse, table, deduplicate_staged_rows(table, staged)
        )
        return with_surrogate_key(products, warehouse.read(PRODUCT_GROUP))
    if table is REVIEW:
        return filter_new_keys(
            warehouse, table, deduplicate_staged_rows(table, staged), origin=staged
        )
    if table is REVIEWER:
        return filter_new_keys(warehouse, table, staged)
    if table is PRODUCT_CATEGORY:
        product_categories = _distinct_with_first_file(staged, "asin", "category_name")
        pairs = with_surrogate_key(product_categories, warehouse.read(CATEGORY))
    else:
        pairs = _distinct_with_first_file(staged, *table.key)
    # The pairs come from a join, so Spark cannot tell they are small until they are materialized.
    return (
        filter_new_keys(warehouse, table, materialize(pairs))
        if warehouse.paths(table)
        else pairs
    )
