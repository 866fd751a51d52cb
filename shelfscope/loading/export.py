"""Export the warehouse as nested records, for consumers that need denormalized products.

A row must fit in a single task, but a product may have too many reviews for that. `export_parts`
writes records of bounded size for catalogues that contain such products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import integer_divide
from shelfscope.operators.joins import anti_join, semi_join, union_all
from shelfscope.operators.running import with_row_number
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    PRODUCT_VALUES,
    REVIEW,
    REVIEW_VALUES,
)
from shelfscope.views import get_category_members, with_group_name

ARRAY_COLUMNS = ("similar_asins", "category_names", "reviews")
# Row numbering for a product's items is spread across up to 2 ** CHUNK_BITS tasks.
CHUNK_BITS = 10


def _read_array_items(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return an (asin, item) DataFrame for each array column."""
    review = F.struct("review_date", "customer_id", *REVIEW_VALUES)
    sources = (
        warehouse.read(PRODUCT_SIMILAR),
        get_category_members(*warehouse.read_all(PRODUCT_CATEGORY, CATEGORY)),
        warehouse.read(REVIEW).select("asin", review),
    )
    return {name: df.toDF("asin", "item") for name, df in zip(ARRAY_COLUMNS, sources)}


def _read_products(warehouse: Warehouse) -> DataFrame:
    return with_group_name(*warehouse.read_all(PRODUCT, PRODUCT_GROUP), how="left")


def export_catalogue(warehouse: Warehouse, output: Warehouse) -> DataFrame:
    """Write and return `nested_catalogue`: one record per product, with sorted ARRAY_COLUMNS."""
    records = _read_products(warehouse)
    for name, items in _read_array_items(warehouse).items():
        aggregated = items.groupBy("asin").agg(
            F.sort_array(F.collect_list("item")).alias(name)
        )
        records = records.join(aggregated, "asin", "left")
    array_cols = (F.coalesce(name, F.array()).alias(name) for name in ARRAY_COLUMNS)
    records = records.select("asin", *PRODUCT_VALUES, *array_cols)
    return output.publish("nested_catalogue", records, ["asin"])


def export_parts(warehouse: Warehouse, output: Warehouse, max_items: int) -> DataFrame:
    """Write and return `catalogue_part`: each product as `n_parts` records, numbered from 1.

    Each record has at most `max_items` items across its ARRAY_COLUMNS, and only a product's last
    record can have fewer. Row numbers are computed only for products that need multiple records.
    """
    items_by_column = _read_array_items(warehouse)
    items = union_all(
        df.withColumnRenamed("item", name) for name, df in items_by_column.items()
    )
    n_parts = F.ceil(F.count("*") / max_items).cast("int").alias("n_parts")
    large_products = materialize(
        items.groupBy("asin").agg(n_parts).filter("n_parts > 1")
    )
    numbered_items = with_row_number(
        semi_join(items, large_products, ["asin"]).withColumn(
            "draw", F.xxhash64(*ARRAY_COLUMNS)
        ),
        "item_no",
        groups=["asin"],
        chunk=F.shiftright("draw", 64 - CHUNK_BITS),
        order=["draw", *ARRAY_COLUMNS],
    )
    part_no = (
        (integer_divide(F.col("item_no") - 1, max_items) + 1)
        .cast("int")
        .alias("part_no")
    )
    parts = (
        union_all(
            [
                numbered_items,
                anti_join(items, large_products, ["asin"]).withColumn(
                    "item_no", F.lit(1)
                ),
            ]
        )
        .groupBy("asin", part_no)
        .agg(
            *(F.sort_array(F.collect_list(name)).alias(name) for name in ARRAY_COLUMNS)
        )
    )
    records = (
        _read_products(warehouse)
        .join(large_products, "asin", "left")
        .fillna({"n_parts": 1})
        .withColumn("part_no", F.explode(F.sequence(F.lit(1), "n_parts")))
        .join(parts, ["asin", "part_no"], "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ARRAY_COLUMNS})
        .select("asin", "part_no", "n_parts", *PRODUCT_VALUES, *ARRAY_COLUMNS)
    )
    return output.publish("catalogue_part", records, ["asin", "part_no"])
