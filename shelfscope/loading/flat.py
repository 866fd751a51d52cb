"""The flat layout: six tables that are rebuilt in full from a dump using the strict parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.errors import WarehouseWriteError
from shelfscope.functions import rules
from shelfscope.ingest import strict
from shelfscope.ingest.lines import RECORD_KEY, line_chunk
from shelfscope.operators.counts import table_counts
from shelfscope.operators.joins import union_all
from shelfscope.operators.ranking import first_per_key
from shelfscope.operators.running import with_row_number
from shelfscope.sources.dump_files import read_dump_folder
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    DUMP_ORDER,
    FLAT_CATEGORIES,
    FLAT_CUSTOMERS,
    FLAT_PRODUCT_CATEGORIES,
    FLAT_PRODUCT_SIMILAR,
    FLAT_PRODUCTS,
    FLAT_REVIEWS,
    FLAT_TABLES,
    PRODUCT,
    RAW_REVIEW_COLUMNS,
    Table,
    group_by_dependency_level,
)

REJECTED_ROWS = Table(
    "rejected_row",
    {"table_name": "string", "reason": "string", "row_json": "string"},
    key=("table_name", "reason"),
)


def build_flat_products(records: DataFrame) -> DataFrame:
    """Return the first record per ASIN, including its dump record number and group name."""
    return first_per_key(records, ["asin"], RECORD_KEY).select(
        "asin", *strict.PRODUCT_FIELDS
    )


def build_path_categories(paths: DataFrame) -> DataFrame:
    """Return (category_id, path) for each node id, where `path` joins the labels from the root.

    If a node has several paths, the lexicographically smallest one is used.
    """
    nodes = (
        paths.select("path")
        .distinct()
        .select(
            "path.label", F.posexplode("path.node_id").alias("depth", "category_id")
        )
    )
    path_from_root = F.array_join(F.slice("label", 1, F.col("depth") + 1), "|")
    return (
        nodes.filter(F.isnotnull("category_id"))
        .groupBy("category_id")
        .agg(F.min(path_from_root).alias("path"))
    )


def build_category_bridge(paths: DataFrame) -> DataFrame:
    """Return distinct (asin, category_id) pairs for all path nodes, including ancestors."""
    category_ids = F.explode(F.array_compact("path.node_id")).alias("category_id")
    return paths.select("asin", category_ids).distinct()


def review_log(reviews: DataFrame) -> DataFrame:
    """Return all reviews, including duplicates, with a 1-based `review_id` in dump order."""
    chunk = F.struct("file_id", line_chunk().alias("lines"))
    numbered = with_row_number(reviews, "review_id", chunk=chunk, order=DUMP_ORDER)
    return numbered.select("review_id", *RAW_REVIEW_COLUMNS)


def _with_rejection_reason(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Add a `reason` column with the first table constraint the row violates, or null if valid."""
    bounded_cols = [name for name in table.columns if name in rules.MAX_LENGTHS]
    int_cols = [name for name, dtype in table.columns.items() if dtype == "int"]
    violations = {
        "max_length": rules.exceeds_max_length(*bounded_cols),
        "int_range": rules.exceeds_int_range(*int_cols),
    }
    if "rating" in table.columns:
        violations["rating_range"] = rules.is_invalid_rating()
    joined = df
    # Customers are derived from the reviews, so the customer foreign key needs no check.
    for column, parent in (
        fk for fk in table.foreign_keys if fk[1] is not FLAT_CUSTOMERS
    ):
        parent_keys = warehouse.read(parent).select(
            F.col(*parent.key).alias(f"_written_{column}")
        )
        joined = joined.join(
            parent_keys, F.col(column) == F.col(f"_written_{column}"), "left"
        )
        violations[f"unknown_{column}"] = F.isnull(f"_written_{column}")
    return joined.select(
        *df.columns, rules.first_matching_case(violations).alias("reason")
    )


def _get_rejected_rows(table: Table, validated: DataFrame) -> DataFrame:
    row = F.struct(*(name for name in validated.columns if name != "reason"))
    return validated.filter(F.isnotnull("reason")).select(
        F.lit(table.name).alias("table_name"),
        "reason",
        F.to_json(row).alias("row_json"),
    )


def rebuild(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the six tables and `rejected_row` in one transaction.

    A row is rejected, never truncated, if a string is too long, a number is out of range, or it
    references a product or category that was not written. `lines` is the output of
    `strict.classify`. Returns (table_name, n_rows, n_rejected).
    """
    if warehouse.has(PRODUCT):
        raise WarehouseWriteError(
            f"{warehouse.root} holds a warehouse; the flat layout needs its own"
        )
    dump = strict.ParsedDump(materialize(strict.parse_classified(lines).entries))
    staged = {
        FLAT_PRODUCTS: build_flat_products(dump.products),
        FLAT_CATEGORIES: build_path_categories(dump.paths),
        FLAT_CUSTOMERS: dump.reviews.select("customer_id").distinct(),
        FLAT_PRODUCT_CATEGORIES: build_category_bridge(dump.paths),
        FLAT_PRODUCT_SIMILAR: dump.links.select("asin", "similar_asin").distinct(),
        FLAT_REVIEWS: dump.reviews,
    }
    validated, write_results = {}, {}
    with warehouse.change():
        for level in group_by_dependency_level(FLAT_TABLES):
            validated |= {
                table: _with_rejection_reason(warehouse, table, staged[table])
                for table in level
            }
            if FLAT_REVIEWS in level:
                validated[FLAT_REVIEWS] = materialize(validated[FLAT_REVIEWS])
            outputs = {
                table: validated[table].filter(F.isnull("reason")) for table in level
            }
            if FLAT_REVIEWS in level:
                outputs[FLAT_REVIEWS] = review_log(outputs[FLAT_REVIEWS])
                outputs[REJECTED_ROWS] = union_all(
                    _get_rejected_rows(*entry) for entry in validated.items()
                )
            write_results |= warehouse.write(replace=outputs)
    rejected = write_results[REJECTED_ROWS].rows
    table_name = F.col("table_name")
    return table_counts(
        warehouse.spark,
        n_rows={table: write_results[table].n_rows for table in FLAT_TABLES},
        n_rejected={
            table: rejected.filter(table_name == table.name) for table in FLAT_TABLES
        },
    )


def rebuild_from_folder(spark: SparkSession, dump_dir: str, flat_dir: str) -> DataFrame:
    """Run `rebuild` on a folder of text dumps."""
    lines = read_dump_folder(spark, dump_dir, strict.classify).lines
    return rebuild(Warehouse(spark, flat_dir), lines)
