"""Compact appended tables in ASIN order so that each product's rows are clustered in few files.

Every append adds files that span the whole catalogue. Compaction gives each file a narrow ASIN
range and records the ranges, which lets `read_product` skip the other files.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.joins import semi_join, union_all
from shelfscope.sources.scratch import materialize_with_metrics
from shelfscope.sources.warehouse import Warehouse, empty, read_files
from shelfscope.tables import PRODUCT, PRODUCT_CATEGORY, PRODUCT_SIMILAR, REVIEW, Table

ASIN_KEYED_TABLES = (PRODUCT, PRODUCT_CATEGORY, PRODUCT_SIMILAR, REVIEW)
TARGET_FILE_BYTES = 256 * 2**20

FILE_RANGES = Table(
    "file_range",
    {
        "table_name": "string",
        "file_name": "string",
        "first_asin": "string",
        "last_asin": "string",
        "n_rows": "bigint",
        "n_bytes": "bigint",
    },
    key=("table_name", "first_asin", "file_name"),
)


def _compute_file_ranges(warehouse: Warehouse) -> DataFrame:
    def compute_table_ranges(table: Table) -> DataFrame:
        file_size = F.col("_metadata.file_size").alias("n_bytes")
        relative_path = F.substring_index("_metadata.file_path", "/", -2).alias(
            "file_name"
        )
        return (
            warehouse.read(table)
            .select("asin", relative_path, file_size)
            .groupBy(F.lit(table.name).alias("table_name"), "file_name", "n_bytes")
            .agg(
                F.min("asin").alias("first_asin"),
                F.max("asin").alias("last_asin"),
                F.count("*").alias("n_rows"),
            )
        )

    table_ranges = (
        compute_table_ranges(table)
        for table in ASIN_KEYED_TABLES
        if warehouse.paths(table)
    )
    return union_all([empty(warehouse.spark, FILE_RANGES), *table_ranges])


def _summarise_layout(ranges: DataFrame, suffix: str) -> DataFrame:
    """Return each table's row count, file count and maximum number of overlapping ASIN ranges."""
    endpoints = ranges.unpivot(
        ["table_name", "n_rows"], ["first_asin", "last_asin"], "edge", "asin"
    )
    is_range_start = F.col("edge") == "first_asin"
    sweep_window = Window.partitionBy("table_name").orderBy("asin", "edge")
    return (
        endpoints.withColumn(
            "n_open", F.sum(F.when(is_range_start, 1).otherwise(-1)).over(sweep_window)
        )
        .filter(is_range_start)
        .groupBy("table_name")
        .agg(
            F.sum("n_rows").alias(f"rows_{suffix}"),
            F.count("*").alias(f"files_{suffix}"),
            F.max("n_open").alias(f"files_per_product_{suffix}"),
        )
    )


def compact(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES, min_files: int = 8
) -> DataFrame:
    """Compact the ASIN-keyed tables in one transaction and return their layout before and after.

    Tables are range-partitioned on the full key, so a product with many reviews can span files.
    """
    size_metrics = {
        table.name: F.sum(F.when(F.col("table_name") == table.name, F.col("n_bytes")))
        for table in ASIN_KEYED_TABLES
    }
    before, table_bytes = materialize_with_metrics(
        _compute_file_ranges(warehouse), **size_metrics
    )

    def range_partition(table: Table) -> DataFrame:
        n_files = max(min_files, math.ceil((table_bytes[table.name] or 0) / file_bytes))
        return warehouse.read(table).repartitionByRange(n_files, *table.key)

    with warehouse.change():
        warehouse.write(
            replace={table: range_partition(table) for table in ASIN_KEYED_TABLES}
        )
        warehouse.write(replace={FILE_RANGES: _compute_file_ranges(warehouse)})
    after = warehouse.read(FILE_RANGES)
    return _summarise_layout(before, "before").join(
        _summarise_layout(after, "after"), "table_name"
    )


def compact_appends(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Rewrite each table that spans multiple folders into a single folder, in key order."""
    fragmented = (
        table
        for table in tables
        if warehouse.has(table) and len(warehouse.paths(table)) > 1
    )
    warehouse.write(
        replace={
            table: warehouse.read(table).repartitionByRange(*table.key)
            for table in fragmented
        }
    )


def _prune_paths_by_range(
    warehouse: Warehouse, table: Table, asins: DataFrame
) -> list[str]:
    """Return compacted files whose range covers any of `asins`, plus paths written since then."""
    paths = warehouse.paths(table)
    if not warehouse.has(FILE_RANGES):
        return paths
    ranges = warehouse.read(FILE_RANGES).filter(F.col("table_name") == table.name)
    in_range = F.col("asin").between(F.col("first_asin"), F.col("last_asin"))
    matching_ranges = ranges.join(asins, in_range, "left_semi")

    def collect_paths(df: DataFrame, name_col: Column) -> set[str]:
        names = df.select(name_col).distinct().collect()
        return {f"{warehouse.root}/{table.name}/{name}" for (name,) in names}

    def is_within(path: str, locations: set[str]) -> bool:
        return path in locations or path.rpartition("/")[0] in locations

    compacted_dirs = collect_paths(ranges, F.substring_index("file_name", "/", 1))
    current_paths = set(paths)
    matching_files = [
        file
        for file in collect_paths(matching_ranges, F.col("file_name"))
        if is_within(file, current_paths)
    ]
    return sorted(matching_files) + [
        path for path in paths if not is_within(path, compacted_dirs)
    ]


def _find_candidate_paths(
    warehouse: Warehouse, table: Table, asins: DataFrame
) -> list[str]:
    return warehouse.narrowed(
        table, _prune_paths_by_range(warehouse, table, asins), asins
    )


def read_product(warehouse: Warehouse, table: Table, asin: str) -> DataFrame:
    """Read one product's rows from a table, using the file ranges and the index to prune files."""
    asin_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(asin).alias("asin")
    )
    df = read_files(
        warehouse.spark, table, _find_candidate_paths(warehouse, table, asin_df)
    )
    return df.filter(F.col("asin") == asin)


def read_products(warehouse: Warehouse, table: Table, asins: DataFrame) -> DataFrame:
    """Like `read_product`, for a DataFrame of ASINs, materialized so Spark knows it is small."""
    asins, bounds = materialize_with_metrics(
        asins, low=F.min("asin"), high=F.max("asin")
    )
    df = read_files(
        warehouse.spark, table, _find_candidate_paths(warehouse, table, asins)
    )
    return semi_join(
        df.filter(F.col("asin").between(bounds["low"], bounds["high"])), asins, ["asin"]
    )
