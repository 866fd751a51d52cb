"""Report what a load skips: values that differ from stored ones, and links outside the dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.ingest.lenient import ParsedDump
from shelfscope.loading.normalize import deduplicate_staged_rows, build_staged_rows
from shelfscope.operators.joins import join_summary, union_all
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    PRODUCT,
    PRODUCT_GROUP,
    PRODUCT_VALUES,
    REVIEW,
    REVIEW_VALUES,
    Table,
)
from shelfscope.views import with_group_name


def _diff_table(
    table: Table, stored: DataFrame, staged: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    def build_comparison(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col("stored")[name].cast("string").alias("stored_value"),
            F.col("dump")[name].cast("string").alias("dump_value"),
        )

    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*table.key, F.struct(*value_columns).alias(alias))

    comparisons = F.inline(F.array(*map(build_comparison, value_columns)))
    return (
        nest_values(stored, "stored")
        .join(
            nest_values(deduplicate_staged_rows(table, staged), "dump"), list(table.key)
        )
        .select(F.lit(table.name).alias("table_name"), *table.key, comparisons)
        .filter(~F.col("stored_value").eqNullSafe(F.col("dump_value")))
    )


def diff_dump(warehouse: Warehouse, dump: ParsedDump) -> DataFrame:
    """Return one row for each column of a stored product or review that differs in the dump."""
    staged = build_staged_rows(dump)
    products = with_group_name(*warehouse.read_all(PRODUCT, PRODUCT_GROUP), how="left")
    return union_all(
        [
            _diff_table(REVIEW, warehouse.read(REVIEW), staged[REVIEW], REVIEW_VALUES),
            _diff_table(PRODUCT, products, staged[PRODUCT], PRODUCT_VALUES),
        ]
    )


def find_dropped_links(dump: ParsedDump, product: DataFrame) -> DataFrame:
    """Return the distinct links that a load drops because their target is not in the dump.

    Links with `target_is_stored` would be valid and are dropped only due to how the dump was split.
    """
    links = dump.links.select("asin", "similar_asin").distinct()
    dump_asins = dump.products.select("asin").distinct().toDF("similar_asin")
    stored_asins = product.select("asin", F.lit(True)).toDF(
        "similar_asin", "target_is_stored"
    )
    return (
        join_summary(links, dump_asins, "similar_asin", "left_anti")
        .join(stored_asins, "similar_asin", "left")
        .fillna(False)
        .select("asin", "similar_asin", "target_is_stored")
    )
