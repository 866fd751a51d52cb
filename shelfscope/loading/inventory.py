"""Control totals per product, for reconciling a warehouse with its source or with another one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import sum_columns
from shelfscope.operators.joins import union_all
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REVIEW,
    REVIEW_VALUES,
)
from shelfscope.views import with_group_name

CHILD_COUNT_TABLES = {
    "n_categories": PRODUCT_CATEGORY,
    "n_similar": PRODUCT_SIMILAR,
    "n_reviews": REVIEW,
}


def _with_child_totals(
    warehouse: Warehouse, children: Mapping[str, DataFrame], sum_cols: Sequence[str]
) -> DataFrame:
    """Return each product with its row count in each of `children` and the sums of `sum_cols`."""
    sum_aliases = {name: f"{name}_sum" for name in sum_cols}
    total_cols = [*children, *sum_aliases.values()]
    child_rows = union_all(
        child.withColumn(name, F.lit(1)) for name, child in children.items()
    )
    return (
        with_group_name(*warehouse.read_all(PRODUCT, PRODUCT_GROUP), how="left")
        .join(
            child_rows.withColumnsRenamed(sum_aliases)
            .groupBy("asin")
            .agg(*sum_columns(*total_cols)),
            "asin",
            "left",
        )
        .fillna(0, total_cols)
    )


def product_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each product with its child row counts and `rating_sum`, without surrogate keys."""
    children = {
        name: warehouse.read(table) for name, table in CHILD_COUNT_TABLES.items()
    }
    return _with_child_totals(warehouse, children, ["rating"])


def product_totals(warehouse: Warehouse) -> DataFrame:
    """Like `product_inventory`, but sum all review values and deduplicate categories and links."""
    children = {
        name: (
            warehouse.read(table)
            if table is REVIEW
            else warehouse.read(table).distinct()
        )
        for name, table in CHILD_COUNT_TABLES.items()
    }
    return _with_child_totals(warehouse, children, REVIEW_VALUES)
