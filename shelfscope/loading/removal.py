"""Delete products, customers, categories and groups together with the rows that depend on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.counts import table_counts
from shelfscope.operators.joins import anti_join
from shelfscope.session import run_concurrently
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Revision, Warehouse
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_GROUP,
    REVIEWER,
    WAREHOUSE_TABLES,
    Table,
)

log = logging.getLogger(__name__)

# Maps each table a request can target to its target_kind and the column that target_key matches.
REMOVAL_TARGETS = {
    PRODUCT: ("product", "asin"),
    REVIEWER: ("customer", "customer_id"),
    CATEGORY: ("category", "category_name"),
    PRODUCT_GROUP: ("group", "group_name"),
}

REJECTED_GROUPS = Table("refused_group", PRODUCT_GROUP.columns, key=PRODUCT_GROUP.key)


def cascade_delete(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply all removal requests in one transaction, cascading to dependent rows.

    Group deletes do not cascade: a group referenced by a remaining product is kept and listed in
    `refused_group`. Requests that match no row are ignored. Each table is scanned once to find the
    affected files, regardless of how many foreign keys it has, and only those files are rewritten.
    Old files are retained for readers of earlier versions; use `erasure.purge` for permanent
    erasure.

    Returns (table_name, n_before, n_removed, n_after, n_refused).
    """

    def get_requested_keys(table: Table) -> DataFrame:
        """Materialize the requested keys so a small set is broadcast, avoiding a large shuffle."""
        kind, column = REMOVAL_TARGETS[table]
        table_requests = requests.filter(F.col("target_kind") == kind)
        matched = warehouse.find(
            table, table_requests.select(F.col("target_key").alias(column))
        )
        return materialize(matched.select(*table.key).distinct())

    delete_keys = run_concurrently(warehouse.spark, get_requested_keys, REMOVAL_TARGETS)
    group_keys = delete_keys.pop(PRODUCT_GROUP)
    remaining_products = anti_join(
        warehouse.find(PRODUCT, group_keys), delete_keys[PRODUCT], PRODUCT.key
    )

    def delete_unused_groups() -> dict[Table, int]:
        in_use = warehouse.find(
            PRODUCT_GROUP, remaining_products.select("group_id").distinct()
        )
        rejected = warehouse.write(replace={REJECTED_GROUPS: in_use})[REJECTED_GROUPS]
        if rejected.n_rows:
            log.warning(
                "kept %d group(s) in use; see %s", rejected.n_rows, REJECTED_GROUPS.name
            )
        unused = anti_join(group_keys, rejected.rows, PRODUCT_GROUP.key)
        return warehouse.revise({PRODUCT_GROUP: Revision([unused])})

    def build_delete_change(table: Table) -> Revision:
        references = [(table.key[0], table), *table.foreign_keys]
        return Revision(
            [
                delete_keys[target].toDF(column)
                for column, target in references
                if target in delete_keys
            ]
        )

    def delete_from_other_tables() -> dict[Table, int]:
        other_tables = (
            table for table in WAREHOUSE_TABLES if table is not PRODUCT_GROUP
        )
        return warehouse.revise(
            {table: build_delete_change(table) for table in other_tables}
        )

    with warehouse.change():
        steps = (delete_unused_groups, delete_from_other_tables)
        group_counts, other_counts = run_concurrently(
            warehouse.spark, lambda step: step(), steps
        ).values()
    counts = table_counts(
        warehouse.spark,
        n_removed=group_counts | other_counts,
        n_after={table: warehouse.read(table) for table in WAREHOUSE_TABLES},
        n_refused={PRODUCT_GROUP: warehouse.read(REJECTED_GROUPS)},
    )
    n_before = (F.col("n_after") + F.col("n_removed")).alias("n_before")
    return counts.select("table_name", n_before, "n_removed", "n_after", "n_refused")
