"""Count the rows that violate schema constraints, which Parquet itself cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import rules
from shelfscope.operators.joins import union_all
from shelfscope.sources.scratch import materialize_with_metrics
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_FEED,
    PRODUCT_GROUP,
    PRODUCT_SIMILAR,
    REVIEW,
    REVIEW_FEED,
    REVIEW_VALUES,
    REVIEWER,
    Table,
)


@dataclass(frozen=True)
class TableConstraints:
    """The constraints to check on one table and the columns that each applies to."""

    table: Table
    not_null: Sequence[str] = ()
    primary_key: Sequence[str] = ()
    unique: Sequence[str] = ()
    int_range: Sequence[str] = ()
    max_length: Sequence[str] = ()
    rating_range: bool = False
    foreign_keys: Sequence[tuple[str, Table]] = ()
    copies_count_once: bool = False


def _build_key_constraints(table: Table) -> TableConstraints:
    required = dict.fromkeys([*table.key, *dict(table.foreign_keys)])
    return TableConstraints(
        table, list(required), primary_key=table.key, foreign_keys=table.foreign_keys
    )


# Violations of these would block merging the feeds or migrating to the flat layout's limits.
PRE_MERGE_CONSTRAINTS = (
    TableConstraints(
        REVIEW_FEED,
        not_null=REVIEW.key,
        primary_key=REVIEW.key,
        int_range=REVIEW_VALUES,
        rating_range=True,
        foreign_keys=REVIEW.foreign_keys,
        copies_count_once=True,
    ),
    TableConstraints(
        PRODUCT_FEED,
        not_null=PRODUCT.key,
        primary_key=PRODUCT.key,
        int_range=["salesrank"],
        max_length=["asin", "title"],
        copies_count_once=True,
    ),
    TableConstraints(
        PRODUCT, max_length=["asin", "title"], foreign_keys=PRODUCT.foreign_keys
    ),
    TableConstraints(PRODUCT_CATEGORY, foreign_keys=PRODUCT_CATEGORY.foreign_keys),
    TableConstraints(PRODUCT_SIMILAR, foreign_keys=PRODUCT_SIMILAR.foreign_keys),
    TableConstraints(REVIEW, rating_range=True, foreign_keys=REVIEW.foreign_keys),
)

# All constraints on the seven tables. Every job in this package keeps their violations at zero.
WAREHOUSE_CONSTRAINTS = (
    replace(
        _build_key_constraints(PRODUCT_GROUP),
        not_null=list(PRODUCT_GROUP.columns),
        unique=["group_name"],
    ),
    replace(
        _build_key_constraints(CATEGORY),
        not_null=list(CATEGORY.columns),
        unique=["category_name"],
    ),
    *map(
        _build_key_constraints, (REVIEWER, PRODUCT, PRODUCT_CATEGORY, PRODUCT_SIMILAR)
    ),
    replace(_build_key_constraints(REVIEW), rating_range=True),
)


def _find_orphan_keys(
    source: Warehouse, checks: Sequence[TableConstraints]
) -> dict[str, DataFrame]:
    """Map each "table.column" with orphans to the distinct values missing from its parent table.

    Orphan keys are usually few, so joining them back to the large tables needs no shuffle.
    """

    def find_column_orphans(table: Table, column: str, parent: Table) -> DataFrame:
        child_keys = source.read(table).select(
            F.col(column).alias("value"), F.lit(False).alias("held")
        )
        parent_keys = source.read(parent).select(*parent.key, F.lit(True))
        return (
            child_keys.union(parent_keys)
            .groupBy("value")
            .agg(F.bool_or("held").alias("held"))
            .filter(F.isnotnull("value") & ~F.col("held"))
            .select(
                F.col("value").cast("string"),
                F.lit(f"{table.name}.{column}").alias("column"),
            )
        )

    orphans, metrics = materialize_with_metrics(
        union_all(
            find_column_orphans(check.table, *key)
            for check in checks
            for key in check.foreign_keys
        ),
        columns=F.collect_set("column"),
    )
    return {
        name: orphans.filter(F.col("column") == name).drop("column")
        for name in metrics["columns"]
    }


def _unpivot_violation_counts(
    table: Table, df: DataFrame, counts: dict[str, Column]
) -> DataFrame:
    totals = df.agg(*(count.alias(rule) for rule, count in counts.items()))
    table_totals = totals.withColumn("table_name", F.lit(table.name))
    return table_totals.unpivot("table_name", list(counts), "rule_name", "n_violations")


def _count_row_violations(
    check: TableConstraints, df: DataFrame, orphan_keys: dict[str, DataFrame]
) -> DataFrame:
    predicates = {}
    if check.not_null:
        predicates["not_null"] = rules.any_null(*check.not_null)
    if check.int_range:
        predicates["int_range"] = rules.exceeds_int_range(*check.int_range)
    if check.max_length:
        predicates["max_length"] = rules.exceeds_max_length(*check.max_length)
    if check.rating_range:
        predicates["rating_range"] = rules.is_invalid_rating()
    if check.foreign_keys:
        orphan_flags = []
        for column, _ in check.foreign_keys:
            if (orphans := orphan_keys.get(f"{check.table.name}.{column}")) is not None:
                orphan_col = f"dangling_{column}"
                join_condition = F.col(column).cast("string") == F.col(orphan_col)
                df = df.join(orphans.toDF(orphan_col), join_condition, "left")
                orphan_flags.append(F.isnotnull(orphan_col))
        predicates["foreign_key"] = rules.any_of(orphan_flags)
    return _unpivot_violation_counts(
        check.table,
        df,
        {rule: F.count_if(predicate) for rule, predicate in predicates.items()},
    )


def _count_duplicates(
    table: Table, rule: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    key_counts = df.dropna(subset=list(key)).groupBy(*key).count()
    return _unpivot_violation_counts(
        table, key_counts, {rule: F.coalesce(F.sum(F.col("count") - 1), F.lit(0))}
    )


def count_violations(
    source: Warehouse, checks: Sequence[TableConstraints]
) -> DataFrame:
    """Return (table_name, rule_name, n_violations) for each rule in `checks`, including zeros."""
    orphan_keys = (
        _find_orphan_keys(source, checks) if any(c.foreign_keys for c in checks) else {}
    )
    results = []
    for check in checks:
        df = source.read(check.table)
        if check.copies_count_once:
            df = df.distinct()
        results.append(_count_row_violations(check, df, orphan_keys))
        for rule, key in (("primary_key", check.primary_key), ("unique", check.unique)):
            if key:
                results.append(_count_duplicates(check.table, rule, df, key))
    return union_all(results)
