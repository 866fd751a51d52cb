"""Permanently erase customers and products, and issue a receipt for each request.

A cascading delete is only a logical delete: the rows remain in superseded files, the feeds, the
marketplace reviews and any datasets derived from them. A purge has four steps.

1. A single transaction deletes the rows from every table in the folder that references products or
   customers, and logs the row counts per request so that they survive a rerun. In nested tables,
   such as the exports, elements that reference a target are removed from other products' arrays.
2. Superseded files written by this `Warehouse` instance are deleted.
3. The folder is verified: it must contain only current files, and none may reference a target.
4. Receipts are published only after verification passes. They contain no target keys.

The library never deletes a file that it did not write in the same run. If earlier runs or other
tools left superseded or partially written files, step 3 fails and lists them. Their owner must
delete them and rerun the purge.

A receipt covers IDENTIFIER_COLUMNS, including as fields of array elements, and
IDENTIFIER_ARRAY_COLUMNS. It does not cover raw dump text, which `redaction` rewrites, or keys in a
stream's checkpointed state.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from shelfscope.errors import PurgeIncompleteError
from shelfscope.functions.means import sum_columns
from shelfscope.operators.joins import (
    anti_join,
    join_summary,
    semi_join,
    semi_join_any,
    union_all,
)
from shelfscope.operators.lists import ArrayKeyMatcher, without_items
from shelfscope.session import run_concurrently
from shelfscope.sources.scratch import materialize, scratch_scope
from shelfscope.sources.warehouse import Revision, Warehouse, plain_path, read_files
from shelfscope.tables import (
    MARKETPLACE_REVIEW,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_FEED,
    PRODUCT_SIMILAR,
    REVIEW,
    REVIEW_FEED,
    REVIEWER,
    Table,
)

# Columns that can reference an erasure target, mapped to the target kind.
IDENTIFIER_COLUMNS = {
    "asin": "product",
    "similar_asin": "product",
    "customer_id": "customer",
}
IDENTIFIER_ARRAY_COLUMNS = {"similar_asins": "product"}
# Count columns on a receipt, mapped to the tables whose rows they count.
TABLES_BY_COUNT_COLUMN = {
    "n_warehouse": (PRODUCT, REVIEWER, PRODUCT_CATEGORY, PRODUCT_SIMILAR, REVIEW),
    "n_marketplace": (MARKETPLACE_REVIEW,),
    "n_feeds": (REVIEW_FEED, PRODUCT_FEED),
}
COUNTED_TABLES = tuple(
    table for tables in TABLES_BY_COUNT_COLUMN.values() for table in tables
)

RECEIPTS, ERASURE_LOG = (
    Table(
        name,
        dict.fromkeys(("request_id", *TABLES_BY_COUNT_COLUMN), "bigint"),
        key=("request_id",),
    )
    for name in ("erasure_receipt", "erasure_log")
)
_TARGET_KEY = ["target_kind", "target_key"]


def _get_identifier_columns(table: Table) -> dict[str, str]:
    string_columns = [
        column for column, data_type in table.columns.items() if data_type == "string"
    ]
    return {
        column: kind
        for column, kind in IDENTIFIER_COLUMNS.items()
        if column in string_columns
    }


def _get_identifier_arrays(table: Table) -> Iterator[tuple[str, str | None, str]]:
    """Yield (array column, struct field or None, target kind) for each identifier in an array."""
    for column in StructType.fromDDL(table.ddl) if "array<" in table.ddl else ():
        element_type = (
            column.dataType.elementType
            if isinstance(column.dataType, ArrayType)
            else None
        )
        if element_type == StringType() and column.name in IDENTIFIER_ARRAY_COLUMNS:
            yield column.name, None, IDENTIFIER_ARRAY_COLUMNS[column.name]
        for field in element_type if isinstance(element_type, StructType) else ():
            if field.dataType == StringType() and field.name in IDENTIFIER_COLUMNS:
                yield column.name, field.name, IDENTIFIER_COLUMNS[field.name]


@dataclass(frozen=True)
class _ErasureTargets:
    """Rows (as key DataFrames for `semi_join_any`) and array elements to erase from a table."""

    rows: list[DataFrame]
    items: list[ArrayKeyMatcher]

    @classmethod
    def of(cls, table: Table, keys: Mapping[str, DataFrame]) -> _ErasureTargets:
        return cls(
            [
                keys[kind].toDF(name)
                for name, kind in _get_identifier_columns(table).items()
            ],
            [
                ArrayKeyMatcher(name, field, keys[kind])
                for name, field, kind in _get_identifier_arrays(table)
            ],
        )

    def files(self, warehouse: Warehouse, table: Table) -> list[str]:
        """Return the table's files that contain any of the targets."""
        if not (warehouse.paths(table) and (self.rows or self.items)):
            return []
        df = warehouse.read(table).withColumn("_file", F.col("_metadata.file_path"))
        matches = [matcher.places(df, "_file") for matcher in self.items]
        if self.rows:
            matches.append(
                semi_join_any(df, self.rows).select(F.col("_file").alias("tag"))
            )
        uris = union_all(matches).select("tag").distinct().collect()
        return sorted(plain_path(uri) for (uri,) in uris)


def _list_stored_tables(warehouse: Warehouse) -> list[Table]:
    """List all tables in the folder, including undeclared ones such as quarantines and exports."""
    declared = {table.name: table for table in (*COUNTED_TABLES, RECEIPTS, ERASURE_LOG)}

    def resolve_table(name: str) -> Table:
        if name in declared:
            return declared[name]
        paths = warehouse.paths(placeholder := Table(name, {}, ()))
        if not paths:
            return placeholder
        df = warehouse.spark.read.parquet(*paths)
        return Table.like(name, df, df.columns[:1])

    return list(
        run_concurrently(
            warehouse.spark, resolve_table, warehouse.table_names()
        ).values()
    )


def _count_target_rows(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Count the rows that reference each request's target, even if they also reference others."""

    def extract_references(table: Table, count_col: str) -> DataFrame:
        targets = (
            F.struct(
                F.lit(kind).alias("target_kind"), F.col(column).alias("target_key")
            )
            for column, kind in _get_identifier_columns(table).items()
        )
        exploded_targets = F.inline(F.array_distinct(F.array(*targets)))
        indicators = (
            F.lit(int(name == count_col)).alias(name) for name in TABLES_BY_COUNT_COLUMN
        )
        return warehouse.read_or_empty(table).select(exploded_targets, *indicators)

    references = union_all(
        extract_references(table, count_col)
        for count_col in TABLES_BY_COUNT_COLUMN
        for table in TABLES_BY_COUNT_COLUMN[count_col]
    )
    totals = (
        semi_join(references, requests, _TARGET_KEY)
        .groupBy(_TARGET_KEY)
        .agg(*sum_columns(*TABLES_BY_COUNT_COLUMN))
    )
    return RECEIPTS.conform(
        join_summary(requests, totals, _TARGET_KEY, "left").fillna(0)
    )


def _erase(
    warehouse: Warehouse, requests: DataFrame, leaving: Mapping[Table, _ErasureTargets]
) -> None:
    """Erase the targets, logging each new request and any earlier one whose target reappeared."""
    with warehouse.change():
        warehouse.create_missing([ERASURE_LOG])
        counts = materialize(_count_target_rows(warehouse, requests))
        has_matches = F.greatest(*TABLES_BY_COUNT_COLUMN) > 0
        new_unmatched = anti_join(
            counts.filter(~has_matches), warehouse.read(ERASURE_LOG), RECEIPTS.key
        )
        warehouse.write(
            append={ERASURE_LOG: counts.filter(has_matches).union(new_unmatched)}
        )
        warehouse.revise(
            {
                table: Revision(targets.rows)
                for table, targets in leaving.items()
                if targets.rows
            }
        )
        for table, targets in leaving.items():
            if files := _ErasureTargets([], targets.items).files(warehouse, table):
                stored = read_files(warehouse.spark, table, files)
                warehouse.rewrite(table, files, without_items(stored, targets.items))
        warehouse.drop_outdated_indexes()
        warehouse.index(*leaving)


def _verify_erasure(
    warehouse: Warehouse, leaving: Mapping[Table, _ErasureTargets]
) -> None:
    exempt_prefixes = tuple(
        f"{warehouse.root}/{table.name}/" for table in (RECEIPTS, ERASURE_LOG)
    )
    if stale_paths := [
        path
        for path in warehouse.leftovers()
        if not f"{path}/".startswith(exempt_prefixes)
    ]:
        message = "superseded or half-written, but not by this run; delete them and purge again"
        raise PurgeIncompleteError(message, stale_paths)

    files_by_table = run_concurrently(
        warehouse.spark, lambda table: leaving[table].files(warehouse, table), leaving
    )
    if files := sorted(path for paths in files_by_table.values() for path in paths):
        raise PurgeIncompleteError("a row still names an erased target", files)


def purge(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase every row that references a requested product or customer, and return the receipts.

    A receipt has request_id, n_warehouse, n_marketplace and n_feeds. Duplicate rows are each
    counted, a self-link is counted once, and each request is counted independently. A target does
    not have to exist. Requests with an unknown kind or a null key are ignored, as are tables
    missing from the folder. The purge is idempotent: a rerun erases nothing and returns the same
    receipts, which are stored in `erasure_receipt` along with those of earlier purges. Files
    outside the folder are never modified.

    Raises PurgeIncompleteError, without writing receipts, if an erased row may still be on disk.
    """
    supported_requests = requests.filter(
        F.col("target_kind").isin(*set(IDENTIFIER_COLUMNS.values()))
    )
    valid_requests = (
        supported_requests.filter(F.isnotnull("target_key"))
        .select("request_id", *_TARGET_KEY)
        .distinct()
    )

    def get_target_keys(kind: str) -> DataFrame:
        return materialize(
            valid_requests.filter(F.col("target_kind") == kind)
            .select("target_key")
            .distinct()
        )

    with scratch_scope(warehouse.spark):
        keys = run_concurrently(
            warehouse.spark, get_target_keys, set(IDENTIFIER_COLUMNS.values())
        )
        targets_by_table = {
            table: _ErasureTargets.of(table, keys)
            for table in _list_stored_tables(warehouse)
        }
        to_erase = {
            table: targets
            for table, targets in targets_by_table.items()
            if targets.rows or targets.items
        }
        _erase(warehouse, valid_requests, to_erase)
        warehouse.reclaim()
        _verify_erasure(warehouse, to_erase)
    totals = (
        warehouse.read(ERASURE_LOG)
        .groupBy("request_id")
        .agg(*sum_columns(*TABLES_BY_COUNT_COLUMN))
    )
    return semi_join(
        warehouse.write(replace={RECEIPTS: totals})[RECEIPTS].rows,
        valid_requests,
        RECEIPTS.key,
    )
