"""Merge-on-read tables for keyed results that are too large to rewrite in every micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import sum_columns
from shelfscope.operators.joins import union_all
from shelfscope.operators.ranking import first_per_key
from shelfscope.sources.folders import Folder
from shelfscope.sources.warehouse import Warehouse, read_files
from shelfscope.tables import Table

FOLD_AFTER = 16


class MergeOnReadTable:
    """A table where each batch appends its changed rows and readers take the latest revision per key.

    Once there are FOLD_AFTER folders, the newest are compacted into one. Compaction is size-tiered:
    an older folder is included only if it is at most twice their combined size, so each row is
    rewritten O(log n) times and a batch avoids the cost of rewriting the whole table. Rows are
    looked up by their key, or by the given `lookups`.
    """

    def __init__(
        self,
        name: str,
        columns: Mapping[str, str],
        key: tuple[str, ...],
        lookups: Sequence[tuple[str, ...]] = (),
    ):
        self.columns = list(columns)
        storage_columns = {**columns, "revision": "bigint", "removed": "boolean"}
        self.table = Table(name, storage_columns, key, lookups=lookups or [key])

    def _current(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.table.key, [F.desc("revision")])

    def read(self, warehouse: Warehouse, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `only`, whose columns must be key columns."""
        df = (
            warehouse.read(self.table)
            if only is None
            else warehouse.find(self.table, only)
        )
        if len(warehouse.paths(self.table)) > 1:
            df = self._current(df)
        return df.filter(~F.col("removed")).select(self.columns)

    def _fold(self, warehouse: Warehouse) -> None:
        paths = warehouse.paths(self.table)
        sizes = [Folder(warehouse.spark, path).usage()[1] for path in paths]
        start = len(paths) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted = self._current(
            read_files(warehouse.spark, self.table, paths[start:])
        )
        # Keep tombstones as long as an older folder may still contain the deleted row.
        warehouse.rewrite(
            self.table,
            paths[start:],
            compacted if start else compacted.filter("NOT removed"),
        )

    def update(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Upsert one row per changed key and return those rows. A true `removed` column deletes a key."""
        is_removed = F.col("removed") if "removed" in df.columns else F.lit(False)
        versioned = df.withColumns(
            {"revision": F.lit(warehouse.version), "removed": is_removed}
        )
        with warehouse.change():
            if len(warehouse.paths(self.table)) >= FOLD_AFTER:
                self._fold(warehouse)
            result = warehouse.write(append={self.table: versioned})[self.table]
        return result.rows.filter(~F.col("removed")).select(self.columns)


class RunningTotals(MergeOnReadTable):
    """A table whose values are summed per key. Updates are deltas, so they need no lookup of stored rows."""

    def _current(self, df: DataFrame) -> DataFrame:
        sum_aggs = sum_columns(
            *(name for name in self.columns if name not in self.table.key)
        )
        totals = df.groupBy(*self.table.key).agg(
            *sum_aggs, F.max("revision").alias("revision")
        )
        return totals.withColumn("removed", F.lit(False))
