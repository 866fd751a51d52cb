"""Load dumps into the warehouse.

Loads are insert-only and idempotent: they add missing keys and never update an existing row. The
same job therefore handles initial loads, incremental loads, reruns and recovery from interruptions.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.ingest import audit, lenient
from shelfscope.loading.normalize import get_rows_to_append, build_staged_rows
from shelfscope.operators.counts import table_counts
from shelfscope.session import run_concurrently
from shelfscope.sources.dump_files import DumpFiles, read_dump_folder
from shelfscope.sources.scratch import materialize_with_metrics
from shelfscope.sources.warehouse import Warehouse, WriteResult
from shelfscope.tables import WAREHOUSE_TABLES, Table, group_by_dependency_level

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """Parsed contents of the valid files, and the reasons for the rejected files by file id."""

    dump: lenient.ParsedDump
    refused: dict[int, str]


@dataclass(frozen=True)
class TableLoad:
    """Load result for one table. `new` holds the `added` rows before projection to its schema."""

    before: DataFrame
    offered: DataFrame
    new: DataFrame
    added: WriteResult


@dataclass(frozen=True)
class LoadResult:
    """The warehouse after a load, the rejected files with their reasons, and per-table results."""

    warehouse: Warehouse
    refused: dict[int, str]
    tables: dict[Table, TableLoad]

    def offered_and_added(self) -> DataFrame:
        """Return staged and inserted row counts as (table_name, n_offered, n_added)."""
        return table_counts(
            self.warehouse.spark,
            n_offered={table: load.offered for table, load in self.tables.items()},
            n_added={table: load.added.n_rows for table, load in self.tables.items()},
        )

    def growth(self) -> DataFrame:
        """Return row counts as (table_name, n_before, n_added, n_after)."""
        return table_counts(
            self.warehouse.spark,
            n_before={table: load.before for table, load in self.tables.items()},
            n_added={table: load.added.n_rows for table, load in self.tables.items()},
            n_after={table: self.warehouse.read(table) for table in self.tables},
        )


def prepare_batch(files: DumpFiles) -> Batch:
    """Parse and validate files whose lines were classified by `lenient.classify`.

    A file is rejected as a whole if any of its values cannot be stored in the target table.
    """
    reason = audit.refusal_reason()
    entries, metrics = materialize_with_metrics(
        lenient.parse_classified(files.lines).entries,
        faults=F.collect_set(F.when(reason.isNotNull(), F.struct("file_id", reason))),
    )
    errors = [
        *map(tuple, metrics["faults"]),
        *((file_id, "not valid UTF-8") for file_id in files.undecodable),
    ]
    rejected = {
        file_id: "; ".join(message for _, message in file_errors)
        for file_id, file_errors in groupby(sorted(errors), key=itemgetter(0))
    }
    for file_id, reasons in rejected.items():
        log.warning(
            "refused dump file %s: %s", files.names.get(file_id, file_id), reasons
        )
    return Batch(
        lenient.ParsedDump(entries.filter(~F.col("file_id").isin(*rejected))), rejected
    )


def load_batch(
    warehouse: Warehouse,
    batch: Batch,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
    links_within_file: bool = False,
) -> LoadResult:
    """Create any missing `tables` and append their new rows, committing parents before children."""
    staged = build_staged_rows(batch.dump, links_within_file)

    def get_new_rows(table: Table) -> DataFrame:
        return get_rows_to_append(warehouse, table, staged[table])

    loads = {}
    for level in group_by_dependency_level(tables):
        with warehouse.change():
            warehouse.create_missing(level)
            before = {table: warehouse.read(table) for table in level}
            new_rows = run_concurrently(warehouse.spark, get_new_rows, level)
            for table, write_result in warehouse.write(append=new_rows).items():
                log.info("%s: %d rows added", table.name, write_result.n_rows)
                loads[table] = TableLoad(
                    before[table], staged[table], new_rows[table], write_result
                )
    return LoadResult(warehouse, batch.refused, loads)


def load_dump_folder(
    spark: SparkSession,
    dump_dir: str,
    warehouse_dir: str,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
) -> LoadResult:
    """Load a folder of text dumps as one batch.

    Raises DumpReadError before anything is written, or WarehouseWriteError if a write fails. After
    a failed write, retrying the same call completes the load.
    """
    batch = prepare_batch(read_dump_folder(spark, dump_dir, lenient.classify))
    return load_batch(Warehouse(spark, warehouse_dir), batch, tables)
