"""A directory of versioned Parquet tables with atomic commits.

Every write goes to a new subfolder of its table. A transaction is committed by writing a small JSON
manifest under `_versions/` that lists each table's subfolders, so a job that fails before then has
no visible effect. Tables missing from the manifest are read from `<table>.parquet`, so any
directory of plain Parquet tables is a valid warehouse. Only one writer at a time is supported.

A transaction also indexes the keys of the files it adds (see `key_index`), so that `find` and
`revise` can skip files that cannot contain a batch's keys.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.errors import MissingTableError, WarehouseWriteError
from shelfscope.operators.joins import anti_join, semi_join, semi_join_any
from shelfscope.operators.sieves import BloomFilter, are_many
from shelfscope.session import run_concurrently
from shelfscope.sources.folders import Folder, UniqueFolder
from shelfscope.sources.key_index import build_index, prune_files
from shelfscope.sources.scratch import new_scratch_folder, write_with_metrics
from shelfscope.tables import WAREHOUSE_TABLES, Table

log = logging.getLogger(__name__)

TableRows = Mapping[Table, DataFrame]

# Scanning a few small files is faster than an index lookup, so a table's newest files are not
# indexed until their total size exceeds this threshold. Each counts as at least MIN_FILE_BYTES.
UNINDEXED_BYTES_SETTING = "spark.shelfscope.maxUnindexedBytes"
DEFAULT_MAX_UNINDEXED_BYTES = 16 << 20
MIN_FILE_BYTES = 1 << 20

# Readers skip files and folders with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
# Non-table entries in a warehouse: version manifests, streaming folders and Spark marker files.
_METADATA_NAMES = ("_versions", "_streams", "_starts", "_SUCCESS")


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def read_files(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Read Parquet files or folders with the table's declared schema."""
    return (
        spark.read.schema(table.ddl).parquet(*paths) if paths else empty(spark, table)
    )


def plain_path(uri: str) -> str:
    """Normalize a file URI to the path format used by `Folder`."""
    return unquote(uri).replace(":///", ":/", 1)


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _ancestor_folders(paths: Iterable[str]) -> set[str]:
    parents = {f"{_parent(path)}/" for path in paths}
    return {
        path[:end] for path in parents for end in range(len(path)) if path[end] == "/"
    }


def _cluster_by_lookup_key(table: Table, df: DataFrame) -> DataFrame:
    """Cluster rows by the leading key column (e.g. product or customer) if it is a lookup key.

    With the rebalance hint, Spark splits any partition that is too large for one file, which affects
    every key in that partition. Unlike range partitioning, it requires no sampling.
    """
    if len(table.key) > 1 and table.key[:1] in table.lookups:
        return table.conform(df).hint("rebalance", table.key[0])
    return df


def _split_by_key_filters(
    df: DataFrame, bloom_filters: Sequence[BloomFilter]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that pass at least one Bloom filter and those that pass none."""
    columns = df.columns
    flag_columns = [f"_passes_{i}" for i in range(len(bloom_filters))]
    for flag_column, bloom_filter in zip(flag_columns, bloom_filters):
        df = bloom_filter.mark(df, flag_column)
    passes_any = F.array_contains(F.array(*flag_columns), True)
    return df.filter(passes_any).select(columns), df.filter(~passes_any).select(columns)


def _build_key_filters(table: Table, key_dfs: Sequence[DataFrame]) -> list[BloomFilter]:
    """Build one Bloom filter per key DataFrame, or none if all of them are small."""
    if not any(map(are_many, key_dfs)):
        return []
    casts = {
        name: F.col(name).try_cast(data_type).alias(name)
        for name, data_type in table.columns.items()
    }
    return [BloomFilter(keys.select(*map(casts.get, keys.columns))) for keys in key_dfs]


@dataclass(frozen=True)
class WriteResult:
    """The result of one table write: the output folders, the rows read back, and the row count."""

    paths: list[str]
    rows: DataFrame
    n_rows: int


@dataclass(frozen=True)
class Revision:
    """Keys to delete (`leaving`, matched as in `semi_join_any`) and rows to insert (`arriving`)."""

    leaving: Sequence[DataFrame]
    arriving: DataFrame | None = None


class Warehouse:
    """The tables under `root`, as of the latest version when the instance was created."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._changing = False
        self._changed: dict[str, Table] = {}
        self._own_folders: list[UniqueFolder] = []
        self._state = {"version": 0, "tables": {}, "indexes": {}, "batches": {}}
        if latest_manifest := self._versions.last_match("[0-9]*.json"):
            self._state |= json.loads(self._versions.read_text(latest_manifest))

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at `root`, or a new one in scratch storage if `root` is not given."""
        return cls(spark, root or new_scratch_folder(spark, "warehouse").path)

    @property
    def version(self) -> int:
        return self._state["version"]

    def _absolute(self, entry: str) -> str:
        return entry if ":/" in entry else f"{self.root}/{entry}"

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _entries(self, name: str) -> list[str] | None:
        if name in self._state["tables"]:
            return self._state["tables"][name]
        parquet_name = f"{name}.parquet"
        return [parquet_name] if self._folder.holds(parquet_name) else None

    def table_names(self) -> list[str]:
        parquet_names = (
            name for name in self._folder.names() if name.endswith(".parquet")
        )
        visible = (
            name.removesuffix(".parquet")
            for name in parquet_names
            if not name.startswith(_HIDDEN_PREFIXES)
        )
        return sorted({*self._state["tables"], *visible})

    def has(self, table: Table) -> bool:
        return self._entries(table.name) is not None

    def paths(self, table: Table) -> list[str]:
        """Return the table's current Parquet folders and files, for use by other tools."""
        entries = self._entries(table.name)
        if entries is None:
            raise MissingTableError(f"{self.root} has no table {table.name}")
        return list(map(self._absolute, entries))

    def _set_paths(self, table: Table, paths: list[str]) -> None:
        self._state["tables"][table.name] = list(map(self._relative, paths))
        self._changed[table.name] = table

    def _indexes(self, name: str) -> dict[str, list[str]]:
        """Map each of a table's index paths to the data paths it was built from."""
        indexes = self._state["indexes"].get(name, {})
        return {
            self._absolute(path): list(map(self._absolute, indexes[path]))
            for path in indexes
        }

    def _set_indexes(self, name: str, indexes: Mapping[str, list[str]]) -> None:
        relative = {
            self._relative(path): list(map(self._relative, indexes[path]))
            for path in indexes
        }
        if relative != self._state["indexes"].get(name, {}):
            self._state["indexes"][name] = relative

    def read(self, table: Table) -> DataFrame:
        return read_files(self.spark, table, self.paths(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.has(table) else empty(self.spark, table)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def narrowed(self, table: Table, paths: list[str], keys: DataFrame) -> list[str]:
        """Prune a table's `paths` to the folders or files that may contain any of the `keys`."""
        return prune_files(table, paths, list(self._indexes(table.name)), keys)

    def _candidates(self, table: Table, *key_dfs: DataFrame) -> list[str]:
        paths, files = self.paths(table), set()
        for keys in key_dfs:
            pruned_paths = self.narrowed(table, paths, keys)
            if pruned_paths == paths:
                return paths
            files.update(pruned_paths)
        return sorted(files)

    def read_candidates(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read all rows of the files that may contain a match for `keys` (a superset of `find`)."""
        return read_files(self.spark, table, self._candidates(table, keys))

    def find(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the table's rows that match `keys`, semi-joining on all columns of `keys`."""
        return semi_join(self.read_candidates(table, keys), keys, keys.columns)

    def copy_to(
        self, root: str | None = None, tables: Iterable[Table] = WAREHOUSE_TABLES
    ) -> Warehouse:
        """Shallow-clone `tables` into another warehouse, sharing files and skipping existing tables."""
        target = Warehouse.for_output(self.spark, root)
        with target.change():
            for table in tables:
                if self.has(table) and not target.has(table):
                    target._state["tables"][table.name] = self.paths(table)
                    target._set_indexes(table.name, self._indexes(table.name))
        return target

    @contextmanager
    def change(self) -> Iterator[None]:
        """Open a transaction: commit all writes in the block atomically, or roll back on failure.

        This instance sees its own uncommitted writes. A nested block joins the outer transaction.
        Files that are never committed, because the block fails or supersedes them, are deleted.
        """
        if self._changing:
            yield
            return
        previous_state = deepcopy(self._state)
        n_prior_folders = len(self._own_folders)
        self._changing = True
        try:
            yield
            self.index(*self._changed.values())
            if self._state != previous_state:
                self._publish_version(n_prior_folders)
        except BaseException as error:
            self._state = previous_state
            if isinstance(error, (Py4JJavaError, PySparkException, OSError)):
                raise WarehouseWriteError(
                    f"cannot write to {self.root}: {error}"
                ) from error
            raise
        finally:
            self._changing, self._changed = False, {}
            try:
                self._remove_unused(self._own_folders[n_prior_folders:])
            except Py4JJavaError as error:
                log.warning("unpublished files are left in %s: %s", self.root, error)

    def _publish_version(self, n_prior_folders: int) -> None:
        """Write the next version's manifest.

        The manifest may exist even if the write fails, so the new folders are then excluded from cleanup.
        """
        self._state["version"] += 1
        try:
            self._versions.create_text(
                f"{self.version:012d}.json", json.dumps(self._state)
            )
        except BaseException:
            del self._own_folders[n_prior_folders:]
            raise

    def _listed_paths(self) -> set[str]:
        entry_groups = (
            *self._state["tables"].values(),
            *self._state["indexes"].values(),
        )
        return {self._absolute(entry) for entries in entry_groups for entry in entries}

    def _remove_unused(self, folders: Iterable[UniqueFolder]) -> None:
        referenced_paths = self._listed_paths()
        names_by_folder = defaultdict(set)
        for path in referenced_paths:
            names_by_folder[_parent(path)].add(path.rpartition("/")[2])
        for folder in folders:
            if folder.path in names_by_folder:
                folder.keep_only(names_by_folder[folder.path])
            elif folder.path not in referenced_paths:
                folder.remove()
                self._own_folders.remove(folder)

    def reclaim(self) -> None:
        """Vacuum the files written by this instance that its current version no longer references.

        This breaks readers of earlier versions and shallow clones that still use those files.
        """
        self._remove_unused(list(self._own_folders))

    def leftovers(self) -> list[str]:
        """List the orphaned files and folders under `root`, from superseded or unfinished writes."""
        entries = (
            entry for name in self.table_names() for entry in self._entries(name)
        )
        live_paths = self._listed_paths().union(map(self._absolute, entries))
        ancestors = _ancestor_folders(live_paths)

        def find_orphans(folder: str) -> Iterator[str]:
            for name in Folder(self.spark, folder).names():
                path = f"{folder}/{name}"
                if path in live_paths or path in ancestors:
                    yield from find_orphans(path)
                elif name not in _METADATA_NAMES and (
                    folder not in live_paths or name[0] in _HIDDEN_PREFIXES
                ):
                    yield path

        return [
            path
            for path in find_orphans(self.root)
            if Folder(self.spark, path).usage()[0]
        ]

    def _new_folder(self, table: Table, prefix: str = "v") -> UniqueFolder:
        folder = UniqueFolder(
            self.spark, f"{self.root}/{table.name}", f"{prefix}{self.version + 1}"
        )
        self._own_folders.append(folder)
        return folder

    def index(self, *tables: Table) -> None:
        """Update the tables' key indexes. A transaction does this for every table it writes."""
        with self.change():
            run_concurrently(self.spark, self._update_index, tables)

    def _update_index(self, table: Table) -> None:
        paths, indexes = self.paths(table), self._indexes(table.name)
        live_paths = {*paths, *map(_parent, paths)}
        indexes = {
            path: indexed
            for path, indexed in indexes.items()
            if live_paths.intersection(indexed)
        }
        indexed = set().union(*indexes.values())
        unindexed = [
            path for path in paths if indexed.isdisjoint((path, _parent(path)))
        ]
        if table.lookups and self._is_worth_indexing(unindexed):
            folder = self._new_folder(table, "keys")
            build_index(self.spark, table, unindexed).write.parquet(folder.path)
            indexes[folder.path] = unindexed
        self._set_indexes(table.name, indexes)

    def drop_outdated_indexes(self) -> None:
        """Drop indexes that cover any superseded file, since they would leak that file's keys."""
        with self.change():
            for name, indexes in self._state["indexes"].items():
                live_entries = set(self._entries(name))
                for stale_index in [
                    path
                    for path in indexes
                    if not live_entries.issuperset(indexes[path])
                ]:
                    del indexes[stale_index]

    def _is_worth_indexing(self, paths: list[str]) -> bool:
        usages = (Folder(self.spark, path).usage() for path in paths)
        scan_cost = sum(
            max(n_bytes, n_files * MIN_FILE_BYTES) for n_files, n_bytes in usages
        )
        return scan_cost > int(
            self.spark.conf.get(
                UNINDEXED_BYTES_SETTING, str(DEFAULT_MAX_UNINDEXED_BYTES)
            )
        )

    def create_missing(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of `tables` that does not exist yet."""
        with self.change():
            for table in tables:
                if not self.has(table):
                    self._state["tables"][table.name] = []

    def write(
        self, *, append: TableRows | None = None, replace: TableRows | None = None
    ) -> dict[Table, WriteResult]:
        """Append to some tables and overwrite others, concurrently and in one transaction.

        DataFrames in `replace` are written with the caller's partitioning.
        """
        append, replace = append or {}, replace or {}
        dfs = {
            **{table: _cluster_by_lookup_key(table, append[table]) for table in append},
            **replace,
        }
        with self.change():
            results = run_concurrently(
                self.spark, lambda table: self._save(table, dfs[table]), dfs
            )
            for table, result in results.items():
                retained_paths = (
                    self.paths(table)
                    if table not in replace and self.has(table)
                    else []
                )
                self._set_paths(table, retained_paths + result.paths)
        return results

    def rewrite(self, table: Table, paths: Collection[str], df: DataFrame) -> None:
        """Replace the given folders or files of a table with the rows of `df`."""
        self._substitute(table, paths, _cluster_by_lookup_key(table, df))

    def _substitute(self, table: Table, paths: Collection[str], df: DataFrame) -> None:
        live_paths = self.paths(table)
        affected_folders = _ancestor_folders(paths).intersection(live_paths)
        files = map(
            plain_path,
            read_files(self.spark, table, sorted(affected_folders)).inputFiles(),
        )
        removed_paths = affected_folders.union(paths)
        retained_paths = [
            path for path in (*live_paths, *sorted(files)) if path not in removed_paths
        ]
        with self.change():
            self._set_paths(table, retained_paths + self._save(table, df).paths)

    def revise(self, changes: Mapping[Table, Revision]) -> dict[Table, int]:
        """Apply deletes and inserts atomically and return the number of rows deleted per table.

        Uses copy-on-write: one scan of a table's candidate files finds those with rows to delete,
        and only those files are rewritten. For large sets of delete keys, only the rows that pass
        a Bloom filter of the keys are shuffled; the rest are copied in their existing order.
        """
        with self.change():
            return run_concurrently(
                self.spark, lambda t: self._revise(t, changes[t]), changes
            )

    def _revise(self, table: Table, change: Revision) -> int:
        deletes_per_file: dict[str, int] = {}
        bloom_filters = []
        if candidate_paths := self._candidates(table, *change.leaving):
            candidates_df = read_files(self.spark, table, candidate_paths).select(
                "*", "_metadata.file_path"
            )
            if bloom_filters := _build_key_filters(table, change.leaving):
                candidates_df, _ = _split_by_key_filters(candidates_df, bloom_filters)
            match_counts = (
                semi_join_any(candidates_df, change.leaving)
                .groupBy("file_path")
                .count()
            )
            deletes_per_file = {plain_path(uri): n for uri, n in match_counts.collect()}
        if not deletes_per_file and change.arriving is None:
            return 0
        df = read_files(self.spark, table, sorted(deletes_per_file))
        unchanged_df = None
        if bloom_filters and deletes_per_file:
            df, unchanged_df = _split_by_key_filters(df, bloom_filters)
        for keys in change.leaving:
            df = anti_join(df, keys, keys.columns)
        if change.arriving is not None:
            df = df.unionByName(table.conform(change.arriving))
        df = _cluster_by_lookup_key(table, df)
        if unchanged_df is not None:
            df = unchanged_df.unionByName(df)
        self._substitute(table, deletes_per_file, df)
        return sum(deletes_per_file.values())

    def publish(self, name: str, df: DataFrame, key: Iterable[str]) -> DataFrame:
        """Overwrite the table `name` with `df`, using the schema of `df`, and read it back."""
        table = Table.like(name, df, key)
        return self.write(replace={table: df})[table].rows

    def _save(self, table: Table, df: DataFrame) -> WriteResult:
        """Write files sorted by key, so that Parquet statistics let readers skip most of each file."""
        folder = self._new_folder(table)
        sorted_df = table.conform(df).sortWithinPartitions(*table.key)
        n_rows = write_with_metrics(sorted_df, folder.path, n_rows=F.count("*"))[
            "n_rows"
        ]
        paths = [folder.path] if n_rows else []
        return WriteResult(paths, read_files(self.spark, table, paths), n_rows)

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the stream's last committed micro-batch, or -1 if there is none."""
        return self._state["batches"].get(stream_name, -1)

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        with self.change():
            self._state["batches"][stream_name] = batch_id
