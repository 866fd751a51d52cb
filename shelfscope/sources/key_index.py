"""Per-file Bloom filter indexes on Parquet keys, so that small batches can skip most files.

An index is itself a small Parquet table. It has one row per file (or per million rows of a large
file) and one filter column for each of the table's `lookups`. Building and probing both run as
Spark jobs that do not shuffle the keys.

An index is only used to prune files. Files are identified by name, size and modification time, and
unindexed files are always read. A partial or stale index thus affects performance, not correctness.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.folders import list_files
from shelfscope.tables import Table

# These two settings give a false positive rate of about one in a million.
BYTES_PER_KEY = 4
BITS_SET_PER_KEY = 12
ROWS_PER_FILTER = 1 << 20
# A batch with more keys than this is a bulk load, for which a full scan is the better plan.
MAX_PROBED_KEYS = 100_000

_MULTIPLIERS = np.random.PCG64(0).random_raw(BITS_SET_PER_KEY) | 1

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _bit_positions(
    hashes: np.ndarray, multiplier: np.uint64, n_bits: int
) -> np.ndarray:
    return ((hashes.view(np.uint64) * multiplier >> 32) * np.uint64(n_bits) >> 32).view(
        np.int64
    )


def build_bloom_filter(hashes: np.ndarray) -> bytes:
    """Build a Bloom filter from 64-bit hashes, sized by their distinct count."""
    hashes = np.sort(hashes)
    distinct_hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
    bits = np.zeros(8 * BYTES_PER_KEY * (len(distinct_hashes) + 1), bool)
    for multiplier in _MULTIPLIERS:
        bits[_bit_positions(distinct_hashes, multiplier, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def passing(bloom_filter: bytes, hashes: np.ndarray) -> np.ndarray:
    """Return the hashes that the Bloom filter might contain."""
    bits = np.frombuffer(bloom_filter, np.uint8)
    for multiplier in _MULTIPLIERS:
        positions = _bit_positions(hashes, multiplier, 8 * len(bits))
        hashes = hashes[bits[positions >> 3] >> (positions & 7) & 1 == 1]
    return hashes


def _build_file_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of filters per contiguous run of a file's key hashes, given in scan order."""

    def build_filter_row(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        file_id_col, *hashes = pa.concat_batches(buffered).columns
        bloom_filters = ([build_bloom_filter(column.to_numpy())] for column in hashes)
        return pa.record_batch(
            [file_id_col[:1], *bloom_filters], names=buffered[0].schema.names
        )

    buffered = []
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1, len(batch)]
        ):
            is_full = sum(map(len, buffered)) >= ROWS_PER_FILTER
            if is_full or (
                buffered and buffered[0]["file"][0].as_py() != file_ids[start]
            ):
                yield build_filter_row(buffered)
                buffered = []
            buffered.append(batch[start:end])
    if buffered:
        yield build_filter_row(buffered)


def _probe_file_filters(
    hashes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        might_contain = [
            len(passing(bloom_filter.as_buffer(), hashes)) > 0
            for bloom_filter in batch[1]
        ]
        yield pa.record_batch(
            {"file": batch["file"], "may_hold": pa.array(might_contain, pa.bool_())}
        )


def _file() -> Column:
    metadata_fields = ("file_name", "file_size", "file_modification_time")
    return F.xxhash64(*(f"_metadata.{field}" for field in metadata_fields)).alias(
        "file"
    )


def _lookup_column_name(lookup: Sequence[str]) -> str:
    return "_and_".join(lookup)


def _hash_lookup_key(table: Table, lookup: Sequence[str]) -> Column:
    typed_cols = (F.col(name).try_cast(table.columns[name]) for name in lookup)
    return F.xxhash64(*typed_cols).alias(_lookup_column_name(lookup))


def build_index(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Index the table files in `paths`. Each also gets empty filters, in case it has no rows."""
    df = spark.read.schema(table.ddl).parquet(*paths)
    key_hashes = df.select(
        _file(), *(_hash_lookup_key(table, lookup) for lookup in table.lookups)
    )
    empty_filters = (
        F.lit(bytes(1)).alias(_lookup_column_name(lookup)) for lookup in table.lookups
    )
    placeholder_rows = list_files(spark, paths).select(_file(), *empty_filters)
    return key_hashes.mapInArrow(_build_file_filters, placeholder_rows.schema).union(
        placeholder_rows
    )


def prune_files(
    table: Table, paths: list[str], indexes: list[str], keys: DataFrame
) -> list[str]:
    """Prune a table's `paths` to the files that might contain a row matching one of `keys`.

    `keys` uses the table's column names, and the longest lookup they cover is probed. If there is
    no such lookup, or more than MAX_PROBED_KEYS distinct keys, all paths are returned.
    """
    usable_lookups = [
        lookup for lookup in table.lookups if set(lookup) <= set(keys.columns)
    ]
    if not (usable_lookups and indexes and paths):
        return paths
    spark = keys.sparkSession
    lookup = max(usable_lookups, key=len)
    hashes = (
        keys.select(_hash_lookup_key(table, lookup))
        .distinct()
        .limit(MAX_PROBED_KEYS + 1)
        .toArrow()[0]
    )
    if len(hashes) > MAX_PROBED_KEYS:
        return paths

    bloom_filters = (
        spark.read.schema(f"file long, {_lookup_column_name(lookup)} binary")
        .parquet(*indexes)
        .dropna()
    )
    probe_results = bloom_filters.mapInArrow(
        partial(_probe_file_filters, hashes.to_numpy()), "file long, may_hold boolean"
    )
    candidate_files = (
        list_files(spark, paths)
        .select(_file(), "path")
        .unionByName(probe_results, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            F.collect_list("path").alias("paths"),
            F.bool_or("may_hold").alias("may_hold"),
        )
        .filter(F.coalesce("may_hold", F.lit(True)))
    )
    return sorted(
        path for (path,) in candidate_files.select(F.explode("paths")).collect()
    )
