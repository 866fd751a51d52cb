"""Read complete records from a folder of text dumps in a single scan.

Spark reads a large file in many splits. Each task groups the lines of its splits into *fragments*
as it reads them. Nearly all fragments are complete records. Only two per split are *boundary
fragments*: the *head*, before the first record start, and the *tail*, from the last one onward.

The fragments are then shuffled once. Complete records are bucketed by byte range within their file
(the `lane` column), so a very large file is spread over many tasks. A file's boundary fragments go
to one extra lane, where each tail is merged with the heads that continue it. Every later lane also
receives a metadata-only copy of each boundary fragment, from which it computes its record number
offset. Individual lines are never shuffled or materialized.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators.running import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
)
from shelfscope.sources.dump_files import (
    INVALID_UTF8_PREFIX,
    list_files_with_ids,
    reading,
    scan_text,
)

LANE_BYTES = 4 << 20
# Lanes grow beyond LANE_BYTES to respect this cap, which limits boundary fragment replication.
MAX_LANES = 4096

_SPLIT_KEY = ("file", "split", "file_size")

# Pickle this module's functions by value so that workers do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice the batches at split boundaries, so that each slice belongs to a single split."""
    for batch in batches:
        split_keys = np.stack([batch[name].to_numpy() for name in _SPLIT_KEY])
        split_starts = (
            np.flatnonzero((split_keys[:, 1:] != split_keys[:, :-1]).any(0)) + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *split_starts, len(batch)])
        )


def _build_fragment_batch(
    lines: pa.RecordBatch, record_offsets: np.ndarray | None, first_fragment_no: int
) -> pa.RecordBatch:
    """Build the non-empty records between `record_offsets`, or one boundary fragment if None."""
    is_boundary = record_offsets is None
    record_offsets = np.array([0, len(lines)]) if is_boundary else record_offsets
    has_values = np.zeros(len(record_offsets) - 1, bool)
    list_columns = {}
    for name in lines.drop_columns([*_SPLIT_KEY, "opens"]).column_names:
        value_offsets = np.append(0, np.cumsum(lines[name].is_valid()))[record_offsets]
        list_columns[name] = pa.ListArray.from_arrays(
            value_offsets, lines[name].drop_null()
        )
        has_values |= np.diff(value_offsets) > 0
    metadata_columns = {
        **{name: lines[name].take(record_offsets[:-1]) for name in _SPLIT_KEY},
        "piece_no": first_fragment_no + np.cumsum(has_values) - has_values,
        "is_border": np.full(len(has_values), is_boundary),
        "is_filled": has_values,
    }
    return pa.record_batch(metadata_columns | list_columns).filter(
        has_values | is_boundary
    )


def _assemble_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's fragments: the head (number 0), the complete records, then the tail."""
    for _, split_batches in groupby(
        _slice_batches_by_split(batches), lambda lines: lines[:1].select(_SPLIT_KEY)
    ):
        pending_batches, fragment_no = [], 0
        for lines in split_batches:
            record_starts = np.flatnonzero(lines["opens"])
            if not len(record_starts):
                pending_batches.append(lines)
                continue
            record_offsets = record_starts + sum(map(len, pending_batches))
            lines = pa.concat_batches([*pending_batches, lines])
            if fragment_no:
                record_offsets = np.append(0, record_offsets)
            elif record_offsets[0]:
                yield _build_fragment_batch(lines[: record_offsets[0]], None, 0)
            complete_records = _build_fragment_batch(
                lines, record_offsets, max(fragment_no, 1)
            )
            pending_batches = [lines[record_offsets[-1] :]]
            fragment_no = max(fragment_no, 1) + len(complete_records)
            yield complete_records
        yield _build_fragment_batch(
            pa.concat_batches(pending_batches), None, fragment_no
        )


def _distribute_to_lanes(fragments: DataFrame, items: Iterable[str]) -> DataFrame:
    """Replicate each fragment to its lanes, keeping its lists as `content` in exactly one."""
    file_size = F.col("file_size")
    is_boundary = F.col("is_border")
    lane_bytes = F.greatest(F.lit(LANE_BYTES), F.ceil(file_size / MAX_LANES))
    split_lane = F.floor(F.col("split") / lane_bytes)
    boundary_lane = F.floor(file_size / lane_bytes) + 1
    lane = F.explode(
        F.sequence(split_lane, F.when(is_boundary, boundary_lane).otherwise(split_lane))
    )
    content = F.when(
        is_boundary == (F.col("lane") == boundary_lane), F.struct("split", *items)
    )
    return (
        fragments.withColumn("lane", lane).withColumn("content", content).drop(*items)
    )


def _assign_record_numbers(fragments: DataFrame) -> DataFrame:
    """Add `record_no` using a running record count within each lane.

    A tail contributes its split's complete records. A non-empty boundary fragment also contributes
    one, unless it continues an earlier record.
    """
    fragment_no = F.col("piece_no")
    is_boundary = F.col("is_border")
    has_values = F.col("is_filled")
    lane_window = Window.partitionBy("file", "lane").orderBy("split", "piece_no")
    is_tail = is_boundary & (fragment_no > 0)
    leaves_record_open = F.when(is_tail | is_boundary & has_values, has_values)
    was_open = F.last(leaves_record_open, True).over(
        lane_window.rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    )
    starts_record = (
        is_boundary & has_values & (is_tail | ~F.coalesce(was_open, F.lit(False)))
    )
    n_records = starts_record.cast("long") + F.when(is_tail, fragment_no - 1).otherwise(
        0
    )
    running_count = F.sum("n_records").over(
        lane_window.rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
    )
    record_no = running_count + F.when(is_boundary, 0).otherwise(fragment_no)
    return fragments.withColumn("n_records", n_records).withColumn(
        "record_no", record_no
    )


def read_records(
    spark: SparkSession,
    folder: str,
    opens: Column,
    items: Mapping[str, Column],
    prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    parse: Callable[[DataFrame], DataFrame] = lambda fragments: fragments,
) -> DataFrame:
    """Read a dump folder as one row per record: file_id, record_no, and a list per `items` entry.

    `opens` and `items` are evaluated per line, using `line_text` and any columns that `prepare`
    adds row by row. A record starts at a line where `opens` is true, or at the start of its file,
    and ends before the next such line. Its lists hold its lines' non-null values in file order.
    Records with no values are dropped, and `record_no` numbers the rest from 1 in each file.
    `parse` may transform the lists element-wise before the fragments are shuffled.

    The result is lazy. Evaluate it inside `dump_files.reading` to get DumpReadError for a file that
    is not valid UTF-8.
    """
    with reading(folder):
        raw_lines = scan_text(spark.read, folder)
        files = list_files_with_ids(spark, folder)
    file_hash = F.xxhash64("file_path").alias("file")
    utf8_error = F.raise_error(
        F.concat(F.lit(INVALID_UTF8_PREFIX), F.substring_index("file_path", "/", -1))
    )
    validated_opens = F.when(
        F.is_valid_utf8("line_text"), opens.eqNullSafe(True)
    ).otherwise(utf8_error)
    lines = prepare(raw_lines).select(
        file_hash,
        F.col("file_block_start").alias("split"),
        "file_size",
        validated_opens.alias("opens"),
        *(item.alias(name) for name, item in items.items()),
    )
    schema_fields = [
        *(f"{name} long" for name in (*_SPLIT_KEY, "piece_no")),
        "is_border boolean, is_filled boolean",
        *(f"`{name}` array<{dtype}>" for name, dtype in lines.select(*items).dtypes),
    ]
    fragments = parse(lines.mapInArrow(_assemble_fragments, ", ".join(schema_fields)))
    merged_lists = (F.flatten(f"pieces.{name}").alias(name) for name in items)
    return (
        _assign_record_numbers(_distribute_to_lanes(fragments, items))
        .filter(F.col("is_filled") & F.isnotnull("content"))
        .groupBy("file", "lane", "record_no")
        .agg(F.sort_array(F.collect_list("content")).alias("pieces"))
        .join(files.select(file_hash, "file_id"), "file")
        .select("file_id", "record_no", *merged_lists)
    )
