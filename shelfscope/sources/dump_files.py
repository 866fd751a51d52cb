"""Read a folder of text dumps of any size as numbered lines.

Spark splits a large file into blocks and does not expose line numbers. A line's number is its
position in its block plus the line count of all preceding blocks, so the text is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfscope.errors import DumpReadError, WarehouseWriteError
from shelfscope.sources.folders import Folder, list_files
from shelfscope.sources.scratch import materialize_with_metrics
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import DUMP_LINES

FILE_NUMBER_PATTERN = re.compile(r"(?:^-)?[0-9]+")
MAX_BROADCAST_BLOCKS = 1_000_000
INVALID_UTF8_PREFIX = "not valid UTF-8: "

Classifier = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DumpFiles:
    """Lines with their file_id and line_no, the file names by id, and ids of non-UTF-8 files."""

    lines: DataFrame
    names: dict[int, str] = field(default_factory=dict)
    undecodable: list[int] = field(default_factory=list)


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read already numbered dump lines from the `dump_lines` table in `data_dir`."""
    return Warehouse(spark, data_dir).read(DUMP_LINES)


@contextmanager
def reading(folder: str) -> Iterator[None]:
    """Wrap Spark errors in DumpReadError. WarehouseWriteError is wrapped only for invalid UTF-8."""
    try:
        yield
    except (Py4JJavaError, PySparkException, WarehouseWriteError) as error:
        if invalid_utf8_match := re.search(rf"{INVALID_UTF8_PREFIX}(\S+)", str(error)):
            raise DumpReadError(
                INVALID_UTF8_PREFIX + unquote(invalid_utf8_match[1])
            ) from error
        if isinstance(error, WarehouseWriteError):
            raise
        raise DumpReadError(f"cannot read the dump in {folder}: {error}") from error


def read_dump_folder(
    spark: SparkSession, folder: str, classify: Classifier | None = None
) -> DumpFiles:
    """Read a folder of plain or compressed dump files, or a single file.

    If `classify` is given, the columns it derives replace `line_text`.
    """
    with reading(folder):
        dump = assign_line_numbers(scan_text(spark.read, folder), classify=classify)
    if dump.undecodable:
        names = ", ".join(dump.names[file_id] for file_id in dump.undecodable)
        raise DumpReadError(INVALID_UTF8_PREFIX + names)
    return dump


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read lines with file and block metadata. Only LF ends a line, so a CR stays in the text."""
    metadata_cols = (
        f"_metadata.{name}" for name in ("file_path", "file_size", "file_block_start")
    )
    return reader.text(str(folder), lineSep="\n").select(
        *metadata_cols, F.col("value").alias("line_text")
    )


def _file_name(uri: str) -> str:
    return unquote(uri.rpartition("/")[2])


def list_dump_file_names(spark: SparkSession, folder: str) -> list[str]:
    """List a dump's file names, including empty files, which produce no rows in a scan."""
    return sorted(map(_file_name, scan_text(spark.read, folder).inputFiles()))


def _natural_sort_key(uri: str) -> tuple:
    tokens = re.split(r"([0-9]+)", uri)
    return [
        int(token) if index % 2 else token for index, token in enumerate(tokens)
    ], uri


def assign_file_ids(uris: Iterable[str]) -> dict[int, str]:
    """Use file name numbers as ids if each has one unique number, else natural sort positions."""
    uris = sorted(uris, key=_natural_sort_key)
    matches = ((FILE_NUMBER_PATTERN.findall(_file_name(uri)), uri) for uri in uris)
    uris_by_number = {
        int(numbers[0]): uri for numbers, uri in matches if len(numbers) == 1
    }
    if len(uris_by_number) == len(uris) and all(
        -(2**63) <= number < 2**63 for number in uris_by_number
    ):
        return uris_by_number
    return dict(enumerate(uris, start=1))


def list_files_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file_id, file_path) for each non-empty dump file, without opening any."""
    uris = (
        list_files(spark, [str(folder)])
        .select("_metadata.file_path")
        .toArrow()[0]
        .to_pylist()
    )
    files = create_file_table(spark, "file_path", assign_file_ids(uris))
    return F.broadcast(files) if len(uris) < MAX_BROADCAST_BLOCKS else files


def get_batch_files(
    folder: str, scanned_uris: Iterable[str], file_log: DataFrame
) -> list[str]:
    """Return the URIs of the files in a micro-batch of a watched folder, in arrival order.

    Besides `scanned_uris`, this covers empty files, which have no rows and only appear in listings.
    An empty file is included once every earlier file is in the batch or in `file_log` by file_name.
    """
    spark, scanned_uris = file_log.sparkSession, set(scanned_uris)
    listing = spark.read.format("binaryFile").load(str(folder))
    mtime = F.unix_millis("modificationTime")
    mtimes = dict(
        listing.filter("length > 0").select("_metadata.file_path", mtime).collect()
    )
    empty_uris = {
        uri.replace(":///", ":/", 1) for uri in listing.inputFiles()
    } - mtimes.keys()
    processed_names = (
        set(file_log.select("file_name").toArrow()[0].to_pylist())
        if empty_uris
        else set()
    )
    empty_uris = {uri for uri in empty_uris if _file_name(uri) not in processed_names}
    mtimes |= {uri: Folder(spark, unquote(uri)).modified_at() for uri in empty_uris}

    pending_uris = scanned_uris.union(
        uri for uri in mtimes if _file_name(uri) not in processed_names
    )
    sorted_uris = sorted(
        pending_uris, key=lambda uri: (mtimes.get(uri, 0), _natural_sort_key(uri))
    )
    batch_uris = scanned_uris.union(
        takewhile(lambda uri: uri in scanned_uris or uri in empty_uris, sorted_uris)
    )
    return [uri for uri in sorted_uris if uri in batch_uris]


def assign_next_file_ids(
    new_uris: Iterable[str], last_id: int | None
) -> dict[int, str]:
    """Assign ids to files in arrival order, independently of batch boundaries.

    If a file name has exactly one number and it exceeds the last id, use it; else use the next id.
    """
    uris_by_id = {}
    for uri in new_uris:
        numbers = [
            int(number) for number in FILE_NUMBER_PATTERN.findall(_file_name(uri))
        ]
        min_id = -(2**63) if last_id is None else last_id + 1
        has_usable_number = len(numbers) == 1 and min_id <= numbers[0] < 2**63
        last_id = numbers[0] if has_usable_number else (last_id or 0) + 1
        uris_by_id[last_id] = uri
    return uris_by_id


def assign_line_numbers(
    scan: DataFrame,
    assign_ids: Callable[[list[str]], dict[int, str]] = assign_file_ids,
    classify: Classifier | None = None,
) -> DumpFiles:
    """Number the lines from `scan_text` within each file. `assign_ids` gives the file URIs ids.

    The files are read only once, because a second scan could split them into different blocks. If
    `classify` is given, only its derived columns are materialized, not the line text.
    """
    block_key = ["file_path", "file_block_start"]
    payload_cols = ["line_text"]
    if classify:
        raw_cols, scan = scan.columns, classify(scan)
        payload_cols = [name for name in scan.columns if name not in raw_cols]
    position = F.monotonically_increasing_id().alias("position")
    lines, metrics = materialize_with_metrics(
        scan.select(
            *block_key,
            position,
            F.is_valid_utf8("line_text").alias("is_valid"),
            *payload_cols,
        ),
        uris=F.collect_set("file_path"),
        undecodable=F.collect_set(F.when(~F.col("is_valid"), F.col("file_path"))),
        last_task=F.max(F.spark_partition_id()),
    )
    uris = assign_ids(metrics["uris"])
    undecodable_uris = set(metrics["undecodable"])
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    block_offsets = (
        lines.groupBy(block_key)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            *block_key,
            (F.sum("n_lines").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
        )
        .join(create_file_table(lines.sparkSession, "file_path", uris), "file_path")
    )
    # The block count is bounded by one full block per task plus one partial block per file.
    if len(uris) + (metrics["last_task"] or 0) < MAX_BROADCAST_BLOCKS:
        block_offsets = F.broadcast(block_offsets)
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return DumpFiles(
        lines.join(block_offsets, block_key).select("file_id", line_no, *payload_cols),
        names={file_id: _file_name(uri) for file_id, uri in uris.items()},
        undecodable=[
            file_id for file_id, uri in uris.items() if uri in undecodable_uris
        ],
    )


def create_file_table(
    spark: SparkSession, column: str, values_by_id: dict[int, str]
) -> DataFrame:
    """Create a DataFrame with one (file_id, `column`) row per entry."""
    schema = pa.schema([("file_id", pa.int64()), (column, pa.string())])
    return spark.createDataFrame(
        pa.table([list(values_by_id), list(values_by_id.values())], schema=schema)
    )
