"""Read and write WARC files (ISO 28500), one file per task and one record at a time.

Tasks access files through Arrow, so a folder can be on a shared mount, HDFS or an object store.
Arrow reads object store credentials from the environment, not from the Hadoop configuration.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.frames import materialize
from shelfscope.llm.workers import BATCH_BYTES, map_partitions
from shelfscope.sources.folders import Folder

RECORD_SCHEMA = """archive string, record_id string, record_type string, url string, date string,
    concurrent_to array<string>, refers_to string, head string, payload binary, payload_bytes long,
    payload_digest string"""
BLANK_LINE = b"\r\n\r\n"


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve an Arrow filesystem and path, mapping Hadoop's `s3a` and `s3n` schemes to `s3`."""
    try:
        return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"archives must lie where Arrow can reach them, not at {path}"
        ) from error


def _write_archive(
    folder: str, prefix: str, level: int, batches: Iterator[pa.RecordBatch]
):
    """Write one partition to an archive atomically. A retried task overwrites its own file."""
    fs, root = _locate(folder)
    name = f"{prefix}-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{root}/.{name}.{uuid4().hex}"
    n_records = 0
    fs.create_dir(root)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as archive:
        for batch in batches:
            n_records += len(batch)
            for header, block in zip(
                batch["header"].to_pylist(), batch["block"].to_pylist()
            ):
                head = f"WARC/1.1\r\n{header}\r\nContent-Length: {len(block)}".encode()
                archive.write(
                    gzip.compress(
                        head + BLANK_LINE + block + BLANK_LINE, level, mtime=0
                    )
                )
    fs.move(temp_path, f"{root}/{name}")
    yield [[f"{folder}/{name}"], [n_records]]


def write_records(
    records: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write one `.warc.gz` file per partition to `folder` and return (archive, n_records).

    `records` has a `header` column (all WARC fields except Content-Length) and a binary `block`
    column. Each record is a separate gzip member. Existing files in the folder are not modified.
    """
    write_partition = partial(
        _write_archive,
        Folder(records.sparkSession, folder).path,
        uuid4().hex,
        compression_level,
    )
    return materialize(
        map_partitions(records, write_partition, "archive string, n_records long")
    )


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name. Repeated values are space-joined."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        value = line
        if line[0] not in " \t":
            name, _, value = line.partition(":")
            name = name.lower()
        fields[name] = (
            f"{fields[name]} {value.strip()}" if name in fields else value.strip()
        )
    return fields


def _split_block(content_type: str, block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its head (HTTP header or metadata fields) and its payload."""
    if content_type.startswith("application/http"):
        return block.partition(BLANK_LINE)[::2]
    return (
        (block, b"")
        if content_type.startswith("application/warc-fields")
        else (b"", block)
    )


def _parse_archive(path: str) -> Iterator[tuple[tuple, int]]:
    """Yield each record as a row, along with its approximate in-memory size in bytes."""
    fs, fs_path = _locate(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression="detect"), 1 << 16
    ) as stream:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: expected a record, found {line[:40]!r}")
            fields = _read_header(stream)
            length = int(fields.get("content-length", -1))
            if length < 0 or len(block := stream.read(length)) < length:
                raise ValueError(
                    f"{path}: record {fields.get('warc-record-id')} is cut short"
                )
            head, payload = _split_block(fields.get("content-type", "").lower(), block)
            row = (
                path,
                *map(
                    fields.get,
                    ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
                ),
                fields.get("warc-concurrent-to", "").split(),
                fields.get("warc-refers-to"),
                head.decode(errors="replace"),
                payload,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
            )
            yield row, length + 512


def _read_archives(batches: Iterator[pa.RecordBatch]):
    rows, n_bytes = [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            for row, size in _parse_archive(path):
                rows.append(row)
                n_bytes += size
                if n_bytes >= BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, n_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files as one `RECORD_SCHEMA` row per record.

    `head` is the HTTP header or the metadata fields, and `payload` is the rest of the block. The
    payload's SHA-256 is computed from the bytes read. Missing fields are null, and a corrupt file
    fails the job with an error that includes its path.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.load(folder).filter(F.col("length") > 0).select("path")
    return map_partitions(paths, _read_archives, RECORD_SCHEMA)
