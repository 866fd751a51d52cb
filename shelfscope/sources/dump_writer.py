"""Write numbered lines back out as text dumps, one file per file id."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.errors import DumpWriteError
from shelfscope.ingest.lines import line_chunk
from shelfscope.operators.joins import semi_join
from shelfscope.session import run_concurrently
from shelfscope.sources.dump_files import create_file_table
from shelfscope.sources.folders import Folder, UniqueFolder

# Maps file extensions to Spark compression codec names.
CODECS = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".lz4": "lz4",
    ".snappy": "snappy",
}


def _write_files(lines: DataFrame, path: str, codec: str) -> None:
    """Sort lines within chunks in parallel, so each file's task only writes its chunks in order."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    (
        lines.groupBy("file_id", "chunk")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .repartition("file_id")
        .sortWithinPartitions("file_id", "chunk")
        .drop("chunk")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_id")
        .text(path, compression=codec, lineSep="\n")
    )


def _stage_and_publish(
    lines: DataFrame, file_names: dict[int, str], codec: str, output: Folder
) -> None:
    """Stage files in an underscore-prefixed folder that readers skip, then move to `output`."""
    spark = lines.sparkSession
    staging = UniqueFolder(spark, output.path, "_drafts")

    def publish_file(file_id: int) -> None:
        if part_file := staging.last_match(f"file_id={file_id}/part-*"):
            staging.hand_over(
                f"file_id={file_id}/{part_file}", output, file_names[file_id]
            )
        else:
            output.create_bytes(file_names[file_id], b"")

    try:
        matching_lines = semi_join(
            lines, create_file_table(spark, "name", file_names), ["file_id"]
        )
        _write_files(matching_lines, staging.path, codec)
        run_concurrently(spark, publish_file, file_names)
    finally:
        staging.remove()


def write_dump_folder(
    lines: DataFrame,
    file_names: Mapping[int, str],
    folder: str,
    empty_files: Collection[str] = (),
) -> None:
    """Write (file_id, line_no, line_text) rows to the files that `file_names` maps their ids to.

    Every line ends in LF, the file extension selects the compression codec, and a file with no
    lines has zero bytes. Each file is published atomically and nothing is overwritten: if any
    target file already exists, DumpWriteError is raised before anything is written.

    Input that has a `chunk` column and is partitioned by it is only shuffled once, by file.
    """
    if "chunk" not in lines.columns:
        lines = lines.withColumn("chunk", line_chunk())
    files_by_codec: dict[str, dict[int, str]] = {}
    for file_id, name in file_names.items():
        files_by_codec.setdefault(CODECS.get(PurePosixPath(name).suffix, "none"), {})[
            file_id
        ] = name
    try:
        output = Folder(lines.sparkSession, folder)
        if existing_name := next(
            filter(output.holds, (*file_names.values(), *empty_files)), None
        ):
            raise FileExistsError(f"{existing_name} already exists")
        for codec, files in files_by_codec.items():
            _stage_and_publish(lines, files, codec, output)
        for name in empty_files:
            output.create_bytes(name, b"")
    except (Py4JJavaError, PySparkException, OSError) as error:
        raise DumpWriteError(f"cannot write the dump to {folder}: {error}") from error
