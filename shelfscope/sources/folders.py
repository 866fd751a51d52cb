"""File utilities for whichever file system Spark uses for a path (local, HDFS, S3, etc.)."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return `path` and `_metadata` for each non-empty file that a scan of `paths` would read.

    No file is opened.
    """
    return spark.read.format("binaryFile").load(paths).filter("length > 0")


def build_glob_patterns(paths: Iterable[str]) -> list[str]:
    """Build one glob pattern per file system to match the given fully qualified paths."""
    paths_by_filesystem = defaultdict(list)
    for path in paths:
        filesystem, relative_path = re.fullmatch(
            r"([^:]+:(?://[^/]*)?)/(.*)", path
        ).groups()
        paths_by_filesystem[filesystem].append(relative_path.replace(",", r"\,"))
    return [
        f"{filesystem}/{{{','.join(relative_paths)}}}"
        for filesystem, relative_paths in paths_by_filesystem.items()
    ]


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the folder's direct children, including hidden files but not checksum files."""
        statuses = (
            self._files.listStatus(self._path)
            if self._files.isDirectory(self._path)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for the path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def modified_at(self) -> int:
        """Return the path's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        sorted_matches = self._files.globStatus(self._child(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} already exists")


class UniqueFolder(Folder):
    """A folder with a newly generated unique name. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def hand_over(self, name: str, target: Folder, new_name: str) -> None:
        """Move a completed file to a folder on the same file system, without overwriting."""
        if target.holds(new_name):
            raise FileExistsError(f"{target.path}/{new_name} already exists")
        if not self._files.rename(self._child(name), target._child(new_name)):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def keep_only(self, names: Container[str]) -> None:
        for name in self.names():
            if name not in names:
                self._files.delete(self._child(name), True)
