"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read several times, or that feeds the next iteration of a loop, is written to
Parquet and read back. This truncates its lineage, survives executor loss, and gives the planner
accurate size statistics, so that it is broadcast only when it really is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfscope.sources.folders import UniqueFolder

_scope_folder: ContextVar[str] = ContextVar("scope_folder")
_scope_session: ContextVar[SparkSession] = ContextVar("scope_session")


@cache
def _local_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="shelfscope-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_local_root().name).as_uri()


def new_scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    """Return a unique, unused folder for intermediate data."""
    return UniqueFolder(spark, _scope_folder.get(None) or get_shared_root(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    The tables are read back through `spark`. This detaches a materialized micro-batch from its
    streaming query's session, in which Spark disables adaptive query execution.
    """
    folder = new_scratch_folder(spark, "scope")
    tokens = [_scope_folder.set(folder.path), _scope_session.set(spark)]
    try:
        yield
    finally:
        for token in tokens:
            token.var.reset(token)
        folder.remove()


def write_with_metrics(rows: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write Parquet to a new path and return aggregate metrics computed in the same pass."""
    if not metrics:
        rows.write.parquet(path)
        return {}
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    rows.observe(observation, *metric_columns).write.parquet(path)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` to scratch storage and return the saved DataFrame and the metric values."""
    return IterationCheckpoint().save(rows, **metrics)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return the saved DataFrame."""
    return materialize_with_metrics(rows)[0]


class IterationCheckpoint:
    """Checkpoints a DataFrame between loop iterations. Each save deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: UniqueFolder | None = None

    def save(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        spark = _scope_session.get(rows.sparkSession)
        folder = new_scratch_folder(spark, "table")
        metric_values = write_with_metrics(rows, folder.path, **metrics)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return spark.read.schema(rows.schema).parquet(folder.path), metric_values
