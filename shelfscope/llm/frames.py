"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import temporary_settings
from shelfscope.sources.scratch import IterationCheckpoint, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Steps(IterationCheckpoint):
    """Successive checkpoints. Each step's corpus-sized shuffle files are deleted when it ends."""

    def save(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().save(df, **metrics)

    def run(self, spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of `step`, then delete the intermediate tables it created."""
        outer_context = copy_context()
        with scratch_scope(spark):
            return outer_context.run(self.save, step())[0]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to the shared checkpoint directory and delete its shuffle files."""
    return Steps().save(df)[0]


def text_key() -> Column:
    """Return the first 128 bits of the SHA-256 of `text`, treating null as an empty string.

    Per-text results use this as their join key, so document ids may be null or duplicated, and
    exact duplicates share the same results.
    """
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def join_on_text_key(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join `results_df`, which has one row per `key`, replacing columns of the same name.

    The added columns are null for unmatched texts.
    """
    left_key, right_key = (f"key_{uuid4().hex}" for _ in range(2))
    results_df = results_df.withColumnRenamed("key", right_key)
    keyed_df = docs_df.withColumn(left_key, text_key()).drop(*results_df.columns)
    return keyed_df.join(results_df, F.col(left_key) == F.col(right_key), "left").drop(
        left_key, right_key
    )


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Return a deterministic bucket in [0, `n_buckets`), independent of Spark's partition hash."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def explode_range(stop: Column | int) -> Column:
    """Generate one row for each integer from 0 to `stop` - 1. `stop` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(stop).cast("int") - 1))
