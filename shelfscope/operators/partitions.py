"""Size partitions by row count, for steps whose memory use Spark cannot infer from shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 20_000
BUCKETS_PER_TASK = 256


def compute_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return enough tasks for at most ROWS_PER_TASK rows each, and one per core if worthwhile.

    The minimum is two, because Spark would reshuffle a single partition for every join.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(ceil(n_rows / ROWS_PER_TASK), parallelism, 2)


def is_hot_key(rows: DataFrame, key: str, n_rows: int, n_tasks: int) -> Column:
    """Return a predicate for keys that may hold over half of one task's share of `n_rows`.

    Keys are counted in hash buckets, so very little is shuffled, and fewer than 2 * `n_tasks`
    buckets can qualify. Keys that share a bucket with a hot key are also treated as hot.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(n_tasks * BUCKETS_PER_TASK))
    threshold = max(n_rows / n_tasks / 2, MIN_ROWS_PER_TASK)
    hot_buckets = rows.groupBy(bucket).count().filter(F.col("count") > threshold)
    hot_bucket_ids = (
        [bucket_id for bucket_id, _ in hot_buckets.collect()]
        if n_rows > threshold
        else []
    )
    # -1 matches no bucket. An empty list would be constant-folded, breaking any partitioning by it.
    return bucket.isin(hot_bucket_ids or [-1])


def aggregate_in_bounded_tasks(
    aggregate_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    key: str,
    sizing_df: DataFrame,
) -> DataFrame:
    """Compute `aggregate_fn(rows)` with bounded hash tables. Its grouping must include `key`.

    Regular keys are repartitioned before aggregation. Hot keys are few, so they are partially
    aggregated in their existing partitions. Tasks are sized from the keys of `sizing_df`, which
    may be cheaper to read than `rows`.
    """
    n_rows = sizing_df.count()
    if n_rows <= ROWS_PER_TASK:
        return aggregate_fn(rows)
    n_tasks = compute_task_count(rows.sparkSession, n_rows)
    is_hot = is_hot_key(sizing_df, key, n_rows, n_tasks)
    regular_df = rows.filter(~is_hot).repartition(n_tasks, key)
    return aggregate_fn(regular_df).union(aggregate_fn(rows.filter(is_hot)))


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache partitioned rows for a loop, so that its joins shuffle only the other side."""
    try:
        # The planner only sees the partitioning once the cache has been populated.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
