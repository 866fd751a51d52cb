"""Top-k selection and ordered deduplication.

The filter is applied directly to the rank, so Spark limits each group to k rows in every task
before the shuffle (for k up to `spark.sql.optimizer.windowGroupLimitThreshold`). A skewed group is
therefore never shuffled to a single task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_k(df: DataFrame, groups: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first `k` rows per group (overall if no `groups`), ranked from 1 in `place`."""
    if not groups:
        df = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_k_distinct(
    df: DataFrame, groups: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Like `top_k`, but duplicate rows count once. Only exact duplicates may tie in `order`."""
    rank = F.dense_rank().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k).distinct()


def first_per_key(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order`.

    `dropDuplicates` would keep an arbitrary row.
    """
    return top_k(df, key, order, 1).drop("place")
