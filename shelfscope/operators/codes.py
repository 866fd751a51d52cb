"""Numeric ids that replace long keys in jobs that shuffle them repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.scratch import materialize


def with_ordered_id(df: DataFrame, id_col: str, *order: str) -> DataFrame:
    """Add a unique, non-consecutive id that increases in `order`.

    The result is materialized to keep the ids stable.
    """
    return materialize(
        df.orderBy(*order).withColumn(id_col, F.monotonically_increasing_id())
    )
