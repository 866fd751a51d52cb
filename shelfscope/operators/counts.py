"""Row-count summaries, as returned by the jobs that write tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.means import sum_columns
from shelfscope.operators.joins import union_all
from shelfscope.tables import Table


def table_counts(
    spark: SparkSession, **measures: Mapping[Table, DataFrame | int]
) -> DataFrame:
    """Return one row per table and one column per measure.

    Each value is either a precomputed count or a DataFrame whose rows are counted.
    """
    tables = list(
        dict.fromkeys(table for values in measures.values() for table in values)
    )

    def get_precomputed_count(table: Table, name: str) -> int:
        value = measures[name].get(table, 0)
        return value if isinstance(value, int) else 0

    def build_precomputed_row(table: Table):
        counts = (
            F.lit(get_precomputed_count(table, name)).cast("bigint").alias(name)
            for name in measures
        )
        return F.struct(F.lit(table.name).alias("table_name"), *counts)

    dfs_to_count = (
        value.select(F.lit(table.name).alias("table_name"), F.lit(1).alias(name))
        for name, values in measures.items()
        for table, value in values.items()
        if isinstance(value, DataFrame)
    )
    precomputed_df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(build_precomputed_row, tables)))
    )
    return (
        union_all([precomputed_df, *dfs_to_count])
        .groupBy("table_name")
        .agg(*sum_columns(*measures))
    )
