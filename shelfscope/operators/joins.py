"""Join helpers that let Spark split skewed partitions and avoid shuffling large tables.

None of them forces a broadcast: Spark chooses one when the measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `summary` that was just aggregated by the join key.

    A plain join would reuse the summary's partitioning, and adaptive query execution splits a
    skewed partition only if both sides are shuffled for the join itself. Null-safe equality hashes
    the key differently, which forces that shuffle on the small side. Null keys match each other.
    """
    key_aliases = {
        name: f"_key_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`."""
    return left.join(right.select(*key), list(key), "left_semi")


def semi_join_any(df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the rows of `df` that match any of `key_dfs`, in a single scan.

    Each of `key_dfs` is joined on its own columns. If there is more than one, none may contain
    duplicate rows. Matches are flagged with outer joins, because Spark can split their hot keys.
    """
    if len(key_dfs) == 1:
        return semi_join(df, key_dfs[0], key_dfs[0].columns)
    flagged = df
    flag_cols = [f"_on_list_{index}" for index in range(len(key_dfs))]
    for flag_col, key_df in zip(flag_cols, key_dfs):
        flagged = flagged.join(
            key_df.withColumn(flag_col, F.lit(True)), key_df.columns, "left"
        )
    return flagged.filter(F.coalesce(*flag_cols)).select(df.columns)


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`."""
    return left.join(right.select(*key), list(key), "left_anti")


def anti_join_large(
    batch: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply `anti_join` to a materialized batch and a table that may be far larger.

    An anti-join can broadcast only its right side. Filtering that side to the batch's keys first
    lets a small batch be broadcast instead, so the table is scanned but not shuffled.
    """
    return anti_join(batch, semi_join(table.select(*key), batch, key), key)


def filter_to_batch_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter `table` to a materialized batch's range of a numeric or temporal `column`.

    The bounds are pushed down to the scan as literals. If the column increases from write to
    write, Parquet statistics therefore allow older files to be skipped.
    """
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    low, high = (F.lit(bound).cast(batch.schema[column].dataType) for bound in bounds)
    return table.filter(F.col(column).between(low, high))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
