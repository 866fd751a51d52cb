"""Surrogate keys for dimension tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import anti_join, join_summary, union_all
from shelfscope.operators.running import with_row_number

NAME_BUCKETS = 4096


def assign_surrogate_keys(
    dimension: DataFrame, names: DataFrame, child_tables: Iterable[DataFrame] = ()
) -> DataFrame:
    """Return a new (id, name) row for each of `names` that is missing from `dimension`.

    Ids continue without gaps from the highest in the dimension or its `child_tables`, so that a
    dangling foreign key never resolves to a new name. They depend only on the set of new names, so
    a retried task assigns the same ids. Parquet statistics allow child files to be skipped if they
    have no id above the dimension's maximum.
    """
    id_column, name_column = dimension.columns
    max_dimension_id = dimension.agg(
        F.coalesce(F.max(id_column), F.lit(-(2**63)))
    ).scalar()
    dangling_refs = (
        df.filter(F.col(id_column) > max_dimension_id) for df in child_tables
    )
    used_ids = union_all(df.select(id_column) for df in (dimension, *dangling_refs))
    max_used_id = used_ids.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    new_names = anti_join(
        names.select(name_column).distinct(), dimension, [name_column]
    )
    bucket = F.pmod(F.xxhash64(name_column), F.lit(NAME_BUCKETS))
    numbered = with_row_number(new_names, "serial", chunk=bucket, order=[name_column])
    return numbered.select(
        (max_used_id + F.col("serial")).alias(id_column), name_column
    )


def with_surrogate_key(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add each row's surrogate key by looking up its name in a `dimension` of (id, name)."""
    id_column, name_column = dimension.columns
    id_lookup = dimension.groupBy(name_column).agg(F.min(id_column).alias(id_column))
    return join_summary(df, id_lookup, name_column)
