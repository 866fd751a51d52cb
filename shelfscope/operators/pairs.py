"""Generate pairs within groups without loading a large group into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import join_summary

TILE_SIZE = 512


def generate_tiled_pairs(
    members: DataFrame, group_col: str, item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (`group_col`, low, high) for each pair of distinct group members, with low < high.

    Each group is hashed into tiles of about `tile_size`, and each pair of tiles is processed
    independently, which bounds memory and distributes the work. The output is still quadratic in
    group size, so callers should handle their largest groups separately first.
    """
    n_tiles = F.ceil(F.col("count") / tile_size).alias("n_tiles")
    tile_counts = (
        members.groupBy(group_col)
        .count()
        .filter(F.col("count") > 1)
        .select(group_col, n_tiles)
    )
    own_tile = F.col("own_tile")
    other_tile = F.col("other_tile")
    tile_pairs = (
        join_summary(members.select(group_col, item_col), tile_counts, group_col)
        .withColumn("own_tile", F.pmod(F.xxhash64(item_col), "n_tiles"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .groupBy(
            group_col,
            F.least(own_tile, other_tile).alias("row"),
            F.greatest(own_tile, other_tile).alias("column"),
        )
        .agg(
            F.collect_list(F.when(own_tile <= other_tile, F.col(item_col))).alias(
                "row_items"
            ),
            F.collect_list(F.when(own_tile >= other_tile, F.col(item_col))).alias(
                "column_items"
            ),
        )
    )
    return (
        tile_pairs.withColumn("one", F.explode("row_items"))
        .withColumn("two", F.explode("column_items"))
        .filter((F.col("row") < F.col("column")) | (F.col("one") < F.col("two")))
        .select(
            group_col,
            F.least("one", "two").alias("low"),
            F.greatest("one", "two").alias("high"),
        )
    )


def to_directed_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Expand each (low, high) row into two (`source_col`, `target_col`) rows, one per direction."""

    def make_edge(from_col: str, to_col: str):
        return F.struct(
            F.col(from_col).alias(source_col), F.col(to_col).alias(target_col)
        )

    edges = F.inline(F.array(make_edge("low", "high"), make_edge("high", "low")))
    return pairs.select("*", edges).drop("low", "high")
