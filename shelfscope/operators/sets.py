"""Set comparison operators that never collect a large set into a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import join_summary
from shelfscope.sources.scratch import materialize

# Sets larger than this are split into chunks of about CHUNK_SIZE members.
MAX_UNCHUNKED_SET_SIZE = 512
CHUNK_SIZE = 32


def set_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate distinct rows into a row count and an order-independent 128-bit hash."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), *columns)).alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(F.count("*").alias("size"), *hashes)


def group_identical_sets(members: DataFrame, key: str, min_size: int) -> DataFrame:
    """Group keys with identical member sets, returning (`key`, set_size, family, family_size).

    `members` must be deduplicated. `family` is the smallest key in each group. Sets smaller
    than `min_size` are excluded.
    """
    member_cols = [name for name in members.columns if name != key]
    # The explicit null filter gives both uses of `sets` the same plan, so its shuffle is reused.
    sets = (
        members.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(set_fingerprint(member_cols).alias("fingerprint"))
        .filter(F.col("fingerprint.size") >= min_size)
    )
    set_groups = sets.groupBy("fingerprint").agg(
        F.min(key).alias("family"), F.count("*").alias("family_size")
    )
    return join_summary(sets, set_groups, "fingerprint").select(
        key, F.col("fingerprint.size").alias("set_size"), "family", "family_size"
    )


def probe_shared_members(pairs: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return one row per pair and member of its smaller set, with `is_shared` set if in both.

    `pairs` holds two keys as (low, high) and their set sizes as (low_size, high_size).
    Only the smaller set is expanded, so the cost of a pair is bounded by its smaller set.
    """
    member_cols = [name for name in members.columns if name != key]
    low_is_smaller = F.col("low_size") <= F.col("high_size")
    oriented_pairs = pairs.withColumns(
        {
            "smaller": F.when(low_is_smaller, F.col("low")).otherwise(F.col("high")),
            "larger": F.when(low_is_smaller, F.col("high")).otherwise(F.col("low")),
        }
    )
    larger_members = members.withColumnRenamed(key, "larger").withColumn(
        "is_shared", F.lit(True)
    )
    return (
        oriented_pairs.join(members.withColumnRenamed(key, "smaller"), "smaller")
        .join(larger_members, ["larger", *member_cols], "left")
        .drop("smaller", "larger")
    )


def _chunk_id(member: Column) -> Column:
    return F.pmod(F.xxhash64(member), "n_pieces")


def collect_chunked_sets(members: DataFrame, key: str, member_col: str) -> DataFrame:
    """Materialize each key's distinct members in chunks, as (`key`, n_pieces, piece, members)."""
    n_rows = F.col("count")
    large_sets = members.groupBy(key).count().filter(n_rows > MAX_UNCHUNKED_SET_SIZE)
    n_chunks = materialize(
        large_sets.select(key, F.ceil(n_rows / CHUNK_SIZE).alias("n_pieces"))
    )
    return materialize(
        members.join(n_chunks, key, "left")
        .fillna({"n_pieces": 1})
        .groupBy(key, "n_pieces", _chunk_id(F.col(member_col)).alias("piece"))
        .agg(F.collect_set(member_col).alias("members"))
    )


def intersect_sets(pairs: DataFrame, sets: DataFrame, key: str) -> DataFrame:
    """Return each pair's set intersection, split across the `shared` arrays of one or more rows.

    `pairs` is as for `probe_shared_members`, plus each side's `n_pieces` from
    `collect_chunked_sets`. The smaller set is shuffled to the larger one: as whole arrays, or
    exploded and routed to the matching chunks if the larger set is chunked.
    """

    def side_column(is_smaller: bool, suffix: str = "") -> Column:
        is_low = (F.col("low_size") <= F.col("high_size")) == is_smaller
        return F.when(is_low, F.col(f"low{suffix}")).otherwise(F.col(f"high{suffix}"))

    side_keys = {"smaller": side_column(True), "larger": side_column(False)}
    singletons = F.transform("walked", lambda member: F.array(member))
    probe_arrays = F.when(F.col("n_pieces") > 1, singletons).otherwise(
        F.array("walked")
    )
    larger_chunks = sets.select(key, "piece", "members").toDF("larger", "piece", "held")
    return (
        pairs.withColumns({**side_keys, "n_pieces": side_column(False, "_n_pieces")})
        .join(sets.select(key, "members").toDF("smaller", "walked"), "smaller")
        .withColumn("part", F.explode(probe_arrays))
        .withColumn("piece", _chunk_id(F.col("part")[0]))
        .join(larger_chunks, ["larger", "piece"], "left")
        .select(*pairs.columns, F.array_intersect("held", "part").alias("shared"))
    )


def with_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, key: str
) -> DataFrame:
    """Join `attributes` to both sides of (low, high), as `low_<column>` and `high_<column>`."""
    for side in ("low", "high"):
        names = (
            side if name == key else f"{side}_{name}" for name in attributes.columns
        )
        pairs = join_summary(pairs, attributes.toDF(*names), side)
    return pairs
