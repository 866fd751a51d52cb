"""Common warehouse table joins shared by many jobs.

Referential integrity is not assumed, and link tables may contain duplicate rows. When a hot product
or category skews one of these joins, adaptive query execution splits the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.tables import GUEST_ACCOUNT


def with_group_name(
    df: DataFrame, product_group_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace `group_id` with the corresponding `group_name`."""
    return df.join(product_group_df, "group_id", how).drop("group_id")


def get_reviews_with_group(
    review_df: DataFrame, product_df: DataFrame, product_group_df: DataFrame
) -> DataFrame:
    """Return reviews that have a matching product and group, with `group_name` added.

    Products are the build side of a shuffle hash join, so no task buffers or sorts the reviews.
    """
    group_ids_df = product_df.select("asin", "group_id").hint("shuffle_hash")
    return with_group_name(review_df.join(group_ids_df, "asin"), product_group_df)


def get_category_members(
    product_category_df: DataFrame, category_df: DataFrame
) -> DataFrame:
    """Return distinct (asin, category_name) pairs, partitioned by ASIN for downstream joins.

    ASIN cannot be a hot key here, since a product has at most one row per category.
    """
    members_df = product_category_df.join(category_df, "category_id").select(
        "asin", "category_name"
    )
    return members_df.repartition("asin").distinct()


def get_product_audiences(review_df: DataFrame) -> DataFrame:
    """Return distinct (asin, customer_id) pairs, excluding the shared guest account."""
    non_guest_df = review_df.filter(F.col("customer_id") != GUEST_ACCOUNT)
    return non_guest_df.select("asin", "customer_id").distinct()


def get_links_with_salesrank(
    product_similar_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Return links between existing products, with `own_rank` and the target's title and salesrank."""
    sources_df = product_df.select("asin", F.col("salesrank").alias("own_rank"))
    targets_df = product_df.select(
        F.col("asin").alias("similar_asin"), "title", "salesrank"
    )
    return product_similar_df.join(sources_df, "asin").join(targets_df, "similar_asin")


def get_valid_links(product_similar_df: DataFrame, product_df: DataFrame) -> DataFrame:
    """Return (asin, similar_asin) links with both endpoints in `product_df`, keeping duplicates."""
    return get_links_with_salesrank(product_similar_df, product_df).select(
        "asin", "similar_asin"
    )


def to_undirected_edges(links_df: DataFrame) -> DataFrame:
    """Convert links to distinct undirected (low, high) edges, dropping self-loops."""
    endpoint_cols = ("asin", "similar_asin")
    return (
        links_df.filter(F.col("asin") != F.col("similar_asin"))
        .select(
            F.least(*endpoint_cols).alias("low"),
            F.greatest(*endpoint_cols).alias("high"),
        )
        .distinct()
    )
