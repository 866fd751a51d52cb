"""Neighbourhood analyses of the similar-product graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import join_summary, union_all
from shelfscope.operators.pairs import to_directed_pairs
from shelfscope.operators.ranking import top_k, top_k_distinct
from shelfscope.operators.sets import (
    collect_chunked_sets,
    intersect_sets,
    with_pair_attributes,
)
from shelfscope.tables import GUEST_ACCOUNT
from shelfscope.views import get_links_with_salesrank, to_undirected_edges

# One-letter prefix that identifies each kind of feature.
NEIGHBOUR, REVIEWER, CATEGORY = "nrc"


def two_hop_alternatives(
    product_similar: DataFrame, product: DataFrame, k: int = 10
) -> DataFrame:
    """For each product, return the top `k` sellers within two hops that outsell it.

    Only the top `k` targets of an intermediate product can qualify, so the join fan-out is at most
    `k` per link, even at a hub.
    """
    links = get_links_with_salesrank(product_similar, product).drop("title")
    links = links.withColumnRenamed("similar_asin", "other_asin")
    sort_order = ["salesrank", "other_asin"]
    second_hops = top_k_distinct(
        links.filter(F.isnotnull("salesrank")), ["asin"], sort_order, k
    ).select(F.col("asin").alias("via"), "other_asin", "salesrank")
    first_hops = links.select("asin", "own_rank", F.col("other_asin").alias("via"))
    reachable = union_all(
        [
            links.withColumn("hops", F.lit(1)),
            join_summary(first_hops, second_hops, "via").withColumn("hops", F.lit(2)),
        ]
    )
    candidates = (
        reachable.filter(F.col("salesrank") < F.col("own_rank"))
        .groupBy("asin", "other_asin", "salesrank")
        .agg(F.min("hops").alias("hops"))
    )
    ranked = top_k(candidates, ["asin"], sort_order, k)
    return ranked.select("asin", "place", "other_asin", "salesrank", "hops")


def _product_features(
    links: DataFrame, product_category: DataFrame, review: DataFrame
) -> DataFrame:
    """Return (asin, trait) rows for each product's neighbours, reviewers and categories.

    Rows are not deduplicated. A null category is treated as unique to its product.
    """
    sources_by_kind = {
        NEIGHBOUR: to_directed_pairs(to_undirected_edges(links), "asin", "neighbour"),
        REVIEWER: review.select("asin", "customer_id").filter(
            F.col("customer_id") != GUEST_ACCOUNT
        ),
        CATEGORY: product_category,
    }
    feature_name = F.coalesce(
        F.col("name").cast("string"), F.concat(F.lit("?"), "asin")
    )
    return union_all(
        df.toDF("asin", "name").select(
            "asin", F.concat(F.lit(kind), feature_name).alias("trait")
        )
        for kind, df in sources_by_kind.items()
    ).filter(F.isnotnull("asin"))


def _count_features_of_kind(features_col: str, kind: str) -> Column:
    """Return an aggregate expression that counts the features of one kind in an array column."""
    matching = F.filter(features_col, lambda feature: feature.startswith(kind))
    return F.zeroifnull(F.sum(F.array_size(matching)))


def link_evidence(
    product_similar: DataFrame, product_category: DataFrame, review: DataFrame
) -> DataFrame:
    """For each link between distinct products, report whether it is mutual and what they share.

    Includes the counts of common neighbours and reviewers, and the Jaccard index of the categories.
    """

    def count_shared(kind: str) -> Column:
        return _count_features_of_kind("shared", kind)

    endpoint_cols = ("asin", "similar_asin")
    pairs = (
        product_similar.filter(F.col("asin") != F.col("similar_asin"))
        .groupBy(
            F.least(*endpoint_cols).alias("low"),
            F.greatest(*endpoint_cols).alias("high"),
        )
        .agg(
            F.bool_or(F.col("asin") < F.col("similar_asin")).alias("upward"),
            F.bool_or(F.col("asin") > F.col("similar_asin")).alias("downward"),
        )
    )
    feature_sets = collect_chunked_sets(
        _product_features(product_similar, product_category, review), "asin", "trait"
    )
    set_sizes = feature_sets.groupBy("asin", "n_pieces").agg(
        F.sum(F.size("members")).alias("size"),
        _count_features_of_kind("members", CATEGORY).alias("categories"),
    )
    category_union_size = (
        F.col("low_categories") + F.col("high_categories") - count_shared(CATEGORY)
    )
    evidence = (
        intersect_sets(
            with_pair_attributes(pairs, set_sizes, "asin"), feature_sets, "asin"
        )
        .groupBy(*pairs.columns, "low_categories", "high_categories")
        .agg(
            count_shared(NEIGHBOUR).alias("n_common_neighbours"),
            count_shared(REVIEWER).alias("n_shared_reviewers"),
            F.try_divide(count_shared(CATEGORY), category_union_size).alias(
                "category_overlap"
            ),
        )
    )
    has_low_to_high = F.col("upward")
    has_high_to_low = F.col("downward")
    return (
        to_directed_pairs(evidence, *endpoint_cols)
        .filter(
            F.when(F.col("asin") < F.col("similar_asin"), has_low_to_high).otherwise(
                has_high_to_low
            )
        )
        .withColumn("is_mutual", has_low_to_high & has_high_to_low)
        .select(
            *endpoint_cols,
            "is_mutual",
            "n_common_neighbours",
            "n_shared_reviewers",
            "category_overlap",
        )
    )
