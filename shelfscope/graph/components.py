"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never grows, and even a long chain collapses into a star in O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import join_summary
from shelfscope.sources.scratch import IterationCheckpoint, materialize
from shelfscope.views import get_valid_links, to_undirected_edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if it has one."""
    return join_summary(edges, _min_neighbours(edges, "low"), "low", "left").select(
        F.coalesce("smallest", "low").alias("low"),
        "high",
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    is_moved = F.col("low") != F.col("smallest")
    return join_summary(edges, _min_neighbours(edges, "high"), "high").select(
        F.col("smallest").alias("low"),
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        (F.col("moved") | is_moved).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (low, high) edges to stars, where low is the smallest node in high's component."""
    checkpoint = IterationCheckpoint()
    edges, metrics = checkpoint.save(edges, n_moved=F.count("*"))
    while metrics["n_moved"]:
        next_edges = _small_star(_large_star(edges))
        deduplicated = next_edges.groupBy("low", "high").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, metrics = checkpoint.save(deduplicated, n_moved=F.count_if("moved"))
    return edges.select("low", "high")


def assign_clusters(product: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    """Return each product with its cluster's smallest ASIN and size, given (asin, label) rows.

    An unlabelled product forms a singleton cluster.
    """
    clusters = materialize(
        labels.groupBy("label").agg(
            F.min("asin").alias("first"), F.count("*").alias("size")
        )
    )
    return product.join(join_summary(labels, clusters, "label"), "asin", "left").select(
        "asin",
        F.coalesce("first", "asin").alias(f"{prefix}_asin"),
        F.coalesce("size", F.lit(1)).alias(f"{prefix}_size"),
    )


def similar_components(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Return each product's weakly connected component in the similar-product graph."""
    stars = connected_components(
        to_undirected_edges(get_valid_links(product_similar, product))
    )
    roots = stars.select("low", "low").distinct()
    return assign_clusters(
        product, stars.union(roots).toDF("label", "asin"), "component"
    )
