"""Community detection on the similar-product graph.

Optimizes modularity with a variant of the Louvain method (Blondel et al., 2008) that applies all
moves of a pass in parallel. Passes alternate between merging adjacent communities and moving single
products to their best community. Only a sample may move in each pass, so that neighbours do not
just swap labels. Sampling is hash-based, so the result is deterministic.

Products get node IDs in ASIN order, and a community's label is one of those IDs. Arcs (directed
edges) stay partitioned by source node, so a pass shuffles only the labels sent along them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.graph.components import assign_clusters
from shelfscope.operators.codes import with_ordered_id
from shelfscope.operators.joins import join_summary
from shelfscope.operators.pairs import to_directed_pairs
from shelfscope.operators.partitions import pinned, compute_task_count
from shelfscope.operators.sets import with_pair_attributes
from shelfscope.sources.scratch import IterationCheckpoint, materialize_with_metrics
from shelfscope.views import get_valid_links, to_undirected_edges


def _hash_sample(column: str, salt: str, percent: int) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(100)) < percent


def _community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("label").agg(F.sum("degree").alias("volume"))


def _community_edge_counts(arcs: DataFrame, members: DataFrame) -> DataFrame:
    """Count the edges within and between communities, as (low, high, n_links)."""
    labels = members.select("node", "label").hint("shuffle_hash")
    labelled_edges = arcs.filter(F.col("node") < F.col("target")).join(labels, "node")
    label_cols = ("label", "other")
    return (
        labelled_edges.select(
            F.col("target").alias("node"), F.col("label").alias("other")
        )
        .join(labels, "node")
        .groupBy(
            F.least(*label_cols).alias("low"), F.greatest(*label_cols).alias("high")
        )
        .agg(F.count("*").alias("n_links"))
    )


def _merge_communities(
    nodes: DataFrame, edge_counts: DataFrame, n_arcs: int, members: DataFrame, salt: str
) -> DataFrame:
    """Sample half of the communities and merge each into its best unsampled neighbour.

    The best neighbour has the highest modularity gain. Only merges with a positive gain are made.
    """

    def endpoint_attr(is_sampled: bool, name: str) -> Column:
        is_low = F.col("low_joins") == is_sampled
        return F.when(is_low, F.col(f"low_{name}")).otherwise(F.col(f"high_{name}"))

    sample_flags = nodes.select(
        F.col("node").alias("label"), _hash_sample("asin", salt, 50).alias("joins")
    )
    communities = sample_flags.join(
        _community_volumes(members).hint("shuffle_hash"), "label"
    )
    pairs = with_pair_attributes(
        edge_counts.filter(F.col("low") != F.col("high")), communities, "label"
    )
    gain = F.col("n_links") - endpoint_attr(True, "volume") / n_arcs * endpoint_attr(
        False, "volume"
    )
    is_low_sampled = F.col("low_joins")
    source_label = (
        F.when(is_low_sampled, F.col("low")).otherwise(F.col("high")).alias("label")
    )
    target_label = (
        F.when(is_low_sampled, F.col("high")).otherwise(F.col("low")).alias("other")
    )
    merges = (
        pairs.filter((is_low_sampled != F.col("high_joins")) & (gain > 0))
        .groupBy(source_label)
        .agg(F.max(F.struct(gain, target_label))["other"].alias("other"))
    )
    return join_summary(members, merges, "label", "left").select(
        "node", "degree", F.coalesce("other", "label").alias("label")
    )


def _move_products(
    nodes: DataFrame, arcs: DataFrame, n_arcs: int, members: DataFrame, salt: str
) -> DataFrame:
    """Sample 75% of products and assign each to its highest-gain adjacent or current community."""
    is_self_loop = F.col("node") == F.col("target")
    is_current = F.col("is_own")
    candidates = (
        arcs.filter(is_self_loop | _hash_sample("target_asin", salt, 75))
        .join(
            join_summary(members, _community_volumes(members), "label").hint(
                "shuffle_hash"
            ),
            "node",
        )
        .select(
            F.col("target").alias("node"),
            "label",
            "volume",
            is_self_loop.alias("is_own"),
        )
        .repartition(compute_task_count(arcs.sparkSession, n_arcs), "node")
        .groupBy("node", "label", "volume")
        .agg(
            F.count_if(~is_current).alias("n_links"),
            F.bool_or(is_current).alias("is_own"),
        )
        .join(nodes.hint("shuffle_hash"), "node")
    )
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("n_links") - F.col("degree") / n_arcs * volume_without_node
    best_label = F.max(F.struct(gain, is_current, "label"))["label"]
    return candidates.groupBy("node", "degree").agg(best_label.alias("label"))


def _modularity(edge_counts: DataFrame, n_arcs: int, members: DataFrame) -> float:
    internal_edges = edge_counts.filter(F.col("low") == F.col("high"))
    expected_terms = _community_volumes(members).select(
        -((F.col("volume") / n_arcs) ** 2)
    )
    terms = internal_edges.select((2 * F.col("n_links") / n_arcs).alias("term")).union(
        expected_terms
    )
    return round(terms.agg(F.sum("term")).first()[0] or 0.0, 9)


def _build_directed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (node, target, target_asin) for each edge in both directions, plus self-loops."""
    node_lookup = nodes.select("asin", F.struct("node", "asin").alias("end"))
    endpoints = (
        with_pair_attributes(edges, node_lookup, "asin")
        .select("low_end", "high_end")
        .toDF("low", "high")
    )
    arcs = to_directed_pairs(endpoints, "start", "end").select("start.node", "end.*")
    return arcs.toDF("node", "target", "target_asin").union(
        nodes.select("node", "node", "asin")
    )


def similar_communities(
    product: DataFrame, product_similar: DataFrame, min_gain: float = 0.002
) -> DataFrame:
    """Detect communities and return (asin, community_asin, community_size).

    Stops when the mean modularity gain of two consecutive iterations falls below `min_gain`. A
    single iteration may gain little just because of its sample.
    """
    links = get_valid_links(product_similar, product)
    edges, metrics = materialize_with_metrics(
        to_undirected_edges(links), n_edges=F.count("*")
    )
    member_checkpoint = IterationCheckpoint()
    edge_checkpoint = IterationCheckpoint()
    n_arcs = max(2 * metrics["n_edges"], 1)
    modularities = []
    n_tasks = compute_task_count(product.sparkSession, n_arcs)
    degrees = (
        to_directed_pairs(edges, "asin", "target")
        .groupBy("asin")
        .agg(F.count("*").alias("degree"))
    )
    indexed_nodes = with_ordered_id(degrees, "node", "asin")
    with (
        pinned(indexed_nodes.repartition(n_tasks, "node")) as nodes,
        pinned(
            _build_directed_edges(edges, indexed_nodes).repartition(n_tasks, "node")
        ) as arcs,
    ):
        members = indexed_nodes.select("node", "degree", F.col("node").alias("label"))
        edge_counts, _ = edge_checkpoint.save(_community_edge_counts(arcs, members))
        for iteration in count():
            merged = _merge_communities(
                nodes, edge_counts, n_arcs, members, f"merge {iteration}"
            )
            members, _ = member_checkpoint.save(merged)
            members, _ = member_checkpoint.save(
                _move_products(nodes, arcs, n_arcs, members, f"move {iteration}")
            )
            edge_counts, _ = edge_checkpoint.save(_community_edge_counts(arcs, members))
            modularities.append(_modularity(edge_counts, n_arcs, members))
            if iteration >= 2 and modularities[-1] - modularities[-3] < 2 * min_gain:
                return assign_clusters(
                    product, members.join(indexed_nodes, "node"), "community"
                )
