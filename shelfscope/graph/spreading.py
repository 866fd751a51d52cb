"""Label propagation from seed products along links.

Non-branching paths are first contracted by pointer doubling. The search then needs one iteration
per junction, regardless of the length of the chains between junctions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import anti_join, join_summary
from shelfscope.operators.pairs import to_directed_pairs
from shelfscope.reports.catalogue import best_sellers
from shelfscope.sources.scratch import IterationCheckpoint
from shelfscope.tables import UNKNOWN_GROUP
from shelfscope.views import get_valid_links, to_undirected_edges, with_group_name

CHECKPOINT_INTERVAL = 6


def _edge(source: Column, target: Column) -> Column:
    return F.struct(source.alias("source"), target.alias("target"))


def _contract_paths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each edge back to the nearest junction or seed, returning (asin, target, length).

    Shortest paths never backtrack. So if an edge's source has just one predecessor other than the
    edge's target, every label the edge propagates arrives over that predecessor's edge, which is
    stored in the `before` column.
    """
    source = F.col("asin")
    target = F.col("target")
    checkpoint = IterationCheckpoint()
    edges = edges.select("asin", "target").filter(source != target).distinct()
    edges, _ = checkpoint.save(
        anti_join(edges, seeds.select(source.alias("target")), ["target"])
    )
    in_neighbours = edges.groupBy(target.alias("asin")).agg(
        F.count("*").alias("n"), F.array(F.min(source), F.max(source)).alias("ends")
    )
    predecessors = F.array_remove(F.array_distinct("ends"), target)
    n_unresolved = F.count("before")
    paths, metrics = checkpoint.save(
        join_summary(edges, in_neighbours.filter("n <= 2"), "asin", "left").select(
            _edge(source, target).alias("edge"),
            source.alias("origin"),
            F.lit(1).cast("bigint").alias("length"),
            F.when(F.size(predecessors) == 1, _edge(predecessors[0], source)).alias(
                "before"
            ),
        ),
        n_open=n_unresolved,
    )
    # Each iteration resolves at least one edge per chain. Edges that never resolve trace back to a
    # cycle with no entry point.
    prev_n_unresolved = None
    while metrics["n_open"] not in (0, prev_n_unresolved):
        prev_n_unresolved = metrics["n_open"]
        upstream = paths.toDF("before", "far_origin", "far_length", "far_before")
        # Exclude resolved paths from the join: their null join key would skew them into one task.
        resolved = paths.filter(F.isnull("before"))
        unresolved = paths.filter(F.isnotnull("before"))
        doubled = unresolved.join(upstream, "before", "left").select(
            "edge",
            F.coalesce("far_origin", "origin").alias("origin"),
            (F.col("length") + F.zeroifnull("far_length")).alias("length"),
            F.col("far_before").alias("before"),
        )
        paths, metrics = checkpoint.save(
            resolved.unionByName(doubled), n_open=n_unresolved
        )
    resolved = paths.filter(F.isnull("before"))
    return resolved.select(
        F.col("origin").alias("asin"), "edge.target", F.col("length").cast("int")
    )


def _best_candidate_labels(
    reached: DataFrame, paths: DataFrame, by_majority: bool
) -> DataFrame:
    candidates = join_summary(paths, reached, "asin").withColumns(
        {"asin": F.col("target"), "distance": F.col("distance") + F.col("length")}
    )
    if by_majority:
        candidates = candidates.groupBy("asin", "distance", "label").count()
    vote_order = [-F.col("count")] if by_majority else []
    best = F.min(F.struct("distance", *vote_order, "label")).alias("best")
    return (
        candidates.groupBy("asin")
        .agg(best)
        .select("asin", "best.label", "best.distance")
    )


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, by_majority: bool = False
) -> DataFrame:
    """Propagate labels from `seeds` (asin, label) along shortest paths in `edges` (asin, target).

    Returns (asin, label, distance) for every reachable product, with no distance limit. Among the
    nearest labels a product takes the smallest, or with `by_majority` the most frequent, breaking
    ties by the smallest. After n iterations the products within n hops are settled, and the paths
    into them are pruned.
    """
    paths = _contract_paths(seeds, edges)
    path_checkpoint = IterationCheckpoint()
    label_checkpoint = IterationCheckpoint()
    reached = label_checkpoint.save(seeds.withColumn("distance", F.lit(0)))[0]
    n_iterations = 0
    while True:
        settled = reached.filter(F.col("distance") <= n_iterations)
        settled_targets = settled.withColumnRenamed("asin", "target")
        paths, _ = path_checkpoint.save(anti_join(paths, settled_targets, ["target"]))
        previous = reached.withColumn("is_same", F.lit(True))
        for _ in range(CHECKPOINT_INTERVAL):
            reached = settled.unionByName(
                _best_candidate_labels(reached, paths, by_majority)
            )
        n_iterations += CHECKPOINT_INTERVAL
        reached, metrics = label_checkpoint.save(
            reached.join(previous, reached.columns, "left"),
            n_changed=F.count_if(F.isnull("is_same")),
            farthest=F.max("distance"),
        )
        reached = reached.drop("is_same")
        if not metrics["n_changed"] or metrics["farthest"] < n_iterations:
            return reached


def hops_to_best_seller(
    product: DataFrame, product_similar: DataFrame, k: int = 10
) -> DataFrame:
    """Return the minimum hop count from each product to a top-`k` best seller of any group."""
    seeds = best_sellers(product, "group_id", k).select(
        "asin", F.col("asin").alias("label")
    )
    reversed_edges = get_valid_links(product_similar, product).toDF("target", "asin")
    return product.join(propagate_labels(seeds, reversed_edges), "asin", "left").select(
        "asin",
        F.col("distance").alias("hops"),
        F.col("label").alias("best_seller_asin"),
    )


def infer_group_from_links(
    product: DataFrame, product_group: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Infer missing or unknown product groups by majority vote of the first labelled neighbours."""
    known_groups = product_group.filter(F.col("group_name") != UNKNOWN_GROUP)
    labels = with_group_name(product, known_groups, how="left").select(
        "asin", F.col("group_name").alias("label")
    )
    edges = to_directed_pairs(
        to_undirected_edges(get_valid_links(product_similar, product)), "asin", "target"
    )
    reached = propagate_labels(
        labels.filter(F.isnotnull("label")), edges, by_majority=True
    )
    unlabelled = labels.filter(F.isnull("label")).select("asin")
    return unlabelled.join(reached, "asin", "left").select(
        "asin", F.col("label").alias("group_name"), F.col("distance").alias("round_no")
    )
