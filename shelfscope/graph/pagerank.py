"""PageRank over the similar-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.codes import with_ordered_id
from shelfscope.operators.joins import join_summary
from shelfscope.operators.partitions import pinned, compute_task_count
from shelfscope.sources.scratch import IterationCheckpoint, materialize_with_metrics

CHECKPOINT_INTERVAL = 6


def _run_iterations(
    links: DataFrame, incoming: DataFrame, n_iterations: int
) -> DataFrame:
    """Return (node, received) after `n_iterations` more. Links stay partitioned by source node."""
    contribution = F.col("share") * (F.col("jump") + F.zeroifnull("received"))
    for _ in range(n_iterations):
        scored_links = links.join(incoming.hint("shuffle_hash"), "node", "left")
        incoming = (
            scored_links.groupBy("target")
            .agg(F.sum(contribution))
            .toDF("node", "received")
        )
    return incoming


def similar_pagerank(
    product: DataFrame,
    product_similar: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return (asin, score). Scores average 1, each with a relative error of at most `tolerance`.

    The rank of dangling nodes (products without outgoing links) is distributed uniformly, just like
    the random jump. It only affects the scale of the scores, so it is left out of the loop and
    accounted for by normalizing once at the end.

    The scores are then a sum over walks of increasing length, computed in passes with equal numbers
    of iterations. If a pass adds at most a fraction c of the first pass's scores, each later pass
    adds at most c times the pass the same distance before it. The remaining error is then at most
    a fraction c of every product's exact score.
    """
    nodes = with_ordered_id(
        product.groupBy("asin").agg(F.count("*").alias("jump")), "node", "asin"
    )
    targets = nodes.select("asin", "node").toDF("similar_asin", "target")
    indexed_links = product_similar.join(nodes, "asin").join(targets, "similar_asin")
    links, metrics = materialize_with_metrics(
        indexed_links.select("node", "jump", "target").distinct(), n_links=F.count("*")
    )
    weights = links.groupBy("node").agg((damping / F.count("*")).alias("share"))
    n_tasks = compute_task_count(product.sparkSession, metrics["n_links"])
    checkpoint = IterationCheckpoint()
    score = F.col("jump") + F.zeroifnull("received")
    with pinned(
        join_summary(links, weights, "node").repartition(n_tasks, "node")
    ) as links:
        zero_incoming = nodes.select("node", F.lit(0.0).alias("received"))
        incoming = _run_iterations(links, zero_incoming, CHECKPOINT_INTERVAL - 1)
        initial_ranks = nodes.drop("asin").join(incoming, "node", "left")
        ranks, _ = checkpoint.save(initial_ranks.withColumn("first", score))
        while True:
            incoming = _run_iterations(
                links, ranks.select("node", "received"), CHECKPOINT_INTERVAL
            )
            previous_ranks = ranks.withColumn("before", score).drop("received")
            ranks, metrics = checkpoint.save(
                previous_ranks.join(incoming, "node", "left"),
                share=F.max((score - F.col("before")) / F.col("first")),
                mean=F.avg(score),
            )
            if (metrics["share"] or 0) <= tolerance / (1 + tolerance):
                scores = ranks.select(
                    "node", (score / F.lit(metrics["mean"])).alias("score")
                )
                return nodes.join(scores, "node").select("asin", "score")
