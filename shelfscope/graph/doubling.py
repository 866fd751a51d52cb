"""Path doubling for paths of any length: n iterations cover 2**n hops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.reports.product import better_selling_similar
from shelfscope.sources.scratch import IterationCheckpoint


def _extend_paths_by_doubling(
    paths: DataFrame, merge: Callable[[DataFrame, DataFrame, int], DataFrame]
) -> DataFrame:
    """Extend (start, end, length) paths until none reaches the limit, which doubles per iteration.

    Only paths exactly at the length limit can be incomplete, so only those are extended. `merge`
    receives the current paths, the extended paths and the limit.
    """
    checkpoint = IterationCheckpoint()
    length_limit = 1
    while True:
        paths, metrics = checkpoint.save(paths, longest=F.max("length"))
        if metrics["longest"] != length_limit:
            return paths
        frontier = (
            paths.filter(F.col("length") == length_limit)
            .drop("length")
            .toDF("start", "via")
        )
        extended = frontier.join(paths.withColumnRenamed("start", "via"), "via").select(
            "start", "end", (F.col("length") + length_limit).alias("length")
        )
        paths = merge(paths, extended, length_limit)
        length_limit *= 2


def better_seller_chain(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Follow each product's top better-selling similar product to the end of the chain."""

    def replace_frontier(
        paths: DataFrame, extended: DataFrame, length_limit: int
    ) -> DataFrame:
        return paths.filter(F.col("length") < length_limit).union(extended)

    # Carry the sales rank with the ASIN to avoid a final skewed join on the few chain endpoints.
    current_node = F.struct("asin", "salesrank")
    next_node = F.struct(F.col("similar_asin").alias("asin"), "salesrank").alias(
        "there"
    )
    successors = better_selling_similar(product_similar, product, k=1).select(
        "asin", next_node
    )
    initial_paths = product.join(successors, "asin", "left").select(
        current_node.alias("start"),
        F.coalesce("there", current_node).alias("end"),
        F.isnotnull("there").cast("int").alias("length"),
    )
    chains = _extend_paths_by_doubling(initial_paths, replace_frontier).select(
        "start.asin", "end.*", "length"
    )
    return chains.toDF("asin", "end_asin", "end_salesrank", "n_steps")


def category_closure(hierarchy: DataFrame) -> DataFrame:
    """Return the transitive closure (ancestor_id, descendant_id, distance) of (node_id, child_id).

    Nodes may have several parents and form cycles; the distance is the shortest path length.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        without_loops = paths.filter(F.col("start") != F.col("end"))
        return without_loops.groupBy("start", "end").agg(
            F.min("length").alias("length")
        )

    edges = hierarchy.select("node_id", "child_id", F.lit(1)).toDF(
        "start", "end", "length"
    )
    closure = _extend_paths_by_doubling(
        keep_shortest(edges),
        lambda paths, extended, _: keep_shortest(paths.union(extended)),
    )
    return closure.toDF("ancestor_id", "descendant_id", "distance")
