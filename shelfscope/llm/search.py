"""Exact top-k inner-product search over a forest of M-trees, stored as a table of page entries.

Vectors are partitioned into trees of bounded size by nearest pivot. A query first searches the most
promising tree, then uses its k-th score there as a threshold to prune the remaining trees. Each
tree is replicated once per block of queries routed to it, and Spark merges the partial top-k lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfscope.llm.arrays import unpack_list_array, to_list_array, run_offsets
from shelfscope.llm.frames import Steps, hash_bucket, explode_range, materialize
from shelfscope.llm.mtree import MTree, partition_by_proximity
from shelfscope.llm.routing import (
    RoutingIndex,
    find_nearest_pivots,
    select_farthest_pivots,
)
from shelfscope.llm.workers import map_groups, map_partitions, with_computed_columns
from shelfscope.operators.ranking import first_per_key, top_k

# Number of queries per batched tree traversal.
QUERY_BATCH_SIZE = 512
# Pivots are selected from a sample and sent to every task, so both sizes are capped.
PIVOTS_PER_TREE = 16
MAX_PIVOTS = 4096
SAMPLE_PER_PIVOT = 8


@dataclass(frozen=True)
class MetricIndex:
    """The `entries` of all trees and their routing index. `component` is `long` or `double`."""

    entries: DataFrame
    routing: RoutingIndex
    component: str


def _get_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Drop vectors whose inner products could be null, NaN or overflow, then deduplicate by id."""
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    limit = 0.999 * 2.0**63 if element_type == "long" else 1e300
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & (squared_norm < limit)
    ).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )
    return first_per_key(valid_vectors, ["vec_id"], ["vector"])


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width` (default: the longest vector)."""
    offsets, values = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _to_padded_matrix(vectors: pa.ListArray, pivots: np.ndarray) -> np.ndarray:
    return _to_matrix(
        vectors, max(pivots.shape[1], vectors.value_lengths().to_numpy().max())
    )


def _select_pivots(rows: DataFrame, n_trees: int) -> np.ndarray:
    n_pivots = min(PIVOTS_PER_TREE * n_trees, MAX_PIVOTS)
    sample = (
        rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_PER_PIVOT * n_pivots).toArrow()
    )
    points = (
        _to_matrix(sample["vector"].combine_chunks())
        if sample.num_rows
        else np.zeros((1, 1))
    )
    return select_farthest_pivots(points, n_pivots)


def _assign_trees(rows: DataFrame, n_rows: int, tree_size: int, steps: Steps):
    """Return `rows` with a `tree` column, and the corresponding routing index."""
    n_trees = max(math.ceil(n_rows / tree_size), 1)
    pivots = _select_pivots(rows, n_trees)

    def assign_ball(vectors: pa.ListArray):
        return find_nearest_pivots(_to_padded_matrix(vectors, pivots), pivots)

    assigned, _ = steps.save(
        with_computed_columns(
            rows, ["vector"], assign_ball, "ball long, distance double"
        )
    )
    balls, max_dists, counts = (
        assigned.groupBy("ball").agg(F.max("distance"), F.count("*")).toArrow()
    )
    radii = np.zeros(len(pivots))
    sizes = np.zeros(len(pivots), np.int64)
    radii[balls.to_numpy()], sizes[balls.to_numpy()] = (
        max_dists.to_numpy(),
        counts.to_numpy(),
    )
    routing = RoutingIndex(pivots, radii, sizes, max(math.ceil(n_rows / n_trees), 1))

    def assign_tree(ball_ids: pa.Array, salts: pa.Array):
        return [routing.trees_in(ball_ids.to_numpy(), salts.to_numpy())]

    return (
        with_computed_columns(
            assigned, ["ball", F.xxhash64("vec_id")], assign_tree, "tree int"
        ),
        routing,
    )


def _build_tree_entries(page_size: int, fanout: int, rows: pa.RecordBatch):
    rows = rows.sort_by("vec_id")
    tree = MTree.build(
        rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), page_size, fanout
    )
    n_entries, width = tree.vector.shape
    columns = vars(tree) | {
        "vector": to_list_array(np.arange(n_entries + 1) * width, tree.vector.ravel())
    }
    return [pa.repeat(rows["tree"][0], n_entries), *columns.values()]


def build_index(
    vectors: DataFrame, tree_size: int = 8_192, page_size: int = 256, fanout: int = 8
) -> MetricIndex:
    """Index every row of `vectors` (vec_id, embedding), in trees of about `tree_size` vectors.

    Integer vectors get exact 64-bit scores, and all others use doubles. Shorter vectors are
    zero-padded. Rows with a null id or vector, null or non-finite components, or a squared norm
    that overflows the score type are dropped. Duplicate ids keep their smallest vector. Other
    columns are ignored, and empty input gives an empty index.
    """
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    element_type = "long" if is_integral else "double"
    steps = Steps()
    valid_vectors, metrics = steps.save(
        _get_valid_vectors(vectors, element_type), n_rows=F.count("*")
    )
    assigned, routing = _assign_trees(
        valid_vectors, metrics["n_rows"], tree_size, steps
    )
    entries = map_groups(
        assigned.select("tree", "vec_id", "vector"),
        ["tree"],
        partial(_build_tree_entries, page_size, fanout),
        f"tree int, page int, child int, vec_id long, vector array<{element_type}>,"
        " radius double, parent_distance double",
    )
    return MetricIndex(steps.save(entries)[0], routing, element_type)


def _search_tree(
    k: int, skip_own_id: bool, entries: pa.Table, queries: pa.Table
) -> pa.Table:
    score_type = entries["vector"].type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not entries.num_rows or not queries.num_rows:
        return schema.empty_table()
    entries = entries.sort_by("page")
    vectors = _to_matrix(entries["vector"].combine_chunks())
    columns = {
        name: entries[name].to_numpy()
        for name in MTree.column_names()
        if name != "vector"
    }
    tree = MTree(vector=vectors, **columns)

    ids = queries["vec_id"].to_numpy()
    points = _to_matrix(queries["vector"].combine_chunks(), vectors.shape[1])
    n_batches = math.ceil(len(ids) / QUERY_BATCH_SIZE)
    batches = []
    for indices in partition_by_proximity(
        points.astype(np.float64), np.arange(len(ids)), n_batches
    ):
        matches = tree.search(points[indices], k, ids[indices] if skip_own_id else None)
        query_ids = ids[indices][matches.queries]
        batches.append(
            pa.record_batch([query_ids, matches.ids, matches.scores], schema)
        )
    return pa.Table.from_batches(batches)


def _search_candidates(
    index: MetricIndex, queries: DataFrame, search_fn: Callable, block_size: int
):
    """Route queries to trees and search them. An optional `bar` column sets score thresholds."""
    routing = index.routing

    def route_queries(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], routing.pivots)
            thresholds = (
                batch["bar"].to_numpy() if "bar" in batch.column_names else None
            )
            for rows, trees in routing.visits(
                points, batch["draw"].to_numpy(), thresholds
            ):
                offsets = run_offsets(rows)
                routed = batch.take(rows[offsets[:-1]])
                yield [
                    routed["vec_id"],
                    routed["vector"],
                    to_list_array(offsets, trees.astype(np.int32)),
                ]

    salted = queries.withColumn("draw", F.xxhash64("vec_id"))
    schema = f"vec_id long, vector array<{index.component}>, trees array<int>"
    routes = materialize(map_partitions(salted, route_queries, schema)).withColumn(
        "tree", F.explode("trees")
    )
    n_blocks = F.ceil(F.count("*") / block_size).cast("int").alias("n_blocks")
    block_counts = materialize(routes.groupBy("tree").agg(n_blocks))
    block = hash_bucket(F.col("n_blocks"), "tree", "vec_id").alias("block")
    query_blocks = routes.join(block_counts, "tree").select(
        "tree", block, "vec_id", "vector"
    )
    trees = index.entries.join(block_counts, "tree").withColumn(
        "block", explode_range(F.col("n_blocks"))
    )
    return (
        trees.groupBy("tree", "block")
        .cogroup(query_blocks.groupBy("tree", "block"))
        .applyInArrow(search_fn, f"query_id long, vec_id long, score {index.component}")
    )


def search(
    index: MetricIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_size: int = 8_192,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` largest inner products per query.

    Ties go to the smaller `vec_id`. `queries` (vec_id, embedding) are cleaned as in `build_index`.
    With `skip_own_id`, the vector with the same id as the query is excluded from its results.
    """

    def search_tree(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tree(k, skip_own_id, entries, query_block)

    valid_queries = materialize(_get_valid_vectors(queries, index.component))
    initial_matches = materialize(
        _search_candidates(index, valid_queries, search_tree, block_size)
    )
    threshold = F.when(F.count("*") == k, F.min("score").cast("double")).alias("bar")
    thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        threshold
    )
    with_thresholds = valid_queries.join(thresholds, "vec_id", "left").fillna(
        {"bar": -math.inf}
    )
    candidates = initial_matches.union(
        _search_candidates(index, with_thresholds, search_tree, block_size)
    )
    top_matches = top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )
