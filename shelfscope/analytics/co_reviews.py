"""Exact co-occurrence counts for the products most often reviewed by the same customers.

A customer with n products generates n * n pairs, which is infeasible for large n. Two exact
reductions remove the causes of this blow-up before the remaining small baskets are expanded:

- When many products have an identical audience (set of reviewers), only the first few are paired.
- Heavy reviewers, however many, are never expanded into pairs. Each product's set of heavy
  reviewers is stored in the `crowd` column. Distinct sets are compared tile by tile using matrix
  multiplication, and each task emits only the top partners of each set.

Tile comparisons are pruned by prefix filtering: two sets with two reviewers in common must share
one who is not the most active in either. A set therefore probes only the tiles that contain one of
its *rarer* reviewers (all but its most active), and tiles group sets by their first rarer reviewer.
A reviewer who has reviewed every product generates no comparisons on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import integer_divide
from shelfscope.operators.codes import with_ordered_id
from shelfscope.operators.joins import anti_join, join_summary
from shelfscope.operators.pairs import TILE_SIZE, to_directed_pairs
from shelfscope.operators.partitions import compute_task_count
from shelfscope.operators.ranking import top_k
from shelfscope.operators.running import with_row_number, total, with_window_columns
from shelfscope.operators.sets import group_identical_sets, with_pair_attributes
from shelfscope.sources.scratch import materialize, materialize_with_metrics
from shelfscope.views import get_product_audiences

MIN_SHARED_CUSTOMERS = 2
CROWDS_PER_TILE = 2048
# Products in more baskets than this are hot keys, so their pairs are counted across several tasks.
MAX_BASKETS = 10_000
# Number of top heavy reviewers that get a dedicated bit in a product's bitmask.
MASK_BITS = 64


def _find_redundant_products(audience: DataFrame, k: int) -> DataFrame:
    """Return (copy, asin) for products beyond the first k + 1 with an identical audience.

    `copy` is the redundant product and `asin` its representative, the last of those k + 1. A
    redundant product can't appear in any top-k list, and its own list equals its representative's.
    """
    large_groups = group_identical_sets(audience, "asin", MIN_SHARED_CUSTOMERS).filter(
        F.col("family_size") > k + 1
    )
    representatives = top_k(large_groups, ["family"], ["asin"], k + 1).filter(
        F.col("place") > k
    )
    members = large_groups.select("family", F.col("asin").alias("copy"))
    return (
        join_summary(members, representatives.select("family", "asin"), "family")
        .filter(F.col("copy") > F.col("asin"))
        .drop("family")
    )


def _count_candidate_pairs(
    audience: DataFrame, n_pairs: float, heavy_sets: DataFrame | None = None
) -> DataFrame:
    """Return (low, high, n_shared) for pairs with enough shared customers or both in `heavy_sets`.

    Products are encoded in ascending order of frequency, with odd codes for those in `heavy_sets`.
    Each product is shuffled with the rest of each basket as an array, so pairs are exploded only in
    the task that counts them, keyed by the rarer product. Arrays of hot keys are split by partner.
    """
    n_tasks = compute_task_count(audience.sparkSession, n_pairs)
    product_counts = audience.groupBy("asin").count()
    products_to_flag = product_counts.limit(0) if heavy_sets is None else heavy_sets
    flagged = product_counts.join(
        products_to_flag.select("asin", F.lit(1).alias("odd")), "asin", "left"
    )
    codes = with_ordered_id(flagged, "code", "count", "asin").select(
        "asin",
        (2 * F.col("code") + F.zeroifnull("odd")).alias("code"),
        (F.col("count") > MAX_BASKETS).alias("is_split"),
    )
    partners = F.slice("basket.code", F.col("index") + 2, F.size("basket"))
    split_partners = F.when(
        F.col("own.is_split"), F.transform(partners, lambda code: F.array(code))
    )
    pair_counts = (
        audience.join(codes.hint("shuffle_hash"), "asin")
        .repartition(n_tasks, "customer_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("code", "is_split"))).alias("basket"))
        .select("basket", F.posexplode("basket").alias("index", "own"))
        .filter(F.col("index") + 1 < F.size("basket"))
        .select(
            "own", F.explode(split_partners.otherwise(F.array(partners))).alias("rest")
        )
        .withColumn("piece", F.when(F.col("own.is_split"), F.col("rest")[0]))
        .select(F.col("own.code").alias("low"), "piece", "rest")
        .repartition(n_tasks, "low", "piece")
        .withColumn("high", F.explode("rest"))
        .groupBy("low", "piece", "high")
        .agg(F.count("*").alias("n_shared"))
    )
    both_flagged = F.col("low").bitwiseAND(F.col("high")) % 2 == 1
    candidates = pair_counts.filter(
        (F.col("n_shared") >= MIN_SHARED_CUSTOMERS) | both_flagged
    )
    decoded = with_pair_attributes(candidates, codes.select("code", "asin"), "code")
    return decoded.select("low_asin", "high_asin", "n_shared").toDF(
        "low", "high", "n_shared"
    )


def _build_heavy_reviewer_sets(
    audience: DataFrame, heavy_reviewers: DataFrame
) -> DataFrame:
    """Return (asin, crowd, mask, rest), indexing heavy reviewers from 0, roughly most active first.

    `mask` has one bit for each of the first MASK_BITS reviewers. All others share bits in `rest`.
    """
    activity_level = -F.floor(2 * F.log2("count"))
    salt = F.pmod(F.xxhash64("customer_id"), F.lit(64))
    bucketed = heavy_reviewers.withColumn("lot", 64 * activity_level + salt)
    numbered = with_row_number(
        bucketed, "nth", chunk=F.col("lot"), order=["lot", "customer_id"]
    )
    reviewer_index = (F.col("nth") - 1).cast("int")

    def build_bitmask(condition: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), reviewer_index % MASK_BITS
        )
        return F.bit_or(F.when(condition, bit).otherwise(0))

    return (
        audience.join(materialize(numbered.select("customer_id", "nth")), "customer_id")
        .groupBy("asin")
        .agg(
            F.sort_array(F.collect_list(reviewer_index)).alias("crowd"),
            build_bitmask(reviewer_index < MASK_BITS).alias("mask"),
            build_bitmask(reviewer_index >= MASK_BITS).alias("rest"),
        )
    )


def _assign_tiles(products: DataFrame) -> DataFrame:
    """Add `tile` by ordering the sets by first rarer reviewer and splitting them by row count."""
    anchored = products.withColumn("anchor", F.col("crowd")[MIN_SHARED_CUSTOMERS - 1])
    anchor_ranges = with_window_columns(
        anchored.groupBy("anchor").count(),
        {"end": total(F.col("count"))},
        chunk=integer_divide(F.col("anchor"), CROWDS_PER_TILE),
        order=["anchor"],
    )
    position = F.col("end") - 1 - F.pmod(F.xxhash64("asin"), "count")
    tile = integer_divide(position, CROWDS_PER_TILE).alias("tile")
    return join_summary(anchored, anchor_ranges, "anchor").select(
        *products.columns, tile
    )


def _build_tile_join_inputs(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the tile join as (asin, crowd, tile, party).

    `party` is a salt that splits a tile's queries into batches of about CROWDS_PER_TILE. The tile's
    candidates are replicated to every batch.
    """
    rarer_reviewer = F.explode(
        F.slice("crowd", MIN_SHARED_CUSTOMERS, F.size("crowd"))
    ).alias("account")
    inverted_index = candidates.select("tile", rarer_reviewer).distinct()
    matches = queries.select("asin", rarer_reviewer).join(inverted_index, "account")
    probes = materialize(matches.select("asin", "tile").distinct())
    salt_counts = probes.groupBy("tile").agg(
        F.ceil(F.count("*") / CROWDS_PER_TILE).alias("n_parties")
    )
    query_salt = F.pmod(F.xxhash64("tile", "asin"), "n_parties")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_parties") - 1))
    tiled_queries = probes.join(queries.select("asin", "crowd"), "asin")
    return tuple(
        join_summary(df, salt_counts, "tile").select(
            "asin", "crowd", "tile", salt.alias("party")
        )
        for df, salt in ((tiled_queries, query_salt), (candidates, all_salts))
    )


def _top_partners_by_heavy_reviewers(heavy_sets: DataFrame, k: int) -> DataFrame:
    """Return (asin, other_asin, n_shared) for the top partners by shared heavy reviewers alone.

    Products with the same set have the same partners, so only the first is used as a query. It
    keeps its top k + 1, as one of them may be the product itself. A lower-ranked partner can only
    reach the top k by also sharing a non-heavy reviewer, in which case pair counting finds it.
    """

    def top_partners_in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("asin")
        reviewers = pc.list_flatten(queries["crowd"]).unique()

        def build_incidence_matrix(products: pa.Table, batch: pa.Array) -> np.ndarray:
            reviewer_lists = products["crowd"].combine_chunks()
            col_indices = (
                pc.index_in(reviewer_lists.flatten(), batch)
                .fill_null(len(batch))
                .to_numpy()
            )
            matrix = np.zeros((len(reviewer_lists), len(batch) + 1), np.float32)
            matrix[pc.list_parent_indices(reviewer_lists).to_numpy(), col_indices] = 1
            return matrix[:, :-1]

        overlap = np.zeros((queries.num_rows, candidates.num_rows), np.int32)
        for start in range(0, len(reviewers), CROWDS_PER_TILE):
            batch = reviewers[start : start + CROWDS_PER_TILE]
            overlap += (
                build_incidence_matrix(queries, batch)
                @ build_incidence_matrix(candidates, batch).T
            ).astype(np.int32)
        top_indices = np.argsort(-overlap, axis=1, kind="stable")[:, : k + 1]
        query_indices, ranks = np.nonzero(
            np.take_along_axis(overlap, top_indices, axis=1) >= MIN_SHARED_CUSTOMERS
        )
        partner_indices = top_indices[query_indices, ranks]
        return pa.table(
            {
                "first": queries["asin"].take(query_indices),
                "other_asin": candidates["asin"].take(partner_indices),
                "n_shared": overlap[query_indices, partner_indices].astype(np.int64),
            }
        )

    heavy_sets = heavy_sets.select("asin", "crowd").filter(
        F.size("crowd") >= MIN_SHARED_CUSTOMERS
    )
    tiled_products = materialize(
        _assign_tiles(materialize(top_k(heavy_sets, ["crowd"], ["asin"], k + 1)))
    )
    representatives = tiled_products.filter(F.col("place") == 1)
    queries, candidates = _build_tile_join_inputs(representatives, tiled_products)
    partners = (
        queries.groupBy("tile", "party")
        .cogroup(candidates.toDF(*queries.columns).groupBy("tile", "party"))
        .applyInArrow(
            top_partners_in_tile, "first string, other_asin string, n_shared bigint"
        )
    )
    top_partners = top_k(partners, ["first"], [F.desc("n_shared"), "other_asin"], k + 1)
    members = heavy_sets.join(
        representatives.select("crowd", F.col("asin").alias("first")), "crowd"
    )
    return (
        join_summary(members, top_partners, "first")
        .filter(F.col("asin") != F.col("other_asin"))
        .select("asin", "other_asin", "n_shared")
    )


def _add_heavy_reviewer_overlap(
    pairs: DataFrame, heavy_sets: DataFrame, n_heavy: int
) -> DataFrame:
    """Add shared heavy reviewers to `n_shared` and keep pairs that reach MIN_SHARED_CUSTOMERS.

    Bitmasks resolve a pair unless its products may share a reviewer with no dedicated bit. Only
    then are the full sets joined, smaller first, so the larger is never shuffled with the pair.
    """

    def count_shared_bits(mask_name: str) -> Column:
        return F.zeroifnull(
            F.bit_count(
                F.col(f"low_{mask_name}").bitwiseAND(F.col(f"high_{mask_name}"))
            )
        )

    n_shared = F.col("n_shared")
    signatures = heavy_sets.select("asin", "mask", "rest", F.size("crowd"))
    for side in ("low", "high"):
        pairs = pairs.join(
            signatures.toDF(side, f"{side}_mask", f"{side}_rest", f"{side}_n"),
            side,
            "left",
        )
    pairs = pairs.withColumn("n_shared", n_shared + count_shared_bits("mask"))
    if n_heavy <= MASK_BITS:
        return pairs.select("low", "high", "n_shared").filter(
            n_shared >= MIN_SHARED_CUSTOMERS
        )

    low_is_smaller = F.col("low_n") <= F.col("high_n")
    is_unresolved = F.col("is_open")
    pairs = materialize(
        pairs.select(
            F.when(low_is_smaller, F.col("low")).otherwise(F.col("high")).alias("low"),
            F.when(low_is_smaller, F.col("high")).otherwise(F.col("low")).alias("high"),
            n_shared,
            (count_shared_bits("rest") > 0).alias("is_open"),
        ).filter(is_unresolved | (n_shared >= MIN_SHARED_CUSTOMERS))
    )
    overflow_sets = heavy_sets.select(
        "asin", F.filter("crowd", lambda reviewer_index: reviewer_index >= MASK_BITS)
    )
    unresolved = pairs.filter(is_unresolved)
    for side in ("low", "high"):
        unresolved = unresolved.join(overflow_sets.toDF(side, f"{side}_crowd"), side)
    n_shared_overflow = F.size(F.array_intersect("high_crowd", "low_crowd"))
    resolved = unresolved.select(
        "low", "high", (n_shared + n_shared_overflow).alias("n_shared")
    )
    return (
        pairs.filter(~is_unresolved)
        .drop("is_open")
        .union(resolved)
        .filter(n_shared >= MIN_SHARED_CUSTOMERS)
    )


def _candidates(audience: DataFrame, busy_from: int, k: int) -> DataFrame:
    """Return (asin, other_asin, n_shared) with exact counts for a superset of the top-k pairs."""
    customer_key = ["customer_id"]
    basket_size = F.col("count")
    basket_sizes, metrics = materialize_with_metrics(
        audience.groupBy(customer_key).count().filter(basket_size >= min(busy_from, 2)),
        n=F.count_if(basket_size >= busy_from),
        n_pairs=F.zeroifnull(
            F.sum(F.when(basket_size < busy_from, basket_size * (basket_size - 1) / 2))
        ),
    )
    if not metrics["n"]:
        return to_directed_pairs(
            _count_candidate_pairs(audience, metrics["n_pairs"]), "asin", "other_asin"
        )

    heavy_reviewers = materialize(basket_sizes.filter(basket_size >= busy_from))
    heavy_sets = materialize(_build_heavy_reviewer_sets(audience, heavy_reviewers))
    partial_counts = _count_candidate_pairs(
        anti_join(audience, heavy_reviewers, customer_key),
        metrics["n_pairs"],
        heavy_sets,
    )
    pair_counts = _add_heavy_reviewer_overlap(partial_counts, heavy_sets, metrics["n"])
    return (
        to_directed_pairs(pair_counts, "asin", "other_asin")
        .unionByName(_top_partners_by_heavy_reviewers(heavy_sets, k))
        .groupBy("asin", "other_asin")
        .agg(F.max("n_shared").alias("n_shared"))
    )


def co_reviewed_products(
    review: DataFrame,
    product_similar: DataFrame,
    k: int = 10,
    busy_from: int = TILE_SIZE,
) -> DataFrame:
    """For each product, return the `k` products with the most shared customers (at least two).

    `busy_from` is the number of products at which a customer counts as a heavy reviewer. It affects
    only the execution strategy, never the result.
    """
    audience = materialize(get_product_audiences(review))
    redundant, metrics = materialize_with_metrics(
        _find_redundant_products(audience, k), n=F.count("*")
    )
    audience = anti_join(
        audience, redundant.select(F.col("copy").alias("asin")), ["asin"]
    )
    candidates = _candidates(audience, busy_from, k)
    top_partners = top_k(candidates, ["asin"], [F.desc("n_shared"), "other_asin"], k)
    if metrics["n"]:
        inherited = (
            join_summary(redundant, top_partners, "asin")
            .drop("asin")
            .withColumnRenamed("copy", "asin")
        )
        top_partners = top_partners.unionByName(inherited)
    links = product_similar.distinct().toDF("asin", "other_asin")
    return (
        top_partners.join(
            links.withColumn("is_listed", F.lit(True)), ["asin", "other_asin"], "left"
        )
        .fillna({"is_listed": False})
        .select("asin", "place", "other_asin", "n_shared", "is_listed")
    )
