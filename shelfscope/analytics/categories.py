"""Per-category leaderboards and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import mean_rating, rating_totals, sum_columns
from shelfscope.functions.rules import rating_if_valid
from shelfscope.ingest import strict
from shelfscope.operators.codes import with_ordered_id
from shelfscope.operators.joins import join_summary
from shelfscope.operators.partitions import is_hot_key, compute_task_count
from shelfscope.operators.ranking import first_per_key, top_k
from shelfscope.reports.catalogue import (
    best_sellers,
    most_active_reviewers,
    reviews_per_customer,
)
from shelfscope.sources.scratch import materialize_with_metrics
from shelfscope.tables import DUMP_ORDER, REVIEW_KEY


def _top_reviewer_counts(
    category_members: DataFrame, review: DataFrame, k: int
) -> DataFrame:
    """Return (category_name, customer_id, num_reviews) for at least the top `k` per category.

    Each review is shuffled by customer once, with its categories as an array, and each task emits
    only its local top `k`. Hot customer keys are salted, and all their partial counts are kept.
    """
    category_ids = with_ordered_id(
        category_members.select("category_name").distinct(), "category", "category_name"
    )
    category_lists, metrics = materialize_with_metrics(
        join_summary(category_members, category_ids, "category_name")
        .groupBy("asin")
        .agg(F.sort_array(F.collect_list("category")).alias("categories")),
        length=F.zeroifnull(F.avg(F.size("categories"))),
    )
    n_reviews = review.count()
    n_tasks = compute_task_count(review.sparkSession, n_reviews * metrics["length"])
    is_hot_customer = is_hot_key(review, "customer_id", n_reviews, n_tasks)
    salted_reviews = (
        join_summary(review, category_lists.hint("shuffle_hash"), "asin")
        .withColumn(
            "piece", F.when(is_hot_customer, F.pmod(F.xxhash64("asin"), F.lit(n_tasks)))
        )
        .repartition(n_tasks, "customer_id", "piece")
        .withColumn("category", F.explode("categories"))
    )
    counts = reviews_per_customer(salted_reviews, "category", "piece")
    counts = counts.withColumn(
        "split", F.when(F.isnotnull("piece"), F.col("customer_id"))
    )
    sort_order = [F.desc("num_reviews"), "customer_id"]
    candidates = top_k(counts, ["category", "piece", "split"], sort_order, k)
    totals = candidates.groupBy("category", "customer_id").agg(
        *sum_columns("num_reviews")
    )
    return totals.join(category_ids, "category")


def category_leaders(
    category_members: DataFrame, product: DataFrame, review: DataFrame, k: int = 10
) -> DataFrame:
    """Return two leaderboards per category: 'sellers' by salesrank, 'reviewers' by review count."""

    def to_leaderboard(
        name: str, ranked: DataFrame, item_col: str, score_col: str
    ) -> DataFrame:
        return ranked.select(
            "category_name",
            F.lit(name).alias("board"),
            "place",
            F.col(item_col).alias("item"),
            F.col(score_col).cast("bigint").alias("score"),
        )

    sellers = best_sellers(category_members.join(product, "asin"), "category_name", k)
    reviewers = most_active_reviewers(
        _top_reviewer_counts(category_members, review, k), "category_name", k
    )
    return to_leaderboard("sellers", sellers, "asin", "salesrank").union(
        to_leaderboard("reviewers", reviewers, "customer_id", "num_reviews")
    )


def category_tree_rollup(dump: strict.ParsedDump) -> DataFrame:
    """Compute product, child and review counts and the mean rating for each category tree node.

    A product that reaches a node by several paths is counted once, and reviews are deduplicated.
    """
    edges = strict.path_edges(dump.paths)
    is_direct = F.bool_or(F.isnull("child_id")).alias("is_direct")
    node_products = edges.groupBy("node_id", "asin").agg(is_direct)
    child_counts = edges.groupBy("node_id").agg(
        F.count_distinct("child_id").alias("n_children")
    )
    reviews = first_per_key(dump.reviews, REVIEW_KEY, DUMP_ORDER)
    product_totals = reviews.groupBy("asin").agg(*rating_totals(rating_if_valid()))
    return (
        join_summary(node_products, product_totals, "asin", "left")
        .groupBy("node_id")
        .agg(
            F.count_if("is_direct").alias("n_direct"),
            F.count("*").alias("n_products"),
            *sum_columns("n_reviews", "n_rated", "rating_sum"),
        )
        .join(child_counts, "node_id")
        .fillna({"n_reviews": 0})
        .withColumn("avg_rating", mean_rating())
        .select(
            "node_id", "n_direct", "n_products", "n_children", "n_reviews", "avg_rating"
        )
    )
