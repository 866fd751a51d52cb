"""Product recommendations for customers, and link suggestions for products.

Both models estimate transition probabilities from counts and rank candidate products by their
highest probability. A catalogue-wide fallback list fills any remaining positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.joins import join_summary, semi_join, union_all
from shelfscope.operators.pairs import to_directed_pairs
from shelfscope.operators.partitions import is_hot_key, compute_task_count
from shelfscope.operators.shortlists import top_k_unseen
from shelfscope.sources.scratch import materialize, materialize_with_metrics
from shelfscope.views import get_product_audiences, get_valid_links, to_undirected_edges

# Smoothing term added to category sizes, so that tiny categories do not get inflated scores.
CATEGORY_PRIOR = 20


def _make_list_key(kind: str, *key_cols: str) -> Column:
    return F.concat_ws(":", F.lit(kind), *key_cols).alias("list")


def _build_weighted_interactions(review: DataFrame) -> DataFrame:
    """Return distinct (item, user, weight), where each user's weights are equal and sum to 1.

    The rows are materialized clustered by user, which makes every later shuffle smaller.
    """
    n_reviews = review.count()
    user_col = "customer_id"
    n_tasks = compute_task_count(review.sparkSession, n_reviews)
    is_hot = is_hot_key(review, user_col, n_reviews, n_tasks)
    regular_df = get_product_audiences(
        review.filter(~is_hot).repartition(n_tasks, user_col)
    )
    regular_df = regular_df.withColumn(
        "count", F.count("*").over(Window.partitionBy(user_col))
    )
    hot_df = get_product_audiences(review.filter(is_hot))
    with_counts = regular_df.union(
        join_summary(hot_df, hot_df.groupBy(user_col).count(), user_col)
    )
    weighted = with_counts.select("asin", user_col, 1 / F.col("count"))
    return materialize(weighted.toDF("item", "user", "weight"))


def recommend_products(
    review: DataFrame, product_similar: DataFrame, k: int = 10
) -> DataFrame:
    """Return (customer_id, place, asin): the top `k` reviewed products new to each customer.

    The model assumes that a customer either starts from a product they reviewed and follows a link
    in either direction, weighted by popularity, or picks from the whole catalogue by popularity.
    """
    interactions = _build_weighted_interactions(review)
    popularity = materialize(
        interactions.groupBy("item").agg(F.count("*").alias("n_customers"))
    )
    neighbours = to_directed_pairs(to_undirected_edges(product_similar), "asin", "item")
    candidates = union_all(
        [
            join_summary(neighbours, popularity, "item").withColumn(
                "list", _make_list_key("near", "asin")
            ),
            popularity.withColumn("list", _make_list_key("all")),
        ]
    )
    list_totals = candidates.groupBy("list").agg(F.sum("n_customers").alias("total"))
    scored_candidates = join_summary(candidates, list_totals, "list").select(
        "list", "item", (F.col("n_customers") / F.col("total")).alias("score")
    )
    customers = materialize(interactions.select("user").distinct())
    user_lists = union_all(
        [
            interactions.select("user", _make_list_key("near", "item"), "weight"),
            customers.select("user", _make_list_key("all"), F.lit(1.0).alias("weight")),
        ]
    )
    recommendations = top_k_unseen(
        user_lists, materialize(scored_candidates), interactions.drop("weight"), k
    )
    return recommendations.toDF("customer_id", "place", "asin")


def _compute_link_reciprocity(links: DataFrame, n_links: int) -> float:
    """Return the fraction of links whose reverse link also exists."""
    n_mutual_pairs = n_links - to_undirected_edges(links).count()
    return 2 * n_mutual_pairs / max(n_links, 1)


def suggest_similar_links(
    product: DataFrame,
    product_similar: DataFrame,
    product_category: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return (asin, place, suggested_asin): the top `k` new link targets for each product.

    Within a category, each member casts one vote for itself and one for each product it links to.
    The source of an incoming link is also a candidate, scored by the overall link reciprocity.
    """
    non_self_links = product_similar.filter(F.col("asin") != F.col("similar_asin"))
    links, metrics = materialize_with_metrics(
        get_valid_links(non_self_links, product).distinct(), n_links=F.count("*")
    )
    categories = semi_join(product_category.distinct(), product, ["asin"])
    memberships = materialize(
        categories.select("asin", _make_list_key("category", "category_id")).union(
            product.select("asin", _make_list_key("all"))
        )
    )
    known_items = links.union(product.select("asin", "asin")).toDF("asin", "item")
    n_votes = memberships.count() * (1 + metrics["n_links"] / max(product.count(), 1))
    voters = memberships.repartition(
        compute_task_count(product.sparkSession, n_votes), "asin"
    )
    votes = voters.join(known_items, "asin").groupBy("list", "item").count()
    smoothed_sizes = memberships.groupBy("list").agg(
        (F.count("*") + CATEGORY_PRIOR).alias("size")
    )
    category_candidates = join_summary(votes, smoothed_sizes, "list").select(
        "list", "item", (F.col("count") / F.col("size")).alias("score")
    )
    reciprocity = F.lit(_compute_link_reciprocity(links, metrics["n_links"]))
    reciprocal_candidates = links.select(
        _make_list_key("linked to", "similar_asin"), "asin", reciprocity
    )
    product_lists = memberships.union(
        product.select("asin", _make_list_key("linked to", "asin"))
    )
    suggestions = top_k_unseen(
        product_lists.toDF("user", "list").withColumn("weight", F.lit(1.0)),
        materialize(category_candidates.union(reciprocal_candidates)),
        known_items.toDF("user", "item"),
        k,
    )
    return suggestions.toDF("asin", "place", "suggested_asin")
