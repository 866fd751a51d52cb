"""Select the top-k unseen items per user without scoring every user-item pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import integer_divide, sum_columns
from shelfscope.operators.joins import anti_join, join_summary, semi_join, union_all
from shelfscope.operators.partitions import compute_task_count
from shelfscope.operators.ranking import top_k
from shelfscope.operators.running import with_row_number
from shelfscope.sources.scratch import materialize, materialize_with_metrics

PAGE_SIZE = 32
# Items with tied scores are ranked across up to 2 ** TIE_BITS tasks.
TIE_BITS = 12
# Up to this depth, Spark applies the per-list limit in each task before the shuffle.
TRIMMED_DEPTH = 1000
READERS_PER_COPY = 20_000
# Users with more seen items than this are treated as skewed and ranked across multiple tasks.
BUSY_FROM = 20_000


def _rank_list_items(lists: DataFrame, long_lists: DataFrame, depth: int) -> DataFrame:
    """Return each list's top `depth` items, ranked by `place`. Long lists are ranked in chunks."""
    keyed = lists.withColumns({"worse": -F.col("score"), "draw": F.xxhash64("item")})
    order = ["worse", "draw", "item"]
    if depth <= TRIMMED_DEPTH:
        return top_k(keyed, ["list"], order, depth)
    chunk = F.struct("worse", F.shiftright("draw", 64 - TIE_BITS).alias("draws"))
    ranked_long = with_row_number(
        semi_join(keyed, long_lists, ["list"]),
        "place",
        groups=["list"],
        chunk=chunk,
        order=order,
    )
    ranked_short = top_k(anti_join(keyed, long_lists, ["list"]), ["list"], order, depth)
    return ranked_short.unionByName(ranked_long.filter(F.col("place") <= depth))


def _paginate_lists(lists: DataFrame, large_lists: DataFrame, depth: int) -> DataFrame:
    """Split lists into pages of (list, page, copy, items, scores), highest score first."""
    ranked = _rank_list_items(
        lists, large_lists.filter(F.col("length") > TRIMMED_DEPTH), depth
    )
    replica_id = F.explode(F.sequence(F.lit(0), _page_replica_count() - 1)).alias(
        "copy"
    )
    return (
        ranked.groupBy(
            "list", integer_divide(F.col("place") - 1, PAGE_SIZE).alias("page")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "item", "score"))).alias(
                "entries"
            )
        )
        .join(large_lists, "list", "left")
        .select("list", "page", replica_id, "entries.item", "entries.score")
        .toDF("list", "page", "copy", "items", "scores")
    )


def _page_replica_count() -> Column:
    """Return how many replicas spread a hot page across tasks. Later pages have fewer readers."""
    return (
        integer_divide(
            F.zeroifnull("n_readers"), READERS_PER_COPY * (F.col("page") + 1)
        )
        + 1
    )


def _select_top_unseen(df: DataFrame, k: int) -> DataFrame:
    """Rank unseen items from (user, items) rows with either `weight` and `scores`, or `is_seen`."""
    weighted_score = F.col("weight") * F.get("scores", "index")
    unseen = (
        df.select("*", F.posexplode("items").alias("index", "item"))
        .groupBy("user", "item")
        .agg(F.max(weighted_score).alias("worth"), F.max("is_seen").alias("is_seen"))
        .filter(F.isnull("is_seen"))
        .withColumn("draw", F.xxhash64("item"))
    )
    top_items = top_k(unseen, ["user"], [F.desc("worth"), "draw", "item"], k)
    return top_items.select("user", "place", "item")


def top_k_unseen(
    user_lists: DataFrame, lists: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` items not in `seen` (user, item), as (user, place, item).

    `lists` holds (list, item, score) and `user_lists` holds (user, list, weight). Items are ranked
    by their maximum weight * score across the user's lists. A user with n seen items reads only the
    first n + k of each list. The result is still exact, as any later item has k unseen items ahead
    of it. Items are shuffled in pages and exploded only in the task that ranks them.
    """
    seen_counts, metrics = materialize_with_metrics(
        seen.groupBy("user").agg(F.count("*").alias("n_seen")),
        most=F.zeroifnull(F.max("n_seen")),
    )
    sources = {"length": lists, "n_readers": user_lists}
    indicators = union_all(
        df.select("list", F.lit(1).alias(name)) for name, df in sources.items()
    )
    is_large = (F.col("length") > PAGE_SIZE) | (F.col("n_readers") >= READERS_PER_COPY)
    large_lists = materialize(
        indicators.groupBy("list").agg(*sum_columns(*sources)).filter(is_large)
    )

    # Many lists are shorter than k, so estimate k / 2 items per (user, list) row.
    n_tasks = compute_task_count(seen.sparkSession, user_lists.count() * k / 2)
    join_keys = ["list", "page", "copy"]
    pages = _paginate_lists(lists, large_lists, metrics["most"] + k).repartition(
        n_tasks, *join_keys
    )
    depth = F.least(F.coalesce("length", F.lit(PAGE_SIZE)), F.zeroifnull("n_seen") + k)
    slice_size = F.least(
        F.col("depth") - F.col("page") * PAGE_SIZE, F.lit(PAGE_SIZE)
    ).cast("int")
    sliced_cols = (
        F.slice(name, 1, slice_size).alias(name) for name in ("items", "scores")
    )
    candidates = (
        join_summary(user_lists, seen_counts.hint("shuffle_hash"), "user", "left")
        .join(large_lists, "list", "left")
        .withColumn("depth", depth)
        .withColumn(
            "page",
            F.explode(F.sequence(F.lit(0), integer_divide(depth - 1, PAGE_SIZE))),
        )
        .withColumn("copy", F.pmod(F.xxhash64("user"), _page_replica_count()))
        .repartition(n_tasks, *join_keys)
        # A sort-merge join keeps a page's readers adjacent, so the repeated arrays compress well.
        .join(pages.hint("merge"), join_keys)
        .select("user", "weight", *sliced_cols)
    )
    seen_items = seen.select(
        "user", F.array("item").alias("items"), F.lit(True).alias("is_seen")
    )
    combined = union_all([candidates, seen_items])
    if metrics["most"] <= BUSY_FROM:
        return _select_top_unseen(combined.repartition(n_tasks, "user"), k)
    skewed_users = materialize(seen_counts.filter(F.col("n_seen") > BUSY_FROM))
    non_skewed = anti_join(combined, skewed_users, ["user"]).repartition(
        n_tasks, "user"
    )
    return _select_top_unseen(non_skewed, k).union(
        _select_top_unseen(semi_join(combined, skewed_users, ["user"]), k)
    )
