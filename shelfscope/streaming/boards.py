"""Streaming jobs that incrementally update the standard reports. Each returns its current report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import means
from shelfscope.loading import feeds
from shelfscope.operators.joins import anti_join, union_all
from shelfscope.operators.partitions import compute_task_count
from shelfscope.operators.ranking import top_k
from shelfscope.reports import catalogue
from shelfscope.sources.folders import build_glob_patterns
from shelfscope.sources.scratch import materialize, materialize_with_metrics
from shelfscope.sources.warehouse import Revision, Warehouse
from shelfscope.streaming.current_rows import MergeOnReadTable
from shelfscope.streaming.leaders import Leaderboard
from shelfscope.streaming.runner import Pace, deduplicate_stream, run_stream
from shelfscope.tables import (
    CATEGORY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_FEED,
    PRODUCT_GROUP,
    REVIEW,
    REVIEW_FEED,
    REVIEW_KEY,
    Table,
)
from shelfscope.views import get_category_members, get_reviews_with_group

DAILY_RATINGS = Table(
    "daily_rating_total",
    {
        "asin": "string",
        "review_date": "date",
        **dict.fromkeys(("n_reviews", "n_rated", "rating_sum"), "bigint"),
        "avg_rating": "double",
    },
    key=("asin", "review_date"),
    lookups=[("asin", "review_date")],
)
LATEST_CRAWLS = MergeOnReadTable(
    "latest_crawl", {**PRODUCT_FEED.columns, "salesrank": "int"}, key=("asin",)
)
REVIEWER_LEADERBOARD = Leaderboard(
    "review_count", "group_name", "customer_id", "num_reviews"
)
RANK_COLUMNS = {"group_name": "string", "place": "int"}
TOP_SELLERS = Table(
    "top_seller",
    {**RANK_COLUMNS, "asin": "string", "title": "string", "salesrank": "int"},
    key=tuple(RANK_COLUMNS),
)
SELLER_BUFFER = Table(
    "seller_reserve",
    {**TOP_SELLERS.columns, "is_fence": "boolean"},
    key=TOP_SELLERS.key,
)
TOP_REVIEWERS = Table(
    "top_reviewer",
    {**RANK_COLUMNS, "customer_id": "string", "num_reviews": "bigint"},
    key=tuple(RANK_COLUMNS),
)
CATEGORY_USEFULNESS = Table(
    "category_usefulness",
    {
        "category_name": "string",
        "n_reviews": "bigint",
        "n_added": "bigint",
        "avg_usefulness": "double",
        "usefulness": means.USEFULNESS_TYPE,
    },
    key=("category_name",),
)


def _read_valid_entries(warehouse: Warehouse, review_dir: str, pace: Pace) -> DataFrame:
    feed = pace.read_feed(warehouse.spark, REVIEW_FEED, review_dir)
    return feeds.filter_valid_reviews(feeds.apply_review_defaults(feed))


def _count_backfill_reviews(warehouse: Warehouse, stream_name: str) -> int:
    """Count the stored reviews that a stream still has to backfill."""
    return (
        warehouse.read(REVIEW).count() if warehouse.last_batch(stream_name) < 0 else 0
    )


def _read_reviews_with_backfill(
    warehouse: Warehouse, stream_name: str, review_dir: str, pace: Pace
) -> DataFrame:
    """Stream a snapshot of the reviews stored at the first run, ahead of the valid feed entries.

    The snapshot is read once, in the first micro-batch, and has a null `is_added`. Its keys are
    then in Spark's state store, so later batches never read the table. Its files are globbed into
    one source regardless of their number, and repartitioned to bound the rows per task.
    """
    entries = _read_valid_entries(warehouse, review_dir, pace).withColumn(
        "is_added", F.lit(True)
    )
    reader = warehouse.spark.readStream.schema(REVIEW.ddl).option(
        "maxFileAge", "36500d"
    )
    snapshot = warehouse.copy_to(f"{warehouse.root}/_starts/{stream_name}")
    n_tasks = compute_task_count(
        warehouse.spark, _count_backfill_reviews(warehouse, stream_name)
    )
    sources = map(reader.parquet, build_glob_patterns(snapshot.paths(REVIEW)))
    backfill_dfs = (df.repartition(n_tasks, *REVIEW_KEY) for df in sources)
    return union_all(
        [entries, *(df.withColumn("entry_id", F.lit(-(2**63))) for df in backfill_dfs)]
    )


def read_daily_ratings(warehouse: Warehouse) -> DataFrame:
    """Return (asin, review_date, n_reviews, avg_rating) as last written by `stream_daily_avg_rating`."""
    return warehouse.read(DAILY_RATINGS).drop("n_rated", "rating_sum")


def stream_daily_avg_rating(
    warehouse: Warehouse, review_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily review counts and mean ratings per product, using each key's first valid entry."""

    def process_batch(reviews: DataFrame) -> None:
        key = DAILY_RATINGS.key
        batch_totals = reviews.groupBy(*key).agg(*means.rating_totals())
        totals = (
            union_all(
                [warehouse.find(DAILY_RATINGS, batch_totals.select(*key)), batch_totals]
            )
            .groupBy(*key)
            .agg(*means.sum_columns("n_reviews", "n_rated", "rating_sum"))
            .withColumn(
                "avg_rating", means.rounded_mean(F.col("rating_sum"), F.col("n_rated"))
            )
        )
        warehouse.revise({DAILY_RATINGS: Revision([batch_totals.select(*key)], totals)})

    warehouse.create_missing([DAILY_RATINGS])
    reviews = deduplicate_stream(
        _read_valid_entries(warehouse, review_dir, pace), REVIEW_KEY, ["rating"]
    )
    run_stream(warehouse, "daily_avg_rating", reviews, process_batch, pace)
    return read_daily_ratings(warehouse)


def _build_seller_buffer(candidates: DataFrame, capacity: int) -> DataFrame:
    """Return each group's top `capacity` candidates, plus the next one as a sentinel (`is_fence`)."""
    order_by = ["salesrank", "asin", F.desc("is_fence")]
    ranked = top_k(
        candidates.filter(F.col("salesrank") > 0),
        ["group_name"],
        order_by,
        capacity + 1,
    )
    return ranked.withColumn(
        "is_fence", F.col("is_fence") | (F.col("place") > capacity)
    )


def stream_top_sellers(
    warehouse: Warehouse,
    crawl_dir: str,
    pace: Pace = Pace(),
    k: int = 10,
    spare: int = 200,
) -> DataFrame:
    """Maintain the top `k` sellers of each group, based on each product's latest crawl.

    Products can drop out of the top `k`, so each group buffers `spare` runners-up. The buffer ends
    with a sentinel row (`is_fence`) marking the rank from which products may be missing. Each batch
    is merged into the buffer, and all products are re-ranked only if a sentinel reaches the top `k`.
    """
    is_sentinel = F.col("is_fence")

    def as_candidates(products: DataFrame) -> DataFrame:
        return products.withColumn("is_fence", F.lit(False))

    def process_batch(crawls: DataFrame) -> None:
        existing = LATEST_CRAWLS.read(warehouse, only=crawls.select("asin").distinct())
        changed = LATEST_CRAWLS.update(
            warehouse, feeds.get_latest_crawls(existing.unionByName(crawls))
        )
        old_buffer = warehouse.read(SELLER_BUFFER)
        retained_dfs = [
            old_buffer.filter(is_sentinel),
            anti_join(old_buffer.filter(~is_sentinel), changed, ["asin"]),
        ]
        buffer, metrics = materialize_with_metrics(
            _build_seller_buffer(
                union_all([*retained_dfs, as_candidates(changed)]), k + spare
            ),
            n_exhausted=F.count_if(is_sentinel & (F.col("place") <= k)),
        )
        if metrics["n_exhausted"]:
            all_candidates = as_candidates(LATEST_CRAWLS.read(warehouse))
            buffer = materialize(_build_seller_buffer(all_candidates, k + spare))
        top_sellers = buffer.filter(F.col("place") <= k)
        warehouse.write(replace={SELLER_BUFFER: buffer, TOP_SELLERS: top_sellers})

    warehouse.create_missing([LATEST_CRAWLS.table, SELLER_BUFFER, TOP_SELLERS])
    crawls = feeds.filter_valid_crawls(
        pace.read_feed(warehouse.spark, PRODUCT_FEED, crawl_dir)
    )
    run_stream(warehouse, "top_sellers", crawls, process_batch, pace)
    return warehouse.read(TOP_SELLERS)


def stream_top_reviewers(
    warehouse: Warehouse,
    review_dir: str,
    pace: Pace = Pace(),
    k: int = 10,
    spare: int = 200,
) -> DataFrame:
    """Maintain the `k` most active customers of each group, across stored and incoming reviews.

    Counts only increase, so each ranking is computed from the previous top `k`, its `spare`
    runners-up and the customers in the batch. A group's stored counts are read only if a customer
    from outside that buffer may have entered the top `k`.
    """
    stream_name = "most_active"

    def process_batch(reviews: DataFrame) -> None:
        products = warehouse.find(PRODUCT, reviews.select("asin").distinct())
        reviews_with_group = get_reviews_with_group(
            reviews, products, warehouse.read(PRODUCT_GROUP)
        )
        counts = catalogue.count_reviews_by_group(reviews_with_group, reviews)
        top_reviewers = REVIEWER_LEADERBOARD.add(warehouse, counts, k, spare)
        warehouse.write(replace={TOP_REVIEWERS: top_reviewers})

    warehouse.create_missing([*REVIEWER_LEADERBOARD.tables, TOP_REVIEWERS])
    warehouse.index(PRODUCT)
    pace = pace.with_room_for(
        warehouse.spark, _count_backfill_reviews(warehouse, stream_name)
    )
    review_keys = deduplicate_stream(
        _read_reviews_with_backfill(warehouse, stream_name, review_dir, pace),
        REVIEW_KEY,
    )
    run_stream(warehouse, stream_name, review_keys, process_batch, pace)
    return warehouse.read(TOP_REVIEWERS)


def stream_category_usefulness(
    warehouse: Warehouse, review_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each category's mean usefulness across stored reviews and the `n_added` streamed ones."""
    stream_name = "category_usefulness"

    def process_batch(reviews: DataFrame) -> None:
        product_categories = warehouse.find(
            PRODUCT_CATEGORY, reviews.select("asin").distinct()
        )
        members = get_category_members(product_categories, warehouse.read(CATEGORY))
        added_counts = reviews.groupBy("asin").agg(F.count("is_added").alias("n_added"))
        partial_totals = [
            warehouse.read(CATEGORY_USEFULNESS),
            catalogue.category_usefulness(
                catalogue.product_usefulness(reviews), members
            ),
            members.join(added_counts, "asin").drop("asin"),
        ]
        usefulness_agg = means.merge_usefulness_totals("usefulness").alias("usefulness")
        count_aggs = means.sum_columns("n_reviews", "n_added")
        totals = (
            union_all(partial_totals)
            .groupBy("category_name")
            .agg(*count_aggs, usefulness_agg)
        )
        avg_usefulness = means.rounded_mean_usefulness("usefulness")
        warehouse.write(
            replace={
                CATEGORY_USEFULNESS: totals.withColumn("avg_usefulness", avg_usefulness)
            }
        )

    warehouse.create_missing([CATEGORY_USEFULNESS])
    warehouse.index(PRODUCT_CATEGORY)
    pace = pace.with_room_for(
        warehouse.spark, _count_backfill_reviews(warehouse, stream_name)
    )
    entries = _read_reviews_with_backfill(warehouse, stream_name, review_dir, pace)
    deduplicated = deduplicate_stream(
        entries, REVIEW_KEY, ["votes", "helpful", "is_added"]
    )
    run_stream(warehouse, stream_name, deduplicated, process_batch, pace)
    return warehouse.read(CATEGORY_USEFULNESS).drop("usefulness")
