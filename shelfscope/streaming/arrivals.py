"""Streaming jobs for late-arriving reviews and for reviews that arrive before their product."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import mean_rating, sum_columns
from shelfscope.functions.rules import rating_if_valid
from shelfscope.loading.normalize import filter_new_keys
from shelfscope.operators.joins import anti_join, join_summary, semi_join, union_all
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Revision, Warehouse
from shelfscope.streaming.current_rows import MergeOnReadTable
from shelfscope.streaming.runner import Pace, deduplicate_stream, run_stream
from shelfscope.tables import (
    BY_ENTRY,
    BY_PRODUCT,
    PRODUCT,
    PRODUCT_FEED,
    REVIEW_FEED,
    Table,
)

DAILY_TOTAL_COLUMNS = ("n_on_time", "n_late", "n_rated", "rating_sum")
DAILY_REVIEW_METRICS = Table(
    "daily_review_figure",
    {
        "review_date": "date",
        **dict.fromkeys(DAILY_TOTAL_COLUMNS, "bigint"),
        "avg_rating": "double",
    },
    key=("review_date",),
)
LATE_REVIEWS = Table("late_review", REVIEW_FEED.columns, key=REVIEW_FEED.key)

PENDING_REVIEWS = Table(
    "held_review",
    REVIEW_FEED.columns,
    key=("asin", "entry_id"),
    lookups=[BY_ENTRY, BY_PRODUCT],
)
PRODUCT_FIRST_SEEN = MergeOnReadTable(
    "first_sighting",
    {"asin": "string", "first_seen_at": "timestamp_ntz"},
    key=("asin",),
)
CLASSIFIED_REVIEW_COLUMNS = {
    **REVIEW_FEED.columns,
    "first_seen_at": "timestamp_ntz",
    "outcome": "string",
}
RELEASED_REVIEWS, EXPIRED_REVIEWS = (
    Table(
        name,
        CLASSIFIED_REVIEW_COLUMNS,
        key=REVIEW_FEED.key,
        lookups=[BY_ENTRY, BY_PRODUCT],
    )
    for name in ("released_review", "expired_review")
)


def stream_review_lateness(
    warehouse: Warehouse, review_dir: str, pace: Pace = Pace(), grace_days: int = 7
) -> DataFrame:
    """Maintain on-time and late entry counts, and the mean on-time rating, per review date.

    An entry is late if it is received more than `grace_days` after its review date. This depends
    only on its own two dates, not on what else has arrived. Late entries go to `late_review`.
    """
    is_late = F.datediff(F.col("received_at").cast("date"), "review_date") > grace_days
    on_time_rating = F.when(~is_late, rating_if_valid())

    def process_batch(entries: DataFrame) -> None:
        increments = entries.select(
            "review_date",
            (~is_late).cast("bigint").alias("n_on_time"),
            is_late.cast("bigint").alias("n_late"),
            on_time_rating.isNotNull().cast("bigint").alias("n_rated"),
            on_time_rating.alias("rating_sum"),
        )
        combined = union_all([warehouse.read(DAILY_REVIEW_METRICS), increments])
        daily_totals = combined.groupBy("review_date").agg(
            *sum_columns(*DAILY_TOTAL_COLUMNS)
        )
        warehouse.write(
            append={LATE_REVIEWS: entries.filter(is_late)},
            replace={
                DAILY_REVIEW_METRICS: daily_totals.withColumn(
                    "avg_rating", mean_rating()
                )
            },
        )

    warehouse.create_missing([DAILY_REVIEW_METRICS, LATE_REVIEWS])
    feed = pace.read_feed(warehouse.spark, REVIEW_FEED, review_dir)
    value_columns = [name for name in feed.columns if name not in REVIEW_FEED.key]
    entries = deduplicate_stream(
        feed.filter(F.isnotnull("review_date")), REVIEW_FEED.key, value_columns
    )
    run_stream(warehouse, "review_lateness", entries, process_batch, pace)
    return warehouse.read(DAILY_REVIEW_METRICS).drop("n_rated", "rating_sum")


def _classify_pending_reviews(
    pending: DataFrame, first_seen: DataFrame, max_wait: timedelta
) -> DataFrame:
    seen_at = F.col("first_seen_at")
    received_at = F.col("received_at")
    outcome = F.when(seen_at <= received_at, "ready").when(
        seen_at.isNotNull(), "waited"
    )
    return (
        join_summary(pending, first_seen, "asin", "left")
        .withColumn(
            "first_seen_at", F.when(seen_at <= received_at + F.lit(max_wait), seen_at)
        )
        .withColumn("outcome", outcome.otherwise("expired"))
    )


def stream_reviews_awaiting_product(
    warehouse: Warehouse,
    review_dir: str,
    crawl_dir: str,
    pace: Pace = Pace(),
    max_wait: timedelta = timedelta(days=7),
) -> DataFrame:
    """Buffer reviews of unknown products and return (entry_id, asin, first_seen_at, outcome).

    A review is released once its product appears in a crawl dated at most `max_wait` after the
    review was received: 'ready' if the crawl is dated no later than that receipt, else 'waited'.
    Until then it is listed as 'expired'. Crawls can arrive weeks late, so each micro-batch
    reclassifies the buffered reviews of every product in the batch.
    """

    def process_batch(events: DataFrame) -> None:
        asins = events.select("asin").distinct()
        unknown_asins = materialize(
            anti_join(asins, warehouse.find(PRODUCT, asins), ["asin"])
        )
        events = semi_join(events, unknown_asins, ["asin"])
        entries = events.filter(F.isnotnull("entry_id")).distinct()
        warehouse.write(
            append={
                PENDING_REVIEWS: filter_new_keys(warehouse, PENDING_REVIEWS, entries)
            }
        )

        crawls = events.select("asin", "first_seen_at").dropna()
        earliest_crawls = (
            crawls.union(PRODUCT_FIRST_SEEN.read(warehouse, only=unknown_asins))
            .groupBy("asin")
            .agg(F.min("first_seen_at").alias("first_seen_at"))
        )
        pending = warehouse.find(PENDING_REVIEWS, unknown_asins)
        first_seen = PRODUCT_FIRST_SEEN.update(warehouse, earliest_crawls)
        existing = union_all(
            warehouse.find(table, unknown_asins) for table in output_tables
        )
        classified = RELEASED_REVIEWS.conform(
            _classify_pending_reviews(pending, first_seen, max_wait)
        )
        changed = materialize(classified.subtract(RELEASED_REVIEWS.conform(existing)))
        delete_keys = [changed.select(*REVIEW_FEED.key)]
        is_released = F.isnotnull("first_seen_at")
        warehouse.revise(
            {
                RELEASED_REVIEWS: Revision(delete_keys, changed.filter(is_released)),
                EXPIRED_REVIEWS: Revision(delete_keys, changed.filter(~is_released)),
            }
        )

    output_tables = (RELEASED_REVIEWS, EXPIRED_REVIEWS)
    warehouse.create_missing(
        [PENDING_REVIEWS, PRODUCT_FIRST_SEEN.table, *output_tables]
    )
    warehouse.index(PRODUCT)
    reviews = pace.read_feed(warehouse.spark, REVIEW_FEED, review_dir)
    crawls = pace.read_feed(warehouse.spark, PRODUCT_FEED, crawl_dir)
    crawl_events = crawls.select(
        "asin", F.col("crawled_at").alias("first_seen_at")
    ).dropna()
    events = union_all([reviews, crawl_events]).filter(F.isnotnull("asin"))
    run_stream(warehouse, "reviews_awaiting_product", events, process_batch, pace)
    classified = union_all(warehouse.read_all(*output_tables))
    return classified.select("entry_id", "asin", "first_seen_at", "outcome")
