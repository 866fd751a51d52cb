"""Sessionize each customer's review entries by inactivity gap.

Spark's `session_window` drops late entries and merges all of an account's entries in one task. The
guest account is continuously active, so sessions are built from time slots instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.clock import time_slot
from shelfscope.operators.joins import join_summary, union_all
from shelfscope.operators.ranking import first_per_key
from shelfscope.sources.scratch import materialize, materialize_with_metrics
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.current_rows import MergeOnReadTable
from shelfscope.streaming.runner import Pace, run_stream, filter_unlogged_entries
from shelfscope.tables import BY_CUSTOMER, BY_ENTRY, REVIEW_FEED, Table

SESSION_ENTRIES = Table(
    "session_entry",
    {
        "customer_id": "string",
        "received_at": "timestamp_ntz",
        "entry_id": "bigint",
        "asin": "string",
    },
    key=("customer_id", "received_at", "entry_id"),
    lookups=[BY_ENTRY, BY_CUSTOMER, ("customer_id", "asin")],
)
SESSIONS = MergeOnReadTable(
    "reviewer_session",
    {
        "customer_id": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "n_entries": "bigint",
        "n_products": "bigint",
    },
    key=("customer_id", "first_at"),
    lookups=[BY_CUSTOMER],
)


def _sessionize(entries_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Group SESSION_ENTRIES rows into sessions, splitting on gaps longer than `gap_minutes`.

    Entries in the same `gap_minutes` slot always share a session, so only slots need sorting. A row
    with a non-null `base` summarizes a stored session, and `in_base` flags that session's products.
    """
    slotted_df = entries_df.withColumn("slot", time_slot("received_at", gap_minutes))
    slot_window = Window.partitionBy("customer_id").orderBy("slot")
    session_expiry = F.lag("latest").over(slot_window) + F.lit(
        timedelta(minutes=gap_minutes)
    )
    slots_df = (
        slotted_df.groupBy("customer_id", "slot")
        .agg(
            F.min("received_at").alias("earliest"), F.max("received_at").alias("latest")
        )
        .withColumn(
            "start",
            F.when(F.col("earliest") <= session_expiry, None).otherwise(
                F.col("earliest")
            ),
        )
        .select(
            "customer_id", "slot", F.max("start").over(slot_window).alias("first_at")
        )
    )
    base = F.max("base")
    n_new_products = F.count_distinct(F.when(F.isnull("in_base"), F.col("asin")))
    return (
        join_summary(slotted_df, slots_df, ["customer_id", "slot"])
        .groupBy("customer_id", "first_at")
        .agg(
            F.max("received_at").alias("last_at"),
            (F.count("entry_id") + F.zeroifnull(base["n_entries"])).alias("n_entries"),
            F.coalesce(
                base["n_products"] + n_new_products, F.count_distinct("asin")
            ).alias("n_products"),
            base["first_at"].alias("base_at"),
        )
        .withColumn("first_at", F.coalesce("base_at", "first_at"))
    )


def stream_reviewer_sessions(
    warehouse: Warehouse, review_dir: str, pace: Pace = Pace(), gap_minutes: int = 30
) -> DataFrame:
    """Incrementally maintain and return all reviewer sessions, including open ones.

    A late entry can extend a session or merge two. The session continued by a customer's earliest
    new entry is updated from its stored aggregates. Only later sessions are rebuilt from entries.
    """
    gap = F.lit(timedelta(minutes=gap_minutes))

    def update_sessions(batch_df: DataFrame) -> None:
        pre_batch_warehouse = Warehouse(warehouse.spark, warehouse.root)
        received_at = F.col("received_at")
        unlogged_df = filter_unlogged_entries(
            warehouse, SESSION_ENTRIES, batch_df.distinct()
        )
        new_entries_df = warehouse.write(append={SESSION_ENTRIES: unlogged_df})[
            SESSION_ENTRIES
        ].rows
        earliest_df = new_entries_df.groupBy("customer_id").agg(
            F.min("received_at").alias("since")
        )
        stored_df = SESSIONS.read(warehouse, only=earliest_df.select("customer_id"))
        reopened_df = materialize(
            join_summary(stored_df, earliest_df, "customer_id").filter(
                F.col("last_at") + gap >= F.col("since")
            )
        )
        base_sessions_df = reopened_df.filter(
            F.col("first_at") <= F.col("since")
        ).select(
            "customer_id",
            F.struct("first_at", "last_at", "n_entries", "n_products").alias("base"),
        )
        starts_df, metrics = materialize_with_metrics(
            earliest_df.join(base_sessions_df, "customer_id", "left"),
            since=F.min("since").cast("string"),
            base=F.min("base.first_at").cast("string"),
        )

        def read_entries_since(metric_name: str, keys_df: DataFrame) -> DataFrame:
            logged_df = pre_batch_warehouse.find(SESSION_ENTRIES, keys_df)
            return logged_df.filter(
                received_at >= F.lit(metrics[metric_name]).cast("timestamp_ntz")
            )

        first_at = F.col("base.first_at")
        last_at = F.col("base.last_at")
        later_entries_df = (
            read_entries_since("since", starts_df.select("customer_id"))
            .join(starts_df, "customer_id")
            .filter(received_at > F.coalesce(last_at, "since"))
        )
        unassigned_df = later_entries_df.unionByName(
            new_entries_df.join(starts_df, "customer_id")
        )
        join_keys = ["customer_id", "asin"]
        base_products_df = (
            read_entries_since(
                "base", materialize(unassigned_df.select(join_keys).distinct())
            )
            .join(base_sessions_df, "customer_id")
            .filter(received_at.between(first_at, last_at))
            .groupBy(join_keys)
            .agg(F.lit(True).alias("in_base"))
        )
        unassigned_df = unassigned_df.withColumn(
            "received_at", F.greatest(received_at, last_at)
        ).drop("base")
        input_dfs = [
            unassigned_df.join(base_products_df, join_keys, "left"),
            base_sessions_df.withColumn("received_at", last_at),
        ]
        sessions_df = _sessionize(union_all(input_dfs), gap_minutes)
        changes_df = union_all(
            [sessions_df, reopened_df.withColumn("removed", F.lit(True))]
        ).fillna(False)
        SESSIONS.update(
            warehouse, first_per_key(changes_df, SESSIONS.table.key, ["removed"])
        )

    warehouse.create_missing([SESSION_ENTRIES, SESSIONS.table])
    feed_df = pace.read_feed(warehouse.spark, REVIEW_FEED, review_dir)
    entries_df = SESSION_ENTRIES.conform(feed_df.filter(F.isnotnull("customer_id")))
    run_stream(warehouse, "reviewer_sessions", entries_df, update_sessions, pace)
    return SESSIONS.read(warehouse)
