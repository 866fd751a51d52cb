"""Streaming jobs that load the core warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import sum_columns
from shelfscope.functions.rules import first_matching_case
from shelfscope.ingest import lenient
from shelfscope.loading import feeds
from shelfscope.loading.load import load_batch, prepare_batch
from shelfscope.loading.merge import validate_and_quarantine_reviews
from shelfscope.operators.joins import (
    filter_to_batch_range,
    join_summary,
    semi_join,
    union_all,
)
from shelfscope.sources.dump_files import (
    DumpFiles,
    get_batch_files,
    assign_next_file_ids,
    create_file_table,
    assign_line_numbers,
    scan_text,
)
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.runner import Pace, run_stream, filter_unlogged_entries
from shelfscope.tables import (
    BY_ENTRY,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_SIMILAR,
    REVIEW,
    REVIEW_FEED,
    REVIEW_KEY,
    REVIEW_KEY_COLUMNS,
    REVIEWER,
    Table,
)

FILE_COUNTS = {
    "n_products": PRODUCT,
    "n_customers": REVIEWER,
    "n_category_pairs": PRODUCT_CATEGORY,
    "n_links": PRODUCT_SIMILAR,
    "n_reviews": REVIEW,
}
FILE_LOG = Table(
    "dump_file_log",
    {
        "file_id": "bigint",
        "file_name": "string",
        "loaded": "boolean",
        "reason": "string",
        **dict.fromkeys(FILE_COUNTS, "bigint"),
    },
    key=("file_id",),
)
ENTRY_LOG = Table(
    "review_entry_log",
    {"entry_id": "bigint", "outcome": "string", **REVIEW_KEY_COLUMNS},
    key=("entry_id",),
    lookups=[BY_ENTRY, REVIEW_KEY],
)


def stream_dump_load(
    warehouse: Warehouse, dump_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Ingest each incoming dump file as a separate load and return the file log.

    Files in the same micro-batch are loaded in one pass, with the same result as sequential loads:
    a key is counted for the first file that contains it, and both endpoints of a link must be in
    the link's file. File IDs continue from the log, and an empty file is logged as loaded.
    """

    def assign_file_ids(scanned_files: list[str]) -> dict[int, str]:
        log_df = warehouse.read(FILE_LOG)
        last_id = log_df.agg(F.max("file_id")).first()[0]
        return assign_next_file_ids(
            get_batch_files(dump_dir, scanned_files, log_df), last_id
        )

    def number_batch_lines(batch_df: DataFrame) -> DumpFiles:
        return assign_line_numbers(batch_df, assign_file_ids, lenient.classify)

    def load_files(files: DumpFiles) -> None:
        result = load_batch(warehouse, prepare_batch(files), links_within_file=True)
        inserted_df = union_all(
            result.tables[table].new.select("file_id", F.lit(1).alias(name))
            for name, table in FILE_COUNTS.items()
        )
        log_df = (
            create_file_table(warehouse.spark, "file_name", files.names)
            .join(
                create_file_table(warehouse.spark, "reason", result.refused),
                "file_id",
                "left",
            )
            .join(
                inserted_df.groupBy("file_id").agg(*sum_columns(*FILE_COUNTS)),
                "file_id",
                "left",
            )
        )
        warehouse.write(
            append={FILE_LOG: log_df.fillna(0).withColumn("loaded", F.isnull("reason"))}
        )

    warehouse.create_missing([FILE_LOG])
    text_df = scan_text(pace.reader(warehouse.spark), dump_dir)
    run_stream(
        warehouse, "dump_load", text_df, load_files, pace, save_batch=number_batch_lines
    )
    return warehouse.read(FILE_LOG)


def _with_entry_outcome(warehouse: Warehouse, validated_df: DataFrame) -> DataFrame:
    key_cols = list(REVIEW_KEY)
    valid_df = validated_df.filter(F.isnull("reason"))
    first_entries_df = valid_df.groupBy(key_cols).agg(
        F.min("entry_id").alias("first_entry")
    )

    batch_keys_df = valid_df.select(key_cols)
    stored_df = warehouse.read_candidates(REVIEW, batch_keys_df).withColumn(
        "is_held", F.lit(True)
    )
    streamed_df = warehouse.read_candidates(ENTRY_LOG, batch_keys_df).filter(
        F.col("outcome") == "added"
    )
    existing_df = union_all(
        [stored_df, streamed_df.withColumn("was_streamed", F.lit(True))]
    )
    flags_df = (
        semi_join(
            filter_to_batch_range(existing_df, valid_df, "review_date"),
            first_entries_df,
            key_cols,
        )
        .groupBy(key_cols)
        .agg(*(F.max(flag).alias(flag) for flag in ("is_held", "was_streamed")))
    )
    history_df = first_entries_df.join(flags_df, key_cols, "left")
    outcomes = {
        feeds.UNKNOWN_PRODUCT: F.col("reason") == feeds.UNKNOWN_PRODUCT,
        "invalid": F.isnotnull("reason"),
        "stored": F.col("is_held") & F.isnull("was_streamed"),
        "repeat": F.col("was_streamed") | (F.col("entry_id") > F.col("first_entry")),
        "added": F.lit(True),
    }
    return join_summary(validated_df, history_df, key_cols, "left").withColumn(
        "outcome", first_matching_case(outcomes)
    )


def stream_review_append(
    warehouse: Warehouse, review_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Insert incoming reviews exactly once and return (entry_id, outcome) for every entry.

    The outcome is 'invalid', 'unknown_product', 'stored' (already written outside this stream),
    'repeat' (duplicates an earlier entry's key) or 'added'. The first two are quarantined. A batch
    reads only the data files that may contain one of its keys, regardless of its review date range.
    """

    def insert_batch(batch_df: DataFrame) -> None:
        entries_df = filter_unlogged_entries(
            warehouse, ENTRY_LOG, feeds.prepare_review_entries(batch_df)
        )
        outcomes_df = materialize(
            _with_entry_outcome(
                warehouse, validate_and_quarantine_reviews(warehouse, entries_df)
            )
        )
        added_df = outcomes_df.filter(F.col("outcome") == "added")
        warehouse.write(append={ENTRY_LOG: outcomes_df, REVIEW: added_df})

    warehouse.create_missing([ENTRY_LOG])
    warehouse.index(PRODUCT)
    feed_df = pace.read_feed(warehouse.spark, REVIEW_FEED, review_dir)
    run_stream(warehouse, "review_append", feed_df, insert_batch, pace)
    return warehouse.read(ENTRY_LOG).select("entry_id", "outcome")
