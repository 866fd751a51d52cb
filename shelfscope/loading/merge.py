"""Merge the review and product feeds into the warehouse.

Each job validates its feed before writing, quarantines rows that violate table constraints, and
commits everything in one transaction. Jobs are idempotent: rerunning the same feed changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.loading import feeds
from shelfscope.loading.feeds import CRAWL_QUARANTINE, REVIEW_QUARANTINE
from shelfscope.loading.normalize import build_new_dimension_rows, filter_new_keys
from shelfscope.operators.joins import semi_join, union_all
from shelfscope.operators.keys import with_surrogate_key
from shelfscope.operators.ranking import first_per_key
from shelfscope.operators.sieves import BloomFilter, are_many
from shelfscope.sources.scratch import materialize, materialize_with_metrics
from shelfscope.sources.warehouse import Revision, Warehouse
from shelfscope.tables import (
    BY_PRODUCT,
    PRODUCT,
    PRODUCT_GROUP,
    PRODUCT_VALUES,
    REVIEW,
    REVIEW_KEY,
    REVIEW_VALUES,
    REVIEWER,
    Table,
)
from shelfscope.views import with_group_name

MERGED_CRAWLS = Table(
    "merged_crawl",
    {"asin": "string", "crawled_at": "timestamp_ntz", "entry_id": "bigint"},
    key=("asin",),
    lookups=[BY_PRODUCT],
)


def validate_and_quarantine_reviews(
    warehouse: Warehouse, entries: DataFrame
) -> DataFrame:
    """Quarantine invalid entries and insert any new reviewers from the valid ones.

    Returns all entries with a `reason` column, which is null for valid entries.
    """
    referenced_products = warehouse.find(PRODUCT, entries.select("asin").distinct())
    validated = materialize(
        feeds.with_review_rejection_reason(entries, referenced_products)
    )
    staged = {
        REVIEW_QUARANTINE: validated.filter(F.isnotnull("reason")),
        REVIEWER: validated.filter(F.isnull("reason")).select("customer_id").distinct(),
    }
    warehouse.write(
        append={
            table: filter_new_keys(warehouse, table, staged[table]) for table in staged
        }
    )
    return validated


def append_reviews(warehouse: Warehouse, review_feed: DataFrame) -> DataFrame:
    """Insert the first valid entry for each new key and return the inserted reviews."""
    with warehouse.change():
        validated = validate_and_quarantine_reviews(
            warehouse, feeds.prepare_review_entries(review_feed)
        )
        earliest = first_per_key(
            validated.filter(F.isnull("reason")), REVIEW_KEY, ["entry_id"]
        )
        return warehouse.write(
            append={REVIEW: filter_new_keys(warehouse, REVIEW, earliest)}
        )[REVIEW].rows


def _detect_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> tuple[DataFrame, bool]:
    """Return the new or changed incoming rows, and whether any of them is an update.

    The `outcome` column labels each row as 'inserted' or 'updated'.
    """
    old = semi_join(existing, incoming, key_cols).select(
        *key_cols, F.struct(*value_cols).alias("old")
    )
    outcome = F.when(F.isnull("old"), "inserted").when(
        F.col("old") != F.struct(*value_cols), "updated"
    )
    changes, metrics = materialize_with_metrics(
        incoming.join(old, list(key_cols), "left")
        .select(*key_cols, *value_cols, outcome.alias("outcome"))
        .filter(F.isnotnull("outcome")),
        n_updated=F.count_if(F.col("outcome") == "updated"),
    )
    return changes, metrics["n_updated"] > 0


def _apply_changes(
    warehouse: Warehouse, table: Table, changes: DataFrame, has_updates: bool
) -> None:
    """Write changed rows. Insert-only changes are appended, avoiding a scan for files to rewrite."""
    if has_updates:
        warehouse.revise({table: Revision([changes.select(*table.key)], changes)})
    else:
        warehouse.write(append={table: changes})


def upsert_reviews(warehouse: Warehouse, review_feed: DataFrame) -> DataFrame:
    """Upsert the latest valid entry for each key and return the inserted and updated reviews."""
    with warehouse.change():
        validated = validate_and_quarantine_reviews(
            warehouse, feeds.prepare_review_entries(review_feed)
        )
        accepted = validated.filter(F.isnull("reason"))
        latest = REVIEW.conform(
            first_per_key(accepted, REVIEW_KEY, [F.desc("entry_id")])
        )
        keys = REVIEW.conform(accepted).select(*REVIEW_KEY)
        existing = warehouse.read_candidates(REVIEW, keys)
        if are_many(keys):
            existing = BloomFilter(keys).sift(existing)
        changes, has_updates = _detect_changes(
            existing, latest, REVIEW_KEY, REVIEW_VALUES
        )
        _apply_changes(warehouse, REVIEW, changes, has_updates)
    return changes


def _filter_newer_crawls(warehouse: Warehouse, crawls: DataFrame) -> DataFrame:
    """Return the latest crawl per product, unless a previous merge already applied a newer one."""
    if warehouse.has(MERGED_CRAWLS):
        merged = warehouse.find(MERGED_CRAWLS, crawls.select("asin").distinct())
        crawls = union_all([crawls, merged])
    order = [F.desc("crawled_at"), F.desc("entry_id"), F.isnull("group_name")]
    return materialize(
        first_per_key(crawls, ["asin"], order).filter(F.isnotnull("group_name"))
    )


def upsert_products(warehouse: Warehouse, product_feed: DataFrame) -> DataFrame:
    """Upsert the latest valid crawl for each product and return all products with their outcome.

    `merged_crawl` tracks the latest applied crawl per product, so late-arriving older crawls are
    ignored.
    """

    def join_group_name(products: DataFrame) -> DataFrame:
        return with_group_name(products, warehouse.read(PRODUCT_GROUP), how="left")

    invalid = product_feed.withColumn("reason", feeds.crawl_validation_error()).filter(
        F.isnotnull("reason")
    )
    latest = _filter_newer_crawls(warehouse, feeds.filter_valid_crawls(product_feed))
    existing = join_group_name(
        warehouse.read_candidates(PRODUCT, latest.select("asin"))
    )
    changes, has_updates = _detect_changes(
        existing, latest, PRODUCT.key, PRODUCT_VALUES
    )
    with warehouse.change():
        warehouse.write(
            append={
                CRAWL_QUARANTINE: filter_new_keys(
                    warehouse, CRAWL_QUARANTINE, invalid.distinct()
                ),
                PRODUCT_GROUP: build_new_dimension_rows(
                    warehouse, PRODUCT_GROUP, changes
                ),
            }
        )
        keyed_changes = materialize(
            with_surrogate_key(changes, warehouse.read(PRODUCT_GROUP))
        )
        _apply_changes(warehouse, PRODUCT, keyed_changes, has_updates)
        _apply_changes(warehouse, MERGED_CRAWLS, latest, warehouse.has(MERGED_CRAWLS))
    return (
        join_group_name(warehouse.read(PRODUCT))
        .join(changes.select("asin", "outcome"), "asin", "left")
        .fillna({"outcome": "unchanged"})
        .select("asin", *PRODUCT_VALUES, "outcome")
    )
