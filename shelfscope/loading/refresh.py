"""Refresh the warehouse from all pending inputs in a single transaction.

The dump is loaded first and is insert-only. Crawls and then reviews are upserted, so a review is
accepted if its product came from the dump or a crawl. Deletes run last and therefore also apply to
rows added in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.ingest import lenient
from shelfscope.loading.inventory import product_totals
from shelfscope.loading.load import load_batch, prepare_batch
from shelfscope.loading.merge import upsert_products, upsert_reviews
from shelfscope.loading.removal import REJECTED_GROUPS, cascade_delete
from shelfscope.operators.joins import union_all
from shelfscope.sources.dump_files import create_file_table, read_dump_folder
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import PRODUCT_FEED, REMOVAL_REQUESTS, REVIEW_FEED, Table

REJECTIONS = Table(
    "refusal",
    {"kind": "string", "name": "string", "reason": "string"},
    key=("kind", "name"),
)
GROUP_IN_USE_REASON = "a remaining product belongs to it"


def _build_rejections(
    warehouse: Warehouse, file_names: dict[int, str], reasons: dict[int, str]
) -> DataFrame:
    spark = warehouse.spark
    files = create_file_table(spark, "reason", reasons).join(
        create_file_table(spark, "name", file_names), "file_id"
    )
    groups = warehouse.read(REJECTED_GROUPS).withColumns(
        {
            "kind": F.lit("group"),
            "name": F.col("group_name"),
            "reason": F.lit(GROUP_IN_USE_REASON),
        }
    )
    return union_all([files.withColumn("kind", F.lit("file")), groups])


def refresh_warehouse(
    warehouse: Warehouse, dump_dir: str, staging: Warehouse
) -> DataFrame:
    """Apply the dumps, then the feeds and removal requests in `staging`; return `product_totals`.

    The refresh is atomic: readers see either the old tables or the final ones, never a deleted row
    that the dump temporarily reinserted. An interrupted run commits nothing and can be retried, and
    rerunning the same inputs produces the same rows. Invalid feed entries go to the two quarantine
    tables, and `refusal` lists this run's rejected files and group deletions with their reasons.
    """
    crawls, reviews, requests = staging.read_all(
        PRODUCT_FEED, REVIEW_FEED, REMOVAL_REQUESTS
    )
    files = read_dump_folder(warehouse.spark, dump_dir, lenient.classify)
    batch = prepare_batch(files)
    with warehouse.change():
        load_batch(warehouse, batch)
        upsert_products(warehouse, crawls)
        upsert_reviews(warehouse, reviews)
        cascade_delete(warehouse, requests)
        warehouse.write(
            replace={
                REJECTIONS: _build_rejections(warehouse, files.names, batch.refused)
            }
        )
    return product_totals(warehouse)
