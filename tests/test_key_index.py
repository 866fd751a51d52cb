"""A small batch opens only the stored files that can hold its keys."""

import json
import os
import shutil
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfscope.loading import compaction, merge, removal
from shelfscope.plans import loads
from shelfscope.plans.sql import load_statements
from shelfscope.session import run_concurrently
from shelfscope.sources import key_index
from shelfscope.sources.warehouse import UNINDEXED_BYTES_SETTING, Revision, Warehouse
from shelfscope.tables import (
    PRODUCT,
    REMOVAL_REQUESTS,
    REVIEW,
    REVIEW_FEED,
    REVIEWER,
    WAREHOUSE_TABLES,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    get_input_files,
    frame,
    collect_rows,
    write_tables,
)

DAY, NOW = date(2025, 1, 1), datetime(2025, 1, 2)
ROWS_PER_FILE = 100


@pytest.fixture
def index_every_file(configure):
    configure({UNINDEXED_BYTES_SETTING: "0"})


@pytest.fixture
def warehouse(spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FILE)})
    return Warehouse(
        spark, write_tables(tmp_path / "a warehouse", product_group=[(1, "Book")])
    )


def append_review_files(warehouse: Warehouse, first_file: int, last_file: int) -> None:
    """Append files in which customer Cn has reviewed product Pn."""
    numbers = warehouse.spark.range(
        first_file * ROWS_PER_FILE, last_file * ROWS_PER_FILE, 1, 1
    )
    rows = numbers.selectExpr(
        "'P' || id AS asin",
        "'C' || id AS customer_id",
        f"DATE '{DAY}' AS review_date",
        *(
            f"1 AS {name}"
            for name in "rating votes helpful title salesrank group_id".split()
        ),
    )
    warehouse.write(append=dict.fromkeys([PRODUCT, REVIEWER, REVIEW], rows))


def keys(spark, *pairs):
    rows = [(f"P{product}", f"C{customer}", DAY) for product, customer in pairs]
    return frame(spark, "asin string, customer_id string, review_date date", rows)


def corrupt_unmatched_files(warehouse: Warehouse, values: set[str]) -> int:
    """Corrupt files on purpose, unseen by the index, so that opening one fails; count the rest."""
    n_intact = 0
    for rows in warehouse.read_all(PRODUCT, REVIEWER, REVIEW):
        for file in get_input_files(rows):
            if any(
                values & set(column.to_pylist())
                for column in pq.read_table(file).columns
            ):
                n_intact += 1
            else:
                status = file.stat()
                file.write_bytes(bytes(status.st_size))
                os.utime(file, ns=(status.st_atime_ns, status.st_mtime_ns))
    return n_intact


@pytest.mark.parametrize("n_keys", [1, 3, 1000, 200_000])
def test_a_filter_passes_its_own_keys_and_hardly_any_other(n_keys):
    hashes = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys + 2_000_000)
    own, others = hashes[:n_keys], hashes[n_keys:]
    bloom = key_index.build_bloom_filter(np.tile(own, 2))
    assert len(bloom) == key_index.BYTES_PER_KEY * (n_keys + 1)
    assert len(key_index.passing(bloom, own)) == n_keys
    assert len(key_index.passing(bloom, others)) <= 8


def test_a_batch_opens_the_same_files_at_ten_times_the_size(
    spark, warehouse, index_every_file
):
    batch = keys(spark, (1, 1), (399, 399), (1, 399), (70_000, 5))
    for first_file, n_files in ((0, 4), (4, 40)):
        append_review_files(warehouse, first_file, n_files)
        assert len(get_input_files(warehouse.read(REVIEW))) == n_files + 1
        assert len(get_input_files(warehouse.read_candidates(REVIEW, batch))) == 2
        assert collect_rows(warehouse.find(REVIEW, batch), "asin") == [
            ("P1",),
            ("P399",),
        ]
        assert (
            len(get_input_files(compaction.read_product(warehouse, REVIEW, "P1"))) == 1
        )


def test_an_append_opens_no_file_without_one_of_its_keys(spark, warehouse):
    append_review_files(warehouse, 0, 20)
    assert corrupt_unmatched_files(warehouse, {"P7", "C7"}) == 3
    offered = [("P7", "C7"), ("P7", "NEW"), ("UNKNOWN", "C7")]
    feed = [(n, NOW, *pair, DAY, 5, 0, 0, None) for n, pair in enumerate(offered)]
    added = merge.append_reviews(warehouse, frame(spark, REVIEW_FEED, feed))
    assert_rows(added, [("P7", "NEW", DAY, 5, 0, 0)])
    changed = merge.upsert_reviews(warehouse, frame(spark, REVIEW_FEED, feed))
    assert_rows(changed, [("P7", "C7", DAY, 5, 0, 0, "updated")])


def test_a_removal_opens_no_file_without_one_of_its_targets(spark, warehouse):
    append_review_files(warehouse, 0, 20)
    corrupt_unmatched_files(warehouse, {"P7", "C1234"})
    requests = [(1, NOW, "product", "P7"), (2, NOW, "customer", "C1234")]
    removal.cascade_delete(warehouse, frame(spark, REMOVAL_REQUESTS, requests))
    left = warehouse.find(REVIEW, keys(spark, (7, 7), (70, 70), (1234, 1234)))
    assert collect_rows(left, "asin") == [("P70",)]


def test_small_appends_wait_for_their_index_but_never_pile_up(spark, warehouse):
    n_opened = []
    for first_file in range(0, 20, 5):
        append_review_files(warehouse, first_file, first_file + 5)
        n_opened.append(
            len(get_input_files(warehouse.read_candidates(REVIEW, keys(spark, (1, 2)))))
        )
    assert n_opened == [6, 11, 0, 5]


def test_a_file_that_the_index_does_not_know_is_read(
    spark, warehouse, index_every_file
):
    append_review_files(warehouse, 0, 2)
    swapped_in = ("P1", "C2", DAY, 3, 0, 0)
    plain = next(
        file
        for file in get_input_files(warehouse.read(REVIEW))
        if file.name == "review.parquet"
    )
    pq.write_table(make_arrow_table(REVIEW.ddl, [swapped_in]), plain)
    assert_rows(warehouse.find(REVIEW, keys(spark, (1, 2))), [swapped_in])


def test_bulk_batches_and_other_columns_scan(
    spark, warehouse, index_every_file, monkeypatch
):
    append_review_files(warehouse, 0, 2)
    assert (
        warehouse.find(REVIEW, frame(spark, "rating int", [(1,), (None,)])).count()
        == 200
    )
    monkeypatch.setattr(key_index, "MAX_PROBED_KEYS", 1)
    assert (
        len(
            get_input_files(
                warehouse.read_candidates(REVIEW, keys(spark, (1, 2), (1, 2)))
            )
        )
        == 0
    )
    assert (
        len(
            get_input_files(
                warehouse.read_candidates(REVIEW, keys(spark, (1, 2), (2, 1)))
            )
        )
        == 3
    )


def test_a_large_file_has_several_filters(
    spark, warehouse, index_every_file, configure, monkeypatch
):
    monkeypatch.setattr(key_index, "ROWS_PER_FILTER", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    append_review_files(warehouse, 0, 2)
    for number in (0, 99, 150):
        assert (
            warehouse.read_candidates(REVIEW, keys(spark, (number, number))).count()
            == 100
        )


def test_the_index_follows_revisions_compaction_and_moves(
    spark, warehouse, tmp_path, index_every_file
):
    def assert_finds(reader: Warehouse, n_files: int):
        batch = keys(spark, (1, 1), (10, 10), (399, 399))
        assert len(get_input_files(reader.read_candidates(REVIEW, batch))) == n_files
        assert collect_rows(reader.find(REVIEW, batch), "asin") == [("P10",), ("P399",)]

    append_review_files(warehouse, 0, 4)
    assert warehouse.revise({REVIEW: Revision([keys(spark, (1, 1))])}) == {REVIEW: 1}
    assert_finds(warehouse.copy_to(str(tmp_path / "copy")), 2)
    compaction.compact(warehouse)
    moved = Path(shutil.move(tmp_path / "a warehouse", tmp_path / "moved"))
    assert_finds(Warehouse(spark, str(moved)), 2)
    latest = json.loads(max(moved.glob("_versions/*.json")).read_text())
    assert len(latest["indexes"]["review"]) == 1


def test_an_append_gathers_each_product_but_splits_a_hot_one(
    spark, tmp_path, configure
):
    sizes = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    configure({f"spark.sql.adaptive.{size}": "64k" for size in sizes})
    reviews = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'HOT', 'P' || id % 500)", "id", f"DATE '{DAY}'", "5", "0", "0"
    )
    written = Warehouse(spark, str(tmp_path)).write(
        append={REVIEW: reviews.toDF(*REVIEW.columns)}
    )
    places = written[REVIEW].rows.select("asin", "_metadata.file_name").distinct()
    n_files = dict(collect_rows(places.groupBy("asin").count()))
    # One of the eight shuffle partitions is the hot product's, and is split as a whole.
    assert n_files["HOT"] > 2 and list(n_files.values()).count(1) > 400


def test_jobs_agree_with_their_sql_on_many_indexed_files(spark, tmp_path, configure):
    def compare(job):
        assert_matches_sql(job(spark, folder), load_statements()[job.__name__], folder)

    folder = write_tables(tmp_path, **generate_edge_case_tables())
    warehouse = Warehouse(spark, folder)
    configure({UNINDEXED_BYTES_SETTING: "0", "spark.sql.files.maxRecordsPerFile": "20"})
    warehouse.write(
        replace={table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    )
    jobs = "append_if_absent upsert_reviews upsert_products cascade_delete load_review".split()
    run_concurrently(spark, compare, [getattr(loads, name) for name in jobs])
