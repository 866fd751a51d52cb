"""Test table contents after merges, deletes, integrity checks, compaction and exports."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfscope.loading import compaction, export, feeds
from shelfscope.loading.removal import REJECTED_GROUPS
from shelfscope.plans import loads
from shelfscope.plans.sql import load_statements
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    PRODUCT,
    PRODUCT_GROUP,
    PRODUCT_VALUES,
    REVIEW,
    REVIEWER,
    WAREHOUSE_TABLES,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    collect_rows,
    write_tables,
)

DAY = date(2025, 1, 1)
NOON = datetime(2025, 1, 1, 12)
EVENING = datetime(2025, 1, 1, 20)
STORED_REVIEWS = [
    ("A", "C1", DAY, 5, 1, 1),
    ("B", "C1", DAY, 4, 0, 0),
    ("B", "C2", DAY, 3, 0, 0),
]


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(
        tmp_path / "source",
        product_group=[(1, "Book"), (3, "Toy")],
        category=[(1, "Books[1]"), (2, "Maps[2]")],
        product=[("A", "Atlas", 7, 1), ("B", "Ball", None, 3)],
        reviewer=[("C1",), ("C2",)],
        product_category=[("A", 1), ("B", 1), ("B", 2)],
        product_similar=[("A", "B"), ("B", "A"), ("B", "B")],
        review=STORED_REVIEWS,
        review_feed=[
            (1, NOON, "A", "C3", DAY, 0, 1, 1, None),
            (2, NOON, "A", "C3", DAY, 2, None, None, ["votes"]),
            (3, NOON, "A", "C3", DAY, 3, 9, 9, []),
            (4, NOON, "A", "C1", DAY, None, 2, 1, []),
            *[(5, NOON, "Z", "C9", DAY, 3, 0, 0, [])] * 2,
        ],
        product_feed=[
            (1, EVENING, "A", "Atlas II", 6, "Map"),
            (2, NOON, "A", "Stale", 1, "Stale"),
            *[(3, None, "B", "Undated", 1, "Toy")] * 2,
        ],
        removal_requests=[
            (1, NOON, "product", "A"),
            (2, NOON, "customer", "C2"),
            (3, NOON, "category", "Maps[2]"),
            (4, NOON, "group", "Book"),
            (5, NOON, "group", "Toy"),
        ],
    )


@pytest.fixture
def run_twice(spark, source, tmp_path):
    """Run a job twice, assert that it is idempotent, and return the output warehouse."""

    def run(job):
        snapshots = []
        for _ in range(2):
            job(spark, source, str(tmp_path / "output"))
            output = Warehouse(spark, str(tmp_path / "output"))
            snapshots.append(
                [collect_rows(output.read(table)) for table in WAREHOUSE_TABLES]
            )
        assert snapshots[0] == snapshots[1] and Warehouse(spark, source).version == 0
        return output

    return run


@pytest.mark.parametrize(
    ("job", "of_product_a"),
    [
        (loads.append_if_absent, [STORED_REVIEWS[0], ("A", "C3", DAY, 2, 0, None)]),
        (
            loads.upsert_reviews,
            [("A", "C1", DAY, None, 2, 1), ("A", "C3", DAY, 3, 9, 9)],
        ),
    ],
)
def test_review_merges(run_twice, job, of_product_a):
    output = run_twice(job)
    assert_rows(output.read(REVIEW), of_product_a + STORED_REVIEWS[1:])
    assert_rows(output.read(REVIEWER), [("C1",), ("C2",), ("C3",)])
    quarantined = collect_rows(
        output.read(feeds.REVIEW_QUARANTINE), "entry_id", "reason"
    )
    assert quarantined == [(1, "rating_range"), (5, "unknown_product")]


def test_product_merge(run_twice):
    output = run_twice(loads.upsert_products)
    assert_rows(output.read(PRODUCT), [("A", "Atlas II", 6, 4), ("B", "Ball", None, 3)])
    assert_rows(output.read(PRODUCT_GROUP), [(1, "Book"), (3, "Toy"), (4, "Map")])
    assert collect_rows(output.read(feeds.CRAWL_QUARANTINE), "entry_id", "reason") == [
        (3, "not_null")
    ]


def test_delete_cascades_but_keeps_referenced_group(run_twice):
    output = run_twice(loads.cascade_delete)
    assert {
        table.name: collect_rows(output.read(table)) for table in WAREHOUSE_TABLES
    } == {
        "product_group": [(3, "Toy")],
        "category": [(1, "Books[1]")],
        "reviewer": [("C1",)],
        "product": [("B", "Ball", None, 3)],
        "product_category": [("B", 1)],
        "product_similar": [("B", "B")],
        "review": [STORED_REVIEWS[1]],
    }
    assert_rows(output.read(REJECTED_GROUPS), [(3, "Toy")])


def test_missing_column_gets_default_value(spark):
    result_df = feeds.apply_review_defaults(
        frame(spark, "rating int, helpful int", [(None, None)])
    )
    assert result_df.first().asDict() == {"rating": None, "helpful": None, "votes": 0}


def test_integrity_check_detects_each_violation_type(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        product_group=[(1, "Book"), (2, "Book"), (3, None)],
        product=[("A", None, None, 1), ("A", None, None, 9), ("A", None, None, None)],
        product_similar=[("X", "Y")],
        reviewer=[("C1",)],
        review=[
            ("A", "C1", DAY, 6, 0, 0),
            ("A", "C1", DAY, None, 0, 0),
            ("A", "C2", None, 1, 0, 0),
        ],
    )
    assert collect_rows(
        loads.check_warehouse_integrity(spark, folder).filter("n_violations > 0")
    ) == [
        ("product", "foreign_key", 1),
        ("product", "not_null", 1),
        ("product", "primary_key", 2),
        ("product_group", "not_null", 1),
        ("product_group", "unique", 1),
        ("product_similar", "foreign_key", 1),
        ("review", "foreign_key", 1),
        ("review", "not_null", 1),
        ("review", "primary_key", 1),
        ("review", "rating_range", 1),
    ]


def test_compaction_preserves_rows_and_clusters_by_product(spark, folders, tmp_path):
    source_warehouse = Warehouse(spark, folders["sample"])
    reviews_df = source_warehouse.read(REVIEW)
    warehouse = source_warehouse.copy_to(str(tmp_path / "with space"))
    warehouse.write(replace={REVIEW: reviews_df.repartition(24)})
    stats = (
        compaction.compact(warehouse, min_files=12)
        .filter("table_name = 'review'")
        .first()
    )
    assert stats.rows_before == stats.rows_after == reviews_df.count()
    assert stats.files_before == stats.files_per_product_before == 24
    assert stats.files_after == 12 and stats.files_per_product_after <= 2
    for table in compaction.ASIN_KEYED_TABLES:
        assert collect_rows(warehouse.read(table)) == collect_rows(
            source_warehouse.read(table)
        )

    asin = reviews_df.first().asin
    appended_row = (asin, "LATECOMER", DAY, 5, 0, 0)
    warehouse.write(append={REVIEW: frame(spark, REVIEW, [appended_row])})
    product_reviews_df = compaction.read_product(warehouse, REVIEW, asin)
    assert len(product_reviews_df.inputFiles()) <= 3
    assert_rows(
        product_reviews_df,
        [*collect_rows(reviews_df.filter(F.col("asin") == asin)), appended_row],
    )


def test_in_place_compaction_also_compacts_other_appended_tables(spark, source):
    Warehouse(spark, source).write(append={REVIEWER: frame(spark, REVIEWER, [("C0",)])})
    loads.compact_warehouse(spark, source, source)
    compacted = Warehouse(spark, source)
    assert len(compacted.paths(REVIEWER)) == 1
    assert_rows(compacted.read(REVIEWER), [("C0",), ("C1",), ("C2",)])
    assert_rows(compaction.read_product(compacted, REVIEW, "B"), STORED_REVIEWS[1:])
    assert_rows(compaction.read_product(compacted, REVIEW, "Z"), [])


def test_catalogue_parts_respect_max_items_and_reassemble_into_full_records(
    spark, folders, tmp_path
):
    folder = folders["awkward"]
    output_dir = str(tmp_path)
    full_records = collect_rows(
        loads.export_nested_catalogue(spark, folder, output_dir)
    )
    parts_df = loads.export_catalogue_parts(spark, folder, output_dir, max_items=10)
    assert (
        collect_rows(spark.read.parquet(f"{output_dir}/nested_catalogue/*"))
        == full_records
    )
    assert (
        max(
            sum(map(len, arrays))
            for arrays in collect_rows(parts_df, *export.ARRAY_COLUMNS)
        )
        == 10
    )

    n_parts = {
        asin: max(-(-sum(map(len, rest[-3:])) // 10), 1) for asin, *rest in full_records
    }
    assert len(n_parts) == len(full_records) and max(n_parts.values()) > 2
    expected_keys = [
        (asin, part_no, n) for asin, n in n_parts.items() for part_no in range(1, n + 1)
    ]
    assert_rows(parts_df.select("asin", "part_no", "n_parts"), expected_keys)
    agg_exprs = (
        F.sort_array(F.flatten(F.collect_list(name))).alias(name)
        for name in export.ARRAY_COLUMNS
    )
    reassembled_df = parts_df.groupBy("asin", *PRODUCT_VALUES).agg(*agg_exprs)
    assert_matches_sql(
        reassembled_df, load_statements()["export_nested_catalogue"], folder
    )
