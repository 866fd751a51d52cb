"""Check that incremental updates and point lookups leave other data and the session untouched."""

from datetime import date, datetime

import pytest

from shelfscope.loading import compaction, merge, removal
from shelfscope.reports.dashboard import better_similar
from shelfscope.sketches import reach
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    PRODUCT,
    PRODUCT_FEED,
    REMOVAL_REQUESTS,
    REVIEW,
    REVIEWER,
    WAREHOUSE_TABLES,
)
from tests.support import frame, collect_rows, write_tables

DAY = date(2025, 1, 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    folder = write_tables(
        tmp_path / "with space",
        product_group=[(1, "Book")],
        product=[(f"P{n:02}", None, n, 1) for n in range(80)],
        product_similar=[("P79", "P00"), ("P79", "P79")],
        reviewer=[(f"C{n}",) for n in range(80)],
        review=[(f"P{n:02}", f"C{n}", DAY, 5, 0, 0) for n in range(80)],
    )
    return Warehouse(spark, folder)


def files(warehouse, table):
    return set(warehouse.read(table).inputFiles())


def merge_crawl(warehouse, entry_id, day, title):
    feed = [(entry_id, datetime(2025, 1, day), "P00", title, 0, "Book")]
    merged = merge.upsert_products(
        warehouse, frame(warehouse.spark, PRODUCT_FEED, feed)
    )
    return collect_rows(merged.filter("asin = 'P00'"), "title", "outcome")


def test_upsert_ignores_late_arriving_stale_crawl(spark, warehouse):
    assert merge_crawl(warehouse, 1, 20, "Fresh") == [("Fresh", "updated")]
    reopened = Warehouse(spark, warehouse.root)
    assert merge_crawl(reopened, 2, 5, "Stale") == [("Fresh", "unchanged")]
    assert merge_crawl(reopened, 3, 20, "Tied") == [("Tied", "updated")]


def test_deletes_upserts_and_lookups_touch_single_files(spark, warehouse, capsys):
    compaction.compact(warehouse)
    files_before = {table: files(warehouse, table) for table in WAREHOUSE_TABLES}
    request = (1, datetime(2025, 1, 1), "customer", "C7")
    removal.cascade_delete(warehouse, frame(spark, REMOVAL_REQUESTS, [request]))
    merge_crawl(warehouse, 1, 1, "New")
    reopened = Warehouse(spark, warehouse.root)
    replaced_counts = {
        table: len(files_before[table] - files(reopened, table))
        for table in WAREHOUSE_TABLES
    }
    assert replaced_counts == dict.fromkeys(WAREHOUSE_TABLES, 0) | {
        REVIEWER: 1,
        REVIEW: 1,
        PRODUCT: 1,
    }
    assert (reopened.read(REVIEW).count(), reopened.read(PRODUCT).count()) == (79, 80)

    report = better_similar(reopened, "P79")
    assert collect_rows(report) == [("P79", 1, "P00", "New", 0)]
    assert len(files_before[PRODUCT].intersection(report.inputFiles())) == 1
    report.explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "salesrank:int" in node
    ]
    assert scans and all("(asin,P" in scan for scan in scans)


def test_monthly_sketches_are_updated_incrementally(spark, warehouse, tmp_path):
    def refresh_reach():
        sketches = reach.update_audiences(
            warehouse, Warehouse(spark, str(tmp_path / "output"))
        )
        return collect_rows(
            reach.estimate_rolling_reach(sketches), "n_reviews", "reach_12_months"
        )

    assert refresh_reach() == [(80, 80)]
    new_reviews = frame(
        spark, REVIEW, [("P01", "C0", DAY, 1, 0, 0), ("P01", "NEW", DAY, 1, 0, 0)]
    )
    warehouse.write(append={REVIEW: new_reviews})
    # The old reviews are corrupted on purpose, so that reading them again would fail.
    (tmp_path / "with space" / "review.parquet").write_bytes(b"unreadable")
    assert refresh_reach() == [(82, 81)]
    warehouse.write(replace={REVIEW: new_reviews})
    assert refresh_reach() == [(2, 2)]


def test_opening_warehouse_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    for name in [
        name for name in session.conf.getAll if name.startswith("spark.sql.adaptive")
    ]:
        session.conf.unset(name)
    original_conf = session.conf.getAll
    Warehouse(session, str(tmp_path))
    assert session.conf.getAll == original_conf
