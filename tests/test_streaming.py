"""Streaming job tests, typically run over three micro-batches with two injected failures."""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfscope.loading.feeds import REVIEW_QUARANTINE
from shelfscope.plans.loads import check_warehouse_integrity
from shelfscope.sources.folders import Folder
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming import arrivals, boards, current_rows, loads, sessions
from shelfscope.streaming.runner import Pace, deduplicate_stream, run_stream
from shelfscope.tables import PRODUCT_FEED, REVIEW, REVIEW_FEED, REVIEWER
from tests.sample_dump import LATER_TEXT, TEXT, UNLOADABLE_TEXT, write_dump
from tests.support import make_arrow_table, assert_rows, collect_rows, write_tables

DAY = date(2025, 1, 1)
NOON = datetime(2025, 1, 1, 12)
STORED_REVIEW = ("A", "C1", DAY, 5, 3, 1)


def after_noon(**offset):
    return NOON + timedelta(**offset)


def make_feed_entry(
    entry_id, asin, customer, rating=3, *, at=NOON, day=DAY, votes=(0, 0), omitted=None
):
    return (entry_id, at, asin, customer, day, rating, *votes, omitted)


def set_mtimes_in_name_order(folder):
    """Set increasing modification times on a folder's files in file name order."""
    for mtime, path in enumerate(sorted(folder.iterdir()), 1_000_000):
        os.utime(path, (mtime, mtime))
    return str(folder)


@pytest.fixture
def root(spark, tmp_path):
    return write_tables(
        tmp_path / "warehouse",
        product_group=[(1, "Book")],
        category=[(1, "Books[1]"), (2, "Maps[2]")],
        product=[("A", None, None, 1), ("B", None, None, 1)],
        product_category=[("A", 1), ("B", 1), ("B", 2)],
        reviewer=[("C1",)],
        review=[STORED_REVIEW],
    )


@pytest.fixture
def feed(spark, tmp_path):
    def write_batches(table, *batches):
        folder = tmp_path / table.name
        folder.mkdir()
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(table.ddl, rows), folder / f"{batch_index}.parquet"
            )
        return set_mtimes_in_name_order(folder)

    return write_batches


@pytest.fixture
def run_with_outages(spark, root, monkeypatch):
    """Run a stream with restarts, failing its second batch once just before commit and once just after."""
    monkeypatch.setattr(current_rows, "FOLD_AFTER", 2)
    create_text = Folder.create_text
    outages = ["before", "after"]

    def flaky_create_text(folder, name, text):
        is_second_batch = 1 in json.loads(text)["batches"].values()
        outage = outages.pop(0) if is_second_batch and outages else None
        if outage != "before":
            create_text(folder, name, text)
        if outage:
            raise OSError("made-up outage")

    def run(job, *inputs, files_per_batch=1, **options):
        def run_once():
            trigger_config = Pace(files_per_batch, state_partitions=3)
            return job(Warehouse(spark, root), *inputs, pace=trigger_config, **options)

        monkeypatch.setattr(Folder, "create_text", flaky_create_text)
        for _ in range(len(outages)):
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                run_once()
        return run_once()

    return run


def test_aqe_is_enabled_for_stateful_micro_batches(spark, root, feed):
    stream_df = Pace().read_feed(
        spark, REVIEW_FEED, feed(REVIEW_FEED, [make_feed_entry(1, "A", "C1")])
    )
    aqe_settings = []

    def record_aqe_setting(batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_stream(
        Warehouse(spark, root),
        "probe",
        deduplicate_stream(stream_df, ["asin"]),
        record_aqe_setting,
        Pace(),
    )
    assert aqe_settings == ["true"]


def test_dump_load(spark, root, tmp_path, run_with_outages):
    # The fourth file is corrupted on purpose.
    write_dump(
        tmp_path / "dumps", TEXT, UNLOADABLE_TEXT, LATER_TEXT, b"ASIN: \xff\n", TEXT
    )
    folder = set_mtimes_in_name_order(tmp_path / "dumps")
    log_df = run_with_outages(loads.stream_dump_load, folder, files_per_batch=2)
    assert collect_rows(log_df.drop("file_name", "reason")) == [
        (1, True, 4, 2, 10, 4, 5),
        (2, False, 0, 0, 0, 0, 0),
        (3, True, 1, 1, 1, 1, 1),
        (4, False, 0, 0, 0, 0, 0),
        (5, True, 0, 0, 0, 0, 0),
    ]
    assert (
        dict(collect_rows(log_df, "file_name", "reason"))["dump-4.txt"]
        == "not valid UTF-8"
    )
    assert check_warehouse_integrity(spark, root).filter("n_violations > 0").isEmpty()


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_load_log_for_dated_and_empty_files_is_independent_of_batch_size(
    spark, tmp_path, files_per_batch
):
    file_contents = {
        "2025-01-01.txt": TEXT,
        "2025-01-02.txt": "",
        "2025-01-03 b.txt": LATER_TEXT,
    }
    (tmp_path / "dumps").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "dumps" / name).write_text(text)
    warehouse = Warehouse(spark, str(tmp_path / "new"))
    folder = set_mtimes_in_name_order(tmp_path / "dumps")
    log_df = loads.stream_dump_load(warehouse, folder, Pace(files_per_batch))
    expected = list(zip([1, 2, 3], file_contents, [True] * 3, [4, 0, 1]))
    assert (
        collect_rows(log_df, "file_id", "file_name", "loaded", "n_products") == expected
    )


def test_empty_dump_files_are_logged_once_and_in_order_across_restarts(
    tmp_path, run_with_outages
):
    file_contents = {
        "a 100%.txt": "",
        "b.txt": "",
        "c.txt": TEXT,
        "d.txt": "",
        "e.txt": "",
    }
    (tmp_path / "dumps").mkdir()
    for name, text in (file_contents | {"_SUCCESS": ""}).items():
        (tmp_path / "dumps" / name).write_text(text)
    folder = set_mtimes_in_name_order(tmp_path / "dumps")
    log_df = run_with_outages(loads.stream_dump_load, folder, files_per_batch=2)
    expected = list(zip(range(100, 105), file_contents, [0, 0, 4, 0, 0]))
    assert collect_rows(log_df, "file_id", "file_name", "n_products") == expected


@pytest.mark.parametrize(
    "job", [boards.stream_top_reviewers, boards.stream_category_usefulness]
)
def test_later_batches_do_not_rescan_stored_reviews(spark, root, feed, job):
    folder = feed(REVIEW_FEED)
    trigger_config = Pace(state_partitions=2)
    initial_rows = collect_rows(job(Warehouse(spark, root), folder, trigger_config))
    # The stored reviews are corrupted on purpose, so that reading them again would fail.
    Path(root, "review.parquet").write_bytes(b"unreadable")
    pq.write_table(
        make_arrow_table(REVIEW_FEED.ddl, [make_feed_entry(1, "A", "C1")]),
        f"{folder}/0.parquet",
    )
    assert (
        len(initial_rows) == 1
        and collect_rows(job(Warehouse(spark, root), folder, trigger_config))
        == initial_rows
    )


def corrupt_data_pages(path):
    """Zero out a Parquet file's data pages so that reading more than its footer fails."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_review_append_prunes_files_by_date_and_entry_id(spark, tmp_path):
    root = write_tables(
        tmp_path / "warehouse",
        product_group=[(1, "Book")],
        product=[("A1", None, None, 1)],
        reviewer=[("C1",)],
        review=[("A1", "C1", date(2020, 1, 1), 5, 0, 0)],
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for day in (1, 2):
        entry = (
            day,
            datetime(2025, 1, day),
            "A1",
            "C1",
            date(2025, 1, day),
            5,
            0,
            0,
            None,
        )
        pq.write_table(
            make_arrow_table(REVIEW_FEED.ddl, [entry]), input_dir / f"{day}.parquet"
        )
        warehouse = Warehouse(spark, root)
        warehouse.create_missing([loads.ENTRY_LOG])
        for df in warehouse.read_all(REVIEW, loads.ENTRY_LOG):
            for uri in df.inputFiles():
                corrupt_data_pages(Path(urlparse(uri).path))
        outcomes_df = loads.stream_review_append(warehouse, str(input_dir))
        assert_rows(outcomes_df.filter(f"entry_id = {day}"), [(day, "added")])


def test_review_append(spark, root, feed, run_with_outages):
    duplicated_entry = make_feed_entry(
        2, "A", "C2", 4, votes=(None, None), omitted=["votes"]
    )
    reviews_dir = feed(
        REVIEW_FEED,
        [
            make_feed_entry(1, "A", "C2", 0),
            make_feed_entry(3, "A", "C2"),
            duplicated_entry,
            duplicated_entry,
        ],
        [
            duplicated_entry,
            make_feed_entry(4, "A", "C1"),
            make_feed_entry(5, "Z", "C9"),
            make_feed_entry(6, "B", "C3"),
        ],
        [
            make_feed_entry(7, "A", "C2"),
            make_feed_entry(8, "B", "C3"),
            make_feed_entry(9, "A", "C1"),
        ],
    )
    expected_outcomes = (
        "invalid added repeat stored unknown_product added repeat repeat stored".split()
    )
    assert_rows(
        run_with_outages(loads.stream_review_append, reviews_dir),
        enumerate(expected_outcomes, 1),
    )
    warehouse = Warehouse(spark, root)
    added_reviews = [("A", "C2", DAY, 4, 0, None), ("B", "C3", DAY, 3, 0, 0)]
    assert_rows(warehouse.read(REVIEW), [STORED_REVIEW, *added_reviews])
    assert_rows(warehouse.read(REVIEWER), [("C1",), ("C2",), ("C3",)])
    assert collect_rows(warehouse.read(REVIEW_QUARANTINE), "entry_id") == [(1,), (5,)]


def test_daily_avg_rating(spark, root, feed, run_with_outages):
    old_date = date(2015, 1, 1)
    reviews_dir = feed(
        REVIEW_FEED,
        [
            make_feed_entry(2, "A", "C1", 1),
            make_feed_entry(1, "A", "C1", 5),
            make_feed_entry(3, "B", "C1", None),
        ],
        [
            make_feed_entry(4, "A", "C2", 4),
            make_feed_entry(5, "B", "C1", 2),
            make_feed_entry(6, "A", None),
        ],
        [
            make_feed_entry(7, "A", "C2", 1),
            make_feed_entry(8, "A", "C3", 2),
            make_feed_entry(9, "A", "C1", day=old_date),
        ],
    )
    expected = [("A", DAY, 3, 3.67), ("A", old_date, 1, 3.0), ("B", DAY, 1, None)]
    assert_rows(run_with_outages(boards.stream_daily_avg_rating, reviews_dir), expected)
    published_df = spark.read.parquet(
        *Warehouse(spark, root).paths(boards.DAILY_RATINGS)
    )
    assert_rows(published_df.drop("n_rated", "rating_sum"), expected)


@pytest.mark.parametrize("spare", [0, 2])
def test_top_sellers_with_and_without_enough_spare_candidates(
    feed, run_with_outages, spare
):
    crawls_dir = feed(
        PRODUCT_FEED,
        [
            (rank, NOON, asin, None, rank, "Book")
            for rank, asin in enumerate("ABCDE", 1)
        ],
        [
            (6, after_noon(hours=1), "A", None, None, "Book"),
            (7, NOON, "B", "Moved", 2, None),
        ],
        [(8, after_noon(hours=-1), "E", "Stale", 1, "Book")],
    )
    assert collect_rows(
        run_with_outages(boards.stream_top_sellers, crawls_dir, k=2, spare=spare)
    ) == [
        ("Book", 1, "C", None, 3),
        ("Book", 2, "D", None, 4),
        ("Unknown", 1, "B", "Moved", 2),
    ]


def test_top_reviewers(feed, run_with_outages):
    reviews_dir = feed(
        REVIEW_FEED,
        [
            make_feed_entry(1, "A", "C1"),
            make_feed_entry(2, "A", "C2"),
            make_feed_entry(3, "A", "C3"),
        ],
        [make_feed_entry(4, "B", "C3"), make_feed_entry(5, "Z", "C2")],
        [make_feed_entry(6, "B", "C3"), make_feed_entry(7, "A", "C2")],
    )
    leaderboard_df = run_with_outages(boards.stream_top_reviewers, reviews_dir, k=2)
    assert collect_rows(leaderboard_df) == [("Book", 1, "C3", 2), ("Book", 2, "C1", 1)]


def test_category_usefulness(feed, run_with_outages):
    reviews_dir = feed(
        REVIEW_FEED,
        [
            make_feed_entry(1, "A", "C1", votes=(1, 1)),
            make_feed_entry(2, "B", "C1", votes=(4, None)),
        ],
        [
            make_feed_entry(3, "A", "C2", votes=(6, 1)),
            make_feed_entry(4, "A", "C3", votes=(0, 0)),
        ],
        [
            make_feed_entry(5, "A", "C2", votes=(1, 1)),
            make_feed_entry(6, "A", "C4", votes=(2, None), omitted=["helpful"]),
        ],
    )
    expected = [("Books[1]", 5, 4, 0.13), ("Maps[2]", 1, 1, None)]
    assert_rows(
        run_with_outages(boards.stream_category_usefulness, reviews_dir), expected
    )


def test_review_lateness(spark, root, feed, run_with_outages):
    late_entry = make_feed_entry(3, "A", "C3", 1, at=after_noon(days=7, hours=12))
    reviews_dir = feed(
        REVIEW_FEED,
        [make_feed_entry(1, "A", "C1", 5), make_feed_entry(2, "A", "C2", day=None)],
        [late_entry, make_feed_entry(4, None, None, 9)],
        [late_entry, make_feed_entry(5, "A", "C1", 2, at=after_noon(days=7, hours=11))],
    )
    assert_rows(
        run_with_outages(arrivals.stream_review_lateness, reviews_dir),
        [(DAY, 3, 1, 3.5)],
    )
    assert_rows(Warehouse(spark, root).read(arrivals.LATE_REVIEWS), [late_entry])


def test_late_entry_merges_two_sessions(feed, run_with_outages):
    def make_entry(entry_id, asin, minutes, customer="C1"):
        return make_feed_entry(entry_id, asin, customer, at=after_noon(minutes=minutes))

    reviews_dir = feed(
        REVIEW_FEED,
        [
            make_entry(1, "A", -200),
            make_entry(2, "A", 0),
            make_entry(3, "A", 60),
            make_entry(4, "A", 0, None),
        ],
        [make_entry(5, "B", 30), make_entry(6, None, 91), make_entry(2, "A", 0)],
        [make_entry(7, "A", -10), make_entry(8, "A", 5, "c1")],
    )
    expected = [
        ("C1", after_noon(minutes=-200), after_noon(minutes=-200), 1, 1),
        ("C1", after_noon(minutes=-10), after_noon(minutes=60), 4, 2),
        ("C1", after_noon(minutes=91), after_noon(minutes=91), 1, 0),
        ("c1", after_noon(minutes=5), after_noon(minutes=5), 1, 1),
    ]
    assert_rows(
        run_with_outages(sessions.stream_reviewer_sessions, reviews_dir), expected
    )


def test_late_crawl_releases_expired_reviews(spark, root, feed, run_with_outages):
    def make_crawl(asin, **offset):
        return (0, after_noon(**offset), asin, None, None, None)

    reviews_dir = feed(
        REVIEW_FEED,
        [
            make_feed_entry(1, "A", "C1"),
            make_feed_entry(2, "X", "C1"),
            make_feed_entry(3, "Y", "C1"),
            make_feed_entry(4, None, "C1"),
        ],
        [make_feed_entry(5, "Z", "C1"), make_feed_entry(2, "X", "C1")],
        [make_feed_entry(6, "Z", "C1", at=after_noon(days=30))],
    )
    crawls_dir = feed(
        PRODUCT_FEED,
        [make_crawl("X", hours=5), make_crawl("Y", days=20)],
        [make_crawl("Z", hours=168, seconds=1), make_crawl("X", hours=0)],
        [make_crawl("Y", hours=168)],
    )
    assert collect_rows(
        run_with_outages(
            arrivals.stream_reviews_awaiting_product, reviews_dir, crawls_dir
        )
    ) == [
        (2, "X", NOON, "ready"),
        (3, "Y", after_noon(hours=168), "waited"),
        (5, "Z", None, "expired"),
        (6, "Z", after_noon(hours=168, seconds=1), "ready"),
    ]
    assert collect_rows(
        Warehouse(spark, root).read(arrivals.EXPIRED_REVIEWS), "entry_id"
    ) == [(5,)]
