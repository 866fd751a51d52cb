"""Small edge-case tests for each job, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from shelfscope.plans import analyses, dumps, loads
from tests.support import assert_rows, collect_rows, write_tables

JAN_1, JAN_30, JAN_31 = (date(2020, 1, day) for day in (1, 30, 31))
NEXT_MARCH = date(2021, 3, 5)
NOON = datetime(2025, 1, 1, 12)
HOUR = timedelta(hours=1)


def make_review_line(customer, rating, votes=0):
    return f"    2020-1-1  cutomer: {customer}  rating: {rating}  votes: {votes}  helpful: 0"


# Synthetic dump that deliberately includes wrong totals, dropped lines and out-of-range values.
DUMP = {
    1: [
        "preamble",
        "Id: 1",
        "ASIN: A",
        "  title: Atlas",
        "  group: Video Games",
        "  salesrank: 30",
        "  similar: 1  N  B  Z",
        "  categories: 2",
        "   |Top[1]|Left[2]",
        "   |Top[1]|Right[3]",
        "  reviews: total: 3",
        make_review_line("C1", 4, 4),
        make_review_line("C1", 2),
        "",
        "Id: 2",
        "ASIN: N",
        "   |Top[1]",
    ],
    2: [
        "Id: 3",
        "ASIN: B",
        "  salesrank: 2147483648",
        "  reviews:",
        make_review_line("C1", 6, 2**31),
    ],
    3: ["nothing"],
}
TABLES = {
    "product_group": [(1, "Book")],
    "category": [(1, "Top[1]"), (2, "Left[2]")],
    "product": [
        ("A", "Atlas", 30, 1),
        ("B", None, 20, 1),
        ("C", None, None, 9),
        ("D", None, 0, 9),
    ],
    "product_category": [("A", 1), ("A", 2), ("B", 1), ("C", 7)],
    "product_similar": [
        ("A", "B"),
        ("B", "A"),
        ("A", "C"),
        ("B", "C"),
        ("C", "D"),
        ("D", "D"),
    ],
    "review": [
        ("A", "C1", JAN_1, 5, 4, 1),
        ("A", "C2", JAN_30, 2, 0, 0),
        ("A", "C1", JAN_31, 2, 2, None),
        ("B", "C1", NEXT_MARCH, 3, None, None),
        ("B", "C3", NEXT_MARCH, None, 1, 1),
    ],
    "product_feed": [
        (1, NOON + 2 * HOUR, "A", "T", None, None),
        (2, NOON, "A", "Lost", 9, None),
        (3, NOON, "A", "T", 5, None),
        (4, NOON + HOUR, "A", "T", 5, "Unknown"),
        (5, NOON + 4 * HOUR, "A", "T", 5, None),
        (6, NOON + 3 * HOUR, "A", "T", 2**31, None),
    ],
    "review_feed": [
        (entry_id, NOON + hours * HOUR, asin, "C1", JAN_1, 1, 0, 0, None)
        for entry_id, hours, asin in [
            (1, -1, "A"),
            (2, 0, "A"),
            (2, 0, "A"),
            (3, 3, "A"),
            (4, 0, None),
        ]
    ],
    "dump_lines": [
        (file_id, line_no, text)
        for file_id in DUMP
        for line_no, text in enumerate(DUMP[file_id], 1)
    ],
}
EXPECTED = {
    analyses.category_leaders: [
        ("Top[1]", "sellers", 1, "B", 20),
        ("Top[1]", "sellers", 2, "A", 30),
        ("Top[1]", "reviewers", 1, "C1", 3),
        ("Top[1]", "reviewers", 2, "C2", 1),
        ("Top[1]", "reviewers", 3, "C3", 1),
        ("Left[2]", "sellers", 1, "A", 30),
        ("Left[2]", "reviewers", 1, "C1", 2),
        ("Left[2]", "reviewers", 2, "C2", 1),
    ],
    analyses.category_tree_rollup: [
        (1, 1, 2, 2, 1, 4.0),
        (2, 1, 1, 0, 1, 4.0),
        (3, 1, 1, 0, 1, 4.0),
    ],
    analyses.running_avg_rating: [
        ("A", JAN_1, 1, 5.0, 1, 5.0),
        ("A", JAN_30, 2, 3.5, 2, 3.5),
        ("A", JAN_31, 3, 3.0, 2, 2.0),
        ("B", NEXT_MARCH, 1, 3.0, 1, 3.0),
    ],
    analyses.review_rollup: [
        ("month", "Book", 2020, 1, 3, 2, 1, 3.0),
        ("month", "Book", 2021, 3, 2, 2, 1, 3.0),
        ("year", "Book", 2020, None, 3, 2, 1, 3.0),
        ("year", "Book", 2021, None, 2, 2, 1, 3.0),
        ("group", "Book", None, None, 5, 3, 2, 3.0),
        ("all", None, None, None, 5, 3, 2, 3.0),
    ],
    analyses.reviewer_cohorts: [
        (JAN_1, 0, 2, 2, 1.0),
        (JAN_1, 14, 1, 2, 0.5),
        (date(2021, 3, 1), 0, 1, 1, 1.0),
    ],
    analyses.reviewer_profiles: [
        ("C1", 3, 2, 10 / 3, 1.5, 0.125, "Book"),
        ("C2", 1, 1, 2.0, -1.5, 0.0, "Book"),
        ("C3", 1, 1, None, None, 1.0, "Book"),
    ],
    analyses.product_scorecard: [
        ("A", "Book", 30, 3, 2, 3.0, 0.125, JAN_1, JAN_31, 2, 2, 1),
        ("B", "Book", 20, 2, 2, 3.0, 0.5, NEXT_MARCH, NEXT_MARCH, 1, 2, 1),
        ("C", None, None, 0, 0, None, None, None, None, 1, 1, 2),
        ("D", None, 0, 0, 0, None, None, None, None, 0, 1, 2),
    ],
    analyses.product_history: [
        ("A", 1, "T", 5, "Unknown", NOON, NOON + 2 * HOUR),
        ("A", 2, "T", None, "Unknown", NOON + 2 * HOUR, NOON + 4 * HOUR),
        ("A", 3, "T", 5, "Unknown", NOON + 4 * HOUR, None),
    ],
    analyses.review_rank_asof: [
        (1, "A", None, None),
        (2, "A", NOON, 5),
        (3, "A", NOON + 2 * HOUR, None),
        (4, None, None, None),
    ],
    analyses.two_hop_alternatives: [
        ("A", 1, "D", 0, 2),
        ("A", 2, "B", 20, 1),
        ("B", 1, "D", 0, 2),
    ],
    analyses.link_evidence: [
        ("A", "B", True, 1, 1, 0.5),
        ("B", "A", True, 1, 1, 0.5),
        ("A", "C", False, 1, 0, 0.0),
        ("B", "C", False, 1, 0, 0.0),
        ("C", "D", False, 0, 0, 0.0),
    ],
    analyses.salesrank_review_correlation: [("Book", 2, 1.0, None)],
    dumps.validate_dump_files: [
        (1, 2, 2, 0, 0, 0, True),
        (2, 1, 1, 1, 1, 1, False),
        (3, 0, 0, 0, 0, 0, True),
    ],
    dumps.dump_count_mismatches: [
        (1, 2, "A", "similar", 1, 3),
        (1, 2, "A", "reviews", 3, 2),
    ],
    loads.dump_warehouse_diff: [
        ("product", "A", None, None, "group_name", "Book", "Video Games"),
        ("review", "A", "C1", JAN_1, "rating", "5", "4"),
        ("review", "A", "C1", JAN_1, "helpful", "1", "0"),
    ],
    loads.dump_dropped_links: [("A", "B", True), ("A", "Z", False)],
    dumps.dump_reading_differences: [
        (1, "A", "group_name", "Video Games", 1, 0),
        (1, "A", "group_name", "Video", 0, 1),
        (1, "A", "link", "B", 1, 0),
        (1, "A", "link", "Z", 1, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, folder, job):
    assert_rows(job(spark, folder), EXPECTED[job])


def test_editions_require_identical_sets_of_at_least_three_reviews(spark, tmp_path):
    shared_reviews = [("C1", JAN_1, 5), ("C2", JAN_1, None), ("C3", JAN_30, 1)]
    reviews_by_asin = {
        "B": shared_reviews,
        "A": shared_reviews,
        "MORE": [*shared_reviews, ("C4", JAN_1, 1)],
    }
    reviews_by_asin |= {"FEW": shared_reviews[:2], "FEW TOO": shared_reviews[:2]}
    reviews = [
        (asin, *review, votes, 0)
        for votes, asin in enumerate(reviews_by_asin)
        for review in reviews_by_asin[asin]
    ]
    editions_df = analyses.shared_review_editions(
        spark, write_tables(tmp_path, review=reviews)
    )
    assert_rows(editions_df, [("A", "A", 2, 3), ("B", "A", 2, 3)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (analyses.product_history, "product_history"),
        (dumps.review_log, "review_log"),
        (dumps.path_categories, "product_path_category"),
        (dumps.dump_dropped_lines, "dropped_line"),
    ],
)
def test_written_table_matches_returned_rows(spark, folder, tmp_path, job, table):
    result_df = job(spark, folder, str(tmp_path))
    written_df = spark.read.parquet(f"{tmp_path}/{table}/*")
    assert (
        collect_rows(written_df) == collect_rows(result_df, *written_df.columns) != []
    )
