from datetime import date

import pytest

from shelfscope.ingest import audit, lenient, strict
from shelfscope.ingest.lines import CHUNK_BITS
from shelfscope.plans import dumps
from shelfscope.plans.sql import load_statements
from shelfscope.sources.scratch import materialize
from shelfscope.tables import DUMP_LINES
from tests.sample_dump import TEXT, write_dump
from tests.support import assert_matches_sql, assert_rows, frame, collect_rows

FORMAT_VARIANTS = {
    "plain": TEXT,
    "crlf": TEXT.replace("\n", "\r\n"),
    "no preamble or blank lines": TEXT[TEXT.index("Id:") :]
    .replace("\n\n", "\n")
    .rstrip(),
}


def make_dump_lines_df(spark, text):
    return frame(
        spark, DUMP_LINES, [(1, *line) for line in enumerate(text.split("\n"), 1)]
    )


@pytest.mark.parametrize("spelling", FORMAT_VARIANTS)
def test_lenient_parser(spark, spelling):
    parsed = lenient.parse(make_dump_lines_df(spark, FORMAT_VARIANTS[spelling]))
    dump = lenient.ParsedDump(materialize(parsed.entries))
    assert_rows(audit.content_counts(dump), [(4, 6, 11, 6, 3)])
    assert collect_rows(dump.products, "asin", "title", "salesrank", "group_name") == [
        ("A0", None, None, None),
        ("A1", "Tides Subtitle: A Guide", 500, "Book"),
        ("A2", "Star Pilot", -1, "Video Games"),
        ("A3", "Maps", 20, "Book"),
    ]


@pytest.mark.parametrize("spelling", FORMAT_VARIANTS)
def test_strict_parser(spark, tmp_path, spelling):
    nested_df = strict.nested_products(
        spark, write_dump(tmp_path, FORMAT_VARIANTS[spelling])
    )
    minimal_product, book, game, _ = sorted(nested_df.collect())
    assert tuple(minimal_product) == (1, 0, "A0", None, None, None, [], [], [])
    assert book.similar_asins == ["A2", "Z9"]
    assert [(review.customer_id, review.rating) for review in book.reviews] == [
        ("C1", 5),
        ("C1", 1),
        ("C2", 4),
    ]
    assert (game.group_name, game.salesrank) == ("Video", None)
    assert game.category_paths == [[("", 20), ("Arcade", 21)]]


def test_reports_reason_for_each_dropped_line(spark):
    # These lines are synthetic and intentionally malformed.
    expected_reasons = {
        "  similar: 1  A9": "no_asin",
        "ASIN: A1": None,
        "  binding: stitched": "unknown_line",
        "    2003-4-9  cutomer: C1  rating: 5  votes: -1  helpful: 0": "bad_review",
        "    2003-2-30  cutomer: C2  rating: 5  votes: 1  helpful: 0": "bad_date",
        "    0000-1-1  cutomer: C3  rating: 5  votes: 1  helpful: 0": "bad_date",
        "    * 2004-02-29 CUSTOMER:C4\trating:7 votes:99999999999999999999 helpful:1!": None,
        "": None,
        "  title: Orphan": "no_asin",
    }
    lines_df = make_dump_lines_df(spark, "\n".join(expected_reasons))
    dropped = dict(collect_rows(audit.dropped_lines(lines_df), "line_text", "reason"))
    assert dropped == {
        line: reason for line, reason in expected_reasons.items() if reason
    }
    assert_rows(
        lenient.parse(lines_df).reviews,
        [(1, 7, "A1", date(2004, 2, 29), "C4", 7, None, 1)],
    )


def test_record_spanning_multiple_chunks_is_not_split(spark, tmp_path):
    n_reviews = 2 * 2**CHUNK_BITS
    review_template = "    2003-4-9  cutomer: C{}  rating: 5  votes: 0  helpful: 0"
    review_lines = map(review_template.format, range(n_reviews))
    text = "\n".join(
        ["Id: 1", "ASIN: FIRST", "  reviews:", *review_lines, "ASIN: LAST"]
    )
    lines_df = materialize(make_dump_lines_df(spark, text))
    for parser in (lenient, strict):
        assert_rows(
            parser.parse(lines_df).reviews.groupBy("asin").count(),
            [("LAST", n_reviews)],
        )
    records_df = lenient.record_texts(spark, write_dump(tmp_path, text))
    assert collect_rows(records_df) == [(1, 1, n_reviews + 4, text)]


@pytest.mark.parametrize(
    "name",
    [
        "parse_products",
        "parse_reviews",
        "parse_category_paths",
        "dump_dropped_lines",
        "dump_count_mismatches",
        "dump_reading_differences",
    ],
)
def test_results_do_not_depend_on_chunk_boundaries(spark, folders, monkeypatch, name):
    monkeypatch.setattr("shelfscope.ingest.lines.CHUNK_BITS", 3)
    folder = folders["sample"]
    assert_matches_sql(
        getattr(dumps, name)(spark, folder), load_statements()[name], folder
    )
