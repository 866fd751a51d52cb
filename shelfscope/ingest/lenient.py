"""Lenient dump parser, used by the warehouse load.

A record is a run of non-empty lines; a line starting with `Id:` also starts a new record. A record
with an ASIN is a product. Its last title, group and salesrank lines take precedence, and its links,
categories and reviews are only included after its first ASIN line. Totals declared in the dump are
ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import (
    capture_number,
    strip,
    strip_left,
    strip_right,
    words,
)
from shelfscope.ingest.lines import (
    CONTENT_KINDS,
    RECORD_KEY,
    classify_lines,
    is_kind,
    last_line,
    last_line_in_record,
    select_lines_by_kind,
    assign_lines_to_records,
    aggregate_record_fragments,
    review_rows,
    parse_review_line,
    full_record_window,
    pad_missing_chunks,
)
from shelfscope.ingest.records import read_records
from shelfscope.tables import DUMP_ORDER

# Dump format: the prefix of each line kind and the review pattern. "cutomer" is a typo in the data.
LINE_PREFIXES = {
    "id": "Id:",
    "asin": "ASIN:",
    "title": "  title:",
    "group": "  group:",
    "salesrank": "  salesrank:",
    "similar": "  similar:",
    "categories": "  categories:",
    "reviews": "  reviews:",
}
REVIEW_INDENT = "    "
REVIEW_LINE_PATTERN = (
    r"(?i).*?([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s+(?:cutomer|customer):\s*(\S+)"
    r"\s+rating:\s*([0-9]+)\s+votes:\s*([0-9]+)\s+helpful:\s*([0-9]+)"
)

FIELDS = ("asin", "title", "group", "salesrank")
RECORD_START_KINDS = ("id", "empty")


def is_line_kind(kind: str) -> Column:
    """Check whether `line_text` is of `kind`: `empty`, `path`, `review` or a LINE_PREFIXES key."""
    text = F.col("line_text")
    if kind in LINE_PREFIXES:
        return text.startswith(LINE_PREFIXES[kind])
    if kind == "review":
        return (
            text.startswith(REVIEW_INDENT)
            & ~is_line_kind("path")
            & ~is_line_kind("empty")
        )
    # The first check in each pair is redundant, but short-circuits the trim for most lines.
    if kind == "path":
        return text.contains("|") & strip_left(text).startswith("|")
    return ~text.contains(":") & (strip_left(text) == "")


def classify(lines: DataFrame) -> DataFrame:
    """Classify each line as one of the kinds supported by `is_line_kind`, or as `unknown`."""
    conditions = {
        kind: is_line_kind(kind) for kind in ("review", "path", *LINE_PREFIXES, "empty")
    }
    return classify_lines(
        lines, {**conditions, "unknown": F.isnotnull("line_text")}, REVIEW_LINE_PATTERN
    )


def _build_record_fragments(headers: DataFrame) -> DataFrame:
    """Build record fragments with `record` and `product` structs. Only products have an ASIN."""

    def extract_value(kind: str) -> Column:
        return strip(F.substr(F.col(kind), F.lit(len(LINE_PREFIXES[kind]) + 1)))

    fragments = aggregate_record_fragments(
        headers,
        is_kind(*RECORD_START_KINDS),
        asin_line=F.min(F.when(is_kind("asin"), F.col("line_no"))),
        **{kind: last_line(kind) for kind in FIELDS},
    )
    record_columns = {kind: last_line_in_record(kind) for kind in FIELDS}
    record_columns["asin_line"] = F.min("asin_line").over(full_record_window())
    record = F.struct(
        "record_start",
        F.nullif(extract_value("asin"), F.lit("")).alias("asin"),
        "asin_line",
    )
    product = F.struct(
        extract_value("title").alias("title"),
        capture_number(extract_value("salesrank"), r"^([+-]?[0-9]+)\z").alias(
            "salesrank"
        ),
        extract_value("group").alias("group_name"),
    )
    return (
        fragments.withColumns(record_columns)
        .fillna({"record_start": -1})
        .select(
            *RECORD_KEY,
            "chunk",
            "is_first",
            record.alias("record"),
            product.alias("product"),
        )
    )


def build_fragments_for_all_chunks(lines: DataFrame) -> DataFrame:
    """Build record fragments for every chunk of classified lines, for `assign_lines_to_records`."""
    return _build_record_fragments(
        pad_missing_chunks(
            select_lines_by_kind(lines, [*RECORD_START_KINDS, *FIELDS]), lines
        )
    )


def product_records(lines: DataFrame) -> DataFrame:
    """Return (file_id, asin, title, salesrank, group_name) for each product record."""
    fragments = _build_record_fragments(
        select_lines_by_kind(classify(lines), [*RECORD_START_KINDS, *FIELDS])
    )
    products = fragments.filter(F.col("is_first") & F.isnotnull("record.asin"))
    return products.select("file_id", "record.asin", "product.*")


def parse_lines(lines: DataFrame, kinds: Sequence[str], *kept: str) -> DataFrame:
    """Parse classified lines of the given kinds, attach their `record`, and add a row per record.

    Each row holds a `product`, `links`, `tokens` or a `review`. `counts` is true for a product row
    and for the product's lines after its first ASIN line.
    """
    text = F.col("text")
    fragments = build_fragments_for_all_chunks(lines)
    has_valid_position = is_kind("record") | (
        F.col("line_no") > F.col("record.asin_line")
    )
    return assign_lines_to_records(
        select_lines_by_kind(lines, kinds, *kept), fragments
    ).select(
        "*",
        "record.asin",
        (F.isnotnull("record.asin") & has_valid_position).alias("counts"),
        F.when(is_kind("similar"), F.slice(words(text), 3, F.length(text))).alias(
            "links"
        ),
        F.when(is_kind("path"), F.array_remove(F.split(strip(text), r"\|"), "")).alias(
            "tokens"
        ),
        parse_review_line(),
    )


@dataclass(frozen=True)
class ParsedDump:
    """Parsed contents of a dump, including duplicates. Each row has its file_id and line_no."""

    entries: DataFrame

    @property
    def products(self) -> DataFrame:
        return self.entries.filter(F.isnotnull("product")).select(
            *DUMP_ORDER, "asin", "product.*"
        )

    @property
    def links(self) -> DataFrame:
        return self.entries.select(
            *DUMP_ORDER, "asin", F.explode("links").alias("similar_asin")
        )

    @property
    def tokens(self) -> DataFrame:
        return self.entries.select(
            *DUMP_ORDER, "asin", F.explode("tokens").alias("token")
        )

    @property
    def reviews(self) -> DataFrame:
        return review_rows(self.entries)


def parse(lines: DataFrame, content: Sequence[str] = CONTENT_KINDS) -> ParsedDump:
    """Parse (file_id, line_no, line_text) rows into products and the selected content kinds."""
    return parse_classified(classify(lines), content)


def parse_classified(
    lines: DataFrame, content: Sequence[str] = CONTENT_KINDS
) -> ParsedDump:
    """Like `parse`, for lines already processed by `classify`."""
    entries = parse_lines(lines, content).filter("counts")
    return ParsedDump(
        entries.select(*DUMP_ORDER, "asin", "product", "links", "tokens", "review")
    )


def record_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file_id, record_no, n_lines, record_text) for every record in a dump folder.

    Non-product records are included. Trailing whitespace is stripped from each line, and
    `record_no` starts at 1 in each file.
    """
    text = F.nullif(strip_right(F.col("line_text")), F.lit(""))
    records = read_records(
        spark, folder, is_line_kind("id") | is_line_kind("empty"), {"lines": text}
    )
    return records.select(
        "file_id",
        "record_no",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.array_join("lines", "\n").alias("record_text"),
    )
