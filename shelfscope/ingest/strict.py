"""Strict dump parser, which preserves category path order and feeds the flat layout.

A record runs from one `Id:` line to the next. Indentation and labels must match exactly, the count
on a `similar:` line caps its links, and reviews are only included inside a `reviews:` section.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import (
    capture,
    capture_all,
    capture_number,
    matches,
    strip,
    words,
)
from shelfscope.ingest.lines import (
    CONTENT_KINDS,
    RECORD_KEY,
    classify_lines,
    is_kind,
    last_line,
    last_line_in_record,
    line_chunk,
    select_lines_by_kind,
    record_window,
    assign_lines_to_records,
    aggregate_record_fragments,
    parse_review_fields,
    review_rows,
    parse_review_line,
    pad_missing_chunks,
)
from shelfscope.ingest.records import read_records
from shelfscope.operators.running import FRAME_BEFORE_CURRENT_ROW, with_row_number
from shelfscope.tables import DUMP_ORDER


class LineSyntax(NamedTuple):
    """Syntax of a line kind: a required substring, and a regex that captures the value."""

    label: str
    pattern: str


# Dump format. "cutomer" is a typo in the data; a CRLF's CR is not a separator after "title:".
LINE_SYNTAX = {
    "id": LineSyntax("Id:", r"^Id:(?:\s*([0-9]+)\s*\z)?"),
    "asin": LineSyntax("ASIN:", r"^ASIN:\s+(\S+)"),
    "title": LineSyntax("title:", r"^\s{2}title:(?!\r\z)\s(.*)"),
    "group": LineSyntax("group:", r"^\s{2}group:\s+([\p{L}0-9_]+)"),
    "salesrank": LineSyntax("salesrank:", r"^\s{2}salesrank:\s+([0-9]+|NA)"),
    "similar": LineSyntax("similar:", r"^\s{2}similar:\s+([0-9]+)\s"),
    "categories": LineSyntax("categories:", r"^\s{2}categories:\s+[0-9]"),
    "path": LineSyntax("|", r"^\s{3}\|.*\[[0-9]+\]"),
    "reviews": LineSyntax("reviews:", r"^\s{2}reviews:"),
    "review": LineSyntax("cutomer:", r"^\s{4}[0-9]"),
}
REVIEW_LINE_PATTERN = (
    r"\s{4}([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s+cutomer:\s+(\S+)"
    r"\s+rating:\s+([0-9])\s+votes:\s+([0-9]+)\s+helpful:\s+([0-9]+)"
)
CATEGORY_NODE_PATTERN = r"\|([^|]*?)\[([0-9]+)\]"

FIELDS = ("id", "asin", "title", "group", "salesrank")
SECTIONS = ("categories", "reviews")
PATH_TYPE = "array<struct<label: string, node_id: bigint>>"
PRODUCT_FIELDS = ("product_id", "title", "group_name", "salesrank")


def classify(lines: DataFrame) -> DataFrame:
    """Classify lines by the kinds defined in LINE_SYNTAX."""
    text = F.col("line_text")

    def matches_kind(kind: str) -> Column:
        """Match a line kind. Most lines are reviews; two cheap checks skip the other regexes."""
        label, pattern = LINE_SYNTAX[kind]
        has_valid_indent = F.lit(True) if kind == "review" else ~text.startswith("    ")
        return has_valid_indent & text.contains(label) & matches(text, pattern)

    return classify_lines(
        lines, {kind: matches_kind(kind) for kind in LINE_SYNTAX}, REVIEW_LINE_PATTERN
    )


def _review_section_marker() -> Column:
    """Return true for lines that start a reviews section, false for those that end one."""
    return F.when(is_kind("id", *SECTIONS), is_kind("reviews"))


def _parse_fields(get_last_line: Callable[[str], Column]) -> list[Column]:
    """Parse a record's fields from its last line of each kind."""

    def extract_value(kind: str) -> Column:
        return capture(get_last_line(kind), LINE_SYNTAX[kind].pattern)

    return [
        extract_value("id").try_cast("bigint").alias("product_id"),
        extract_value("asin").alias("asin"),
        strip(extract_value("title")).alias("title"),
        extract_value("group").alias("group_name"),
        extract_value("salesrank").try_cast("bigint").alias("salesrank"),
    ]


def _links(text: Column) -> Column:
    n_links = F.least(
        capture_number(text, LINE_SYNTAX["similar"].pattern), F.length(text)
    ).cast("int")
    return F.slice(words(text), 3, n_links)


def _path(text: Column) -> Column:
    return F.arrays_zip(
        capture_all(text, CATEGORY_NODE_PATTERN, 1),
        capture_all(text, CATEGORY_NODE_PATTERN, 2),
    ).try_cast(PATH_TYPE)


def _parse_content() -> list[Column]:
    """Parse a content line into `links`, `path` or `review`."""
    return [
        F.when(is_kind("similar"), _links(F.col("text"))).alias("links"),
        F.when(is_kind("path"), _path(F.col("text"))).alias("path"),
        F.when(F.col("in_reviews"), parse_review_line()).alias("review"),
    ]


def _build_record_fragments(headers: DataFrame) -> DataFrame:
    """Build record fragments with the record's fields and each one's initial `in_reviews` state."""
    fragments = aggregate_record_fragments(
        headers,
        is_kind("id"),
        in_reviews=F.max_by(
            is_kind("reviews"), F.when(is_kind(*SECTIONS), F.col("line_no"))
        ),
        **{kind: last_line(kind) for kind in FIELDS},
    )
    preceding_window = record_window().rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    record_columns = {kind: last_line_in_record(kind) for kind in FIELDS}
    record_columns["in_reviews"] = F.coalesce(
        F.last("in_reviews", True).over(preceding_window), F.lit(False)
    )
    return (
        fragments.filter(F.isnotnull("record_start"))
        .withColumns(record_columns)
        .select(*RECORD_KEY, "chunk", "is_first", "in_reviews", *_parse_fields(F.col))
    )


def product_records(lines: DataFrame) -> DataFrame:
    """Return (file_id, record_start, asin) and PRODUCT_FIELDS for each record with an ASIN."""
    fragments = _build_record_fragments(select_lines_by_kind(classify(lines), FIELDS))
    products = fragments.filter(F.col("is_first") & F.isnotnull("asin"))
    return products.drop("chunk", "is_first", "in_reviews")


@dataclass(frozen=True)
class ParsedDump:
    """Parsed contents of a dump, including duplicates. Each row has its position in the dump."""

    entries: DataFrame

    @property
    def products(self) -> DataFrame:
        return self.entries.filter(is_kind("record")).select(
            *RECORD_KEY, "asin", "product.*"
        )

    @property
    def links(self) -> DataFrame:
        similar_lines = self.entries.filter(is_kind("similar"))
        return similar_lines.select(
            *DUMP_ORDER, "asin", F.explode("links").alias("similar_asin")
        )

    @property
    def paths(self) -> DataFrame:
        """One row per category path, as an array of (label, node_id) from root to leaf."""
        return self.entries.filter(is_kind("path")).select(
            *RECORD_KEY, "line_no", "asin", "path"
        )

    @property
    def reviews(self) -> DataFrame:
        return review_rows(self.entries.filter(is_kind("review")))


def parse(lines: DataFrame, content: Sequence[str] = CONTENT_KINDS) -> ParsedDump:
    """Parse (file_id, line_no, line_text) rows into products and the selected content kinds."""
    return parse_classified(classify(lines), content)


def parse_classified(
    lines: DataFrame, content: Sequence[str] = CONTENT_KINDS
) -> ParsedDump:
    """Like `parse`, for lines already processed by `classify`."""
    sections = SECTIONS if "review" in content else ()
    selected_lines = select_lines_by_kind(lines, [*content, *sections]).withColumn(
        "in_reviews", _review_section_marker()
    )
    fragments = _build_record_fragments(
        pad_missing_chunks(select_lines_by_kind(lines, [*FIELDS, *sections]), lines)
    ).select(
        *RECORD_KEY,
        "chunk",
        "is_first",
        "in_reviews",
        F.struct("record_start", "asin").alias("record"),
        F.struct(*PRODUCT_FIELDS).alias("product"),
    )
    entries = assign_lines_to_records(selected_lines, fragments, "in_reviews").select(
        *DUMP_ORDER, "kind", "record.*", "product", *_parse_content()
    )
    return ParsedDump(entries.filter(F.isnotnull("asin") & ~is_kind(*SECTIONS)))


def _parse_record_lists(pieces: DataFrame) -> DataFrame:
    """Parse each fragment's lists of lines. An entry is either a review line or a section name."""

    def parse_entry(text: Column) -> Column:
        section_marker = F.when(text.isin(*SECTIONS), text == "reviews").alias(
            "in_reviews"
        )
        return F.struct(section_marker, parse_review_fields(text).alias("review"))

    parsers = {"similar": _links, "path": _path, "entries": parse_entry}
    return pieces.withColumns(
        {name: F.transform(name, parsers[name]) for name in parsers}
    )


def _reviews_in_sections(entries: Column) -> Column:
    """Extract a record's reviews that lie between a `reviews:` line and the next section."""
    marker_positions = F.transform(
        entries, lambda entry, index: F.when(entry["in_reviews"].isNotNull(), index + 1)
    )
    section_starts = F.array_compact(marker_positions)

    def get_section_reviews(start: Column, end: Column) -> Column:
        length = F.coalesce(end, F.size(entries) + 1) - start - 1
        is_review_section = F.element_at(entries, start)["in_reviews"]
        return F.slice(
            entries, start + 1, F.when(is_review_section, length).otherwise(0)
        )["review"]

    reviews_by_section = F.zip_with(
        section_starts, F.slice(section_starts, 2, F.size(entries)), get_section_reviews
    )
    return F.array_compact(F.flatten(reviews_by_section))


def nested_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dump folder as one row per product record, with lists of links, paths and reviews.

    Lines are parsed in the tasks that read them, even when a record spans multiple splits.
    """
    kinds = (*FIELDS, "similar", "path")
    items = {kind: F.when(is_kind(kind), F.col("line_text")) for kind in kinds}
    entry = F.when(is_kind("review"), F.col("content")).when(
        is_kind(*SECTIONS), F.col("kind")
    )
    items["entries"] = entry
    return (
        read_records(spark, folder, is_kind("id"), items, classify, _parse_record_lists)
        .filter((F.size("id") > 0) & (F.size("asin") > 0))
        .select(
            "file_id",
            *_parse_fields(lambda kind: F.try_element_at(kind, F.lit(-1))),
            F.flatten("similar").alias("similar_asins"),
            F.col("path").alias("category_paths"),
            _reviews_in_sections(F.col("entries")).alias("reviews"),
        )
    )


def path_nodes(paths: DataFrame) -> DataFrame:
    """Return (file_id, asin, path_no, depth, label, node_id) per node, with 0-based positions."""
    numbered_paths = with_row_number(
        paths, "nth", groups=RECORD_KEY, chunk=line_chunk(), order=["line_no"]
    )
    path_no = (F.col("nth") - 1).cast("int").alias("path_no")
    nodes = numbered_paths.select(
        "file_id", "asin", path_no, F.posexplode("path").alias("depth", "node")
    )
    return nodes.select("file_id", "asin", "path_no", "depth", "node.*")


def path_edges(paths: DataFrame) -> DataFrame:
    """Return (asin, node_id, child_id) per node with an ID; child_id is null at a path's end."""
    node_ids = paths.select("asin", F.array_compact("path.node_id").alias("ids"))
    nodes = node_ids.select(
        "asin", "ids", F.posexplode("ids").alias("depth", "node_id")
    )
    return nodes.select(
        "asin", "node_id", F.get("ids", F.col("depth") + 1).alias("child_id")
    )
