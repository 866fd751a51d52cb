"""Helpers shared by the strict and lenient parsers: record assignment and review line parsing.

A record is keyed by (file_id, record_start), where record_start is the number of its first line.
Both parsers make two passes and need no join. The first pass derives the records from their few,
short header lines. The second shuffles the bulk of the dump (reviews, paths and links) once to
co-locate it with those records. Lines remain separate rows throughout, so neither a very large file
nor a very large record ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfscope.functions.rules import first_matching_case
from shelfscope.functions.text import UNICODE_REGEX_FLAGS
from shelfscope.operators.joins import union_all
from shelfscope.operators.running import FRAME_THROUGH_CURRENT_ROW
from shelfscope.tables import DUMP_ORDER, REVIEW_VALUES

RECORD_KEY = ("file_id", "record_start")
CHUNK_BITS = 14

# Line kinds that hold a record's links, categories and reviews.
CONTENT_KINDS = ("similar", "path", "review")


def line_chunk(line_no: str = "line_no") -> Column:
    """Return the index of the 16,384-line chunk containing a line, the unit of parallelism."""
    return F.shiftright(line_no, CHUNK_BITS)


def classify_lines(
    lines: DataFrame, conditions: Mapping[str, Column], review_pattern: str
) -> DataFrame:
    """Add each line's `kind`, and its text as `header` or `content`; all null if no kind matches.

    The two are separate columns so that, once materialized, each pass reads only the one it needs.
    A review is reduced to the five fields captured by the pattern. They contain no whitespace, so
    they are joined with spaces. If the pattern does not match, all five are empty.
    """
    text = F.col("line_text")
    review_fields = F.regexp_replace(
        text, f"{UNICODE_REGEX_FLAGS}^(?:{review_pattern})?.*", "$1 $2 $3 $4 $5"
    )
    return lines.withColumn("kind", first_matching_case(conditions)).withColumns(
        {
            "header": F.when(~is_kind(*CONTENT_KINDS), text),
            "content": F.when(is_kind("review"), review_fields).when(
                is_kind(*CONTENT_KINDS), text
            ),
        }
    )


def select_lines_by_kind(
    lines: DataFrame, kinds: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select (file_id, line_no, chunk, kind, text) and `extra_columns` for lines of these kinds."""
    text = F.coalesce(
        *sorted({"content" if kind in CONTENT_KINDS else "header" for kind in kinds})
    )
    return lines.filter(is_kind(*kinds)).select(
        *DUMP_ORDER,
        line_chunk().alias("chunk"),
        "kind",
        text.alias("text"),
        *extra_columns,
    )


def pad_missing_chunks(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a placeholder row per chunk of `lines`, as a chunk inside a long record has no header."""
    return union_all(
        [headers, lines.select("file_id", line_chunk().alias("chunk")).distinct()]
    )


def record_window() -> WindowSpec:
    """Return a window over one record's rows from `aggregate_record_fragments`, in chunk order."""
    return Window.partitionBy("file_id", "lane", "record_start").orderBy("chunk")


def full_record_window() -> WindowSpec:
    """Return `record_window` with an unbounded frame covering all of the record's fragments."""
    return record_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def aggregate_record_fragments(
    headers: DataFrame, is_record_start: Column, **aggregations: Column
) -> DataFrame:
    """Return one row per record and chunk, with `aggregations` of its header lines and `is_first`.

    `record_start` is null before a file's first record start. Only the first and last fragments of
    a chunk can belong to a record that crosses a chunk boundary. These share their file's null
    `lane` (a partition key), while interior fragments stay in a separate lane per chunk.
    """
    chunk_window = Window.partitionBy("file_id", "chunk")
    lane_window = (
        Window.partitionBy("file_id", "lane")
        .orderBy("chunk", "opened")
        .rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
    )
    running_window = chunk_window.orderBy("line_no").rowsBetween(
        *FRAME_THROUGH_CURRENT_ROW
    )
    return (
        headers.withColumn(
            "opened",
            F.max(F.when(is_record_start, F.col("line_no"))).over(running_window),
        )
        .groupBy("file_id", "chunk", "opened")
        .agg(*(aggregation.alias(name) for name, aggregation in aggregations.items()))
        .withColumn(
            "lane",
            F.when(
                F.col("opened") < F.max("opened").over(chunk_window), F.col("chunk")
            ),
        )
        .withColumn("record_start", F.max("opened").over(lane_window))
        .withColumn("is_first", F.row_number().over(record_window()) == 1)
    )


def assign_lines_to_records(
    lines: DataFrame, fragments: DataFrame, *fill_columns: str
) -> DataFrame:
    """Attach each fragment's `record` struct to its lines, and forward-fill `fill_columns`.

    The first fragment of each record is kept in the result as a row of kind `record`. The result
    is partitioned by `file_id` and `chunk`.
    """
    fragment_starts = fragments.withColumnRenamed("record_start", "line_no").withColumn(
        "kind", F.lit("record")
    )
    chunk_window = Window.partitionBy("file_id", "chunk").orderBy(
        "line_no", F.desc("is_first")
    )
    running_window = chunk_window.rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
    return (
        union_all([fragment_starts, lines])
        .withColumns(
            {
                name: F.last(name, True).over(running_window)
                for name in ("record", *fill_columns)
            }
        )
        .filter(F.coalesce("is_first", F.lit(True)))
        .drop("is_first")
    )


def is_kind(*kinds: str) -> Column:
    """Check whether a row's `kind` is one of `kinds`."""
    return F.col("kind").isin(*kinds)


def last_line(kind: str) -> Column:
    """Return an aggregate expression for the text of the group's last line of the given kind."""
    return F.max_by("text", F.when(is_kind(kind), F.col("line_no")))


def last_line_in_record(kind: str) -> Column:
    """Return a record's last line of a kind, given each fragment's `last_line` in that column."""
    return F.last(kind, True).over(full_record_window())


def parse_review_fields(fields: Column) -> Column:
    """Parse the five fields from `classify_lines` into a review; null if the date is invalid."""
    date_text, customer_id, *numeric_fields = (
        F.substring_index(F.substring_index(fields, " ", position), " ", -1)
        for position in range(1, 6)
    )
    review_date = date_text.try_cast("date")
    review = F.struct(
        review_date.alias("review_date"),
        customer_id.alias("customer_id"),
        *(
            field.try_cast("bigint").alias(name)
            for field, name in zip(numeric_fields, REVIEW_VALUES)
        ),
    )
    return F.when(F.year(review_date) >= date.min.year, review)


def parse_review_line() -> Column:
    """Parse a classified review line; null for any other kind of line."""
    return F.when(is_kind("review"), parse_review_fields(F.col("text"))).alias("review")


def review_rows(entries: DataFrame) -> DataFrame:
    """Return (file_id, line_no, asin, review_date, customer_id, rating, votes, helpful) rows."""
    reviews = entries.select(*DUMP_ORDER, "asin", "review.*")
    return reviews.filter(F.isnotnull("review_date"))
