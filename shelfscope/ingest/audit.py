"""Data quality checks on dumps: content counts, and what a load would reject or silently drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.rules import (
    is_invalid_rating,
    exceeds_int_range,
    first_matching_case,
)
from shelfscope.functions.text import capture_number, matches
from shelfscope.ingest import lenient, strict
from shelfscope.ingest.lines import CONTENT_KINDS, is_kind, line_chunk
from shelfscope.operators.joins import union_all
from shelfscope.operators.running import with_row_number
from shelfscope.sources.scratch import materialize
from shelfscope.tables import DUMP_ORDER, PRODUCT_VALUES

# Patterns that capture the declared item count from each section header of a record.
DECLARED_TOTAL_PATTERNS = {
    "similar": r"^  similar:\s*([0-9]*)",
    "categories": r"^  categories:\s*([0-9]*)",
    "reviews": r"^  reviews:\s*total:\s*([0-9]*)",
}

REFUSAL_REASONS = {
    "n_bad_ratings": "a rating outside 1-5",
    "n_bad_counts": "votes or helpful beyond 32 bits",
    "n_bad_ranks": "a salesrank beyond 32 bits",
}


def _total_size(array_col: Column) -> Column:
    return F.coalesce(F.sum(F.array_size(array_col)), F.lit(0))


def content_counts(dump: lenient.ParsedDump) -> DataFrame:
    """Count products, links, tokens and reviews before deduplication, and distinct customers."""
    return dump.entries.agg(
        F.count("product").alias("n_products"),
        _total_size(F.col("links")).alias("n_links"),
        _total_size(F.col("tokens")).alias("n_tokens"),
        F.count("review").alias("n_reviews"),
        F.count_distinct("review.customer_id").alias("n_customers"),
    )


def _validation_checks() -> dict[str, Column]:
    """Return the conditions that flag parsed entries violating the table constraints."""
    return {
        "n_bad_ratings": is_invalid_rating("review.rating"),
        "n_bad_counts": exceeds_int_range("review.votes", "review.helpful"),
        "n_bad_ranks": exceeds_int_range("product.salesrank"),
    }


def refusal_reason() -> Column:
    """Return the reason a parsed entry causes its whole file to be rejected, or null if none."""
    return first_matching_case(
        {REFUSAL_REASONS[name]: check for name, check in _validation_checks().items()}
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's product, review and violation counts, and whether it is loadable."""
    checks = _validation_checks()
    counts = (
        lenient.parse(lines, ["review"])
        .entries.groupBy("file_id")
        .agg(
            F.count("product").alias("n_products"),
            F.count("review").alias("n_reviews"),
            *(F.count_if(check).alias(name) for name, check in checks.items()),
        )
    )
    files = lines.select("file_id").distinct().join(counts, "file_id", "left")
    return files.fillna(0).withColumn("loadable", F.greatest(*checks) == 0)


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the content lines that a load would drop, each with the first matching reason."""
    kinds = [*CONTENT_KINDS, "title", "group", "salesrank", "unknown"]
    reasons = {
        "unknown_line": is_kind("unknown"),
        "bad_review": is_kind("review") & (F.trim("text") == ""),
        "bad_date": is_kind("review") & F.isnull("review"),
        "no_asin": F.isnull("asin") | (is_kind(*CONTENT_KINDS) & ~F.col("counts")),
    }
    return (
        lenient.parse_lines(lenient.classify(lines), kinds, "line_text")
        .filter(~is_kind("record"))
        .select(*DUMP_ORDER, first_matching_case(reasons).alias("reason"), "line_text")
        .filter(F.isnotnull("reason"))
    )


def count_mismatches(lines: DataFrame) -> DataFrame:
    """Return the product record sections whose actual item count differs from the declared one."""
    is_counted, text = F.col("counts"), F.col("text")
    actual_counts = {
        "similar": _total_size(F.when(is_counted, F.col("links"))),
        "categories": F.count_if(is_counted & is_kind("path")),
        "reviews": F.count_if(is_counted & F.isnotnull("review")),
    }

    def build_section_counts(section: str) -> Column:
        is_header = is_kind(section) & matches(text, DECLARED_TOTAL_PATTERNS[section])
        declared_total = F.when(
            is_header, capture_number(text, DECLARED_TOTAL_PATTERNS[section])
        )
        return F.struct(
            F.lit(section).alias("section"),
            F.max_by(declared_total, F.when(is_header, F.col("line_no"))).alias(
                "n_declared"
            ),
            actual_counts[section].alias("n_found"),
        )

    records = materialize(
        lenient.parse_lines(
            lenient.classify(lines),
            ["path", "review", *lenient.LINE_PREFIXES, "unknown"],
        )
        .filter(~is_kind("record"))
        .groupBy("file_id", "record.record_start", "asin")
        .agg(
            F.array(*map(build_section_counts, DECLARED_TOTAL_PATTERNS)).alias(
                "sections"
            )
        )
    )
    chunk = line_chunk("record_start")
    return (
        with_row_number(
            records,
            "record_no",
            groups=["file_id"],
            chunk=chunk,
            order=["record_start"],
        )
        .filter(F.isnotnull("asin"))
        .select("file_id", "record_no", "asin", F.inline("sections"))
        .filter(F.col("n_declared") != F.col("n_found"))
    )


def reading_differences(lines: DataFrame) -> DataFrame:
    """Return the fields, links and reviews that the lenient and strict parsers count differently.

    The result has one row per (file_id, asin, part, value), with each parser's occurrence count.
    Category paths are not compared because the parsers represent them differently.
    """
    review_key = F.concat_ws(" ", "review_date", "customer_id")
    item_dfs = []
    for count_col, parser in {"n_lenient": lenient, "n_strict": strict}.items():
        dump = parser.ParsedDump(
            materialize(parser.parse(lines, ["similar", "review"]).entries)
        )
        parts = [
            *((name, dump.products, F.col(name)) for name in PRODUCT_VALUES),
            ("link", dump.links, F.col("similar_asin")),
            ("review", dump.reviews, review_key),
        ]
        for part, df, value in parts:
            items = df.select(
                "file_id", "asin", F.lit(part), value.cast("string"), F.lit(1)
            )
            item_dfs.append(items.toDF("file_id", "asin", "part", "value", count_col))
    return (
        union_all(item_dfs)
        .groupBy("file_id", "asin", "part", "value")
        .agg(
            F.count("n_lenient").alias("n_lenient"),
            F.count("n_strict").alias("n_strict"),
        )
        .filter(F.col("n_lenient") != F.col("n_strict"))
    )
