"""Redact deleted products and customers from text dumps so that later loads cannot restore them.

A product request removes every line of that product's records, as defined by the lenient parser. A
customer request removes every indented line with that customer's ID after a customer label, whether
or not it is a valid review. Everything else is preserved: empty lines, line endings, declared
totals, and links to erased products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import capture_all, matches
from shelfscope.ingest import lenient
from shelfscope.ingest.lines import RECORD_KEY, line_chunk, assign_lines_to_records
from shelfscope.operators.joins import semi_join, union_all
from shelfscope.sources.dump_files import list_dump_file_names, read_dump_folder
from shelfscope.sources.dump_writer import write_dump_folder
from shelfscope.sources.scratch import materialize, scratch_scope
from shelfscope.tables import DUMP_ORDER

# Captures the token after a customer label. The lookahead lets a label inside that token match too.
CUSTOMER_ID_PATTERN = r"(?i)(?:cutomer|customer):(?=\s*(\S+))"


def _get_requested_keys(requests: DataFrame, kind: str, column: str) -> DataFrame:
    """Return distinct keys of a kind, materialized so Spark broadcasts them exactly when small."""
    matching_requests = requests.filter(
        (F.col("target_kind") == kind) & F.isnotnull("target_key")
    )
    return materialize(
        matching_requests.select(F.col("target_key").alias(column)).distinct()
    )


def _record_erasure_markers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one marker per record fragment, flagging whether the record is erased."""
    fragments = lenient.build_fragments_for_all_chunks(lenient.classify(lines))
    record = F.struct(F.isnotnull("asin").alias("is_erased")).alias("record")
    joined = fragments.join(products, F.col("record.asin") == F.col("asin"), "left")
    return joined.select(*RECORD_KEY, "chunk", "is_first", record)


def _line_erasure_markers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return marker rows that sort just before each line mentioning one of the customers."""
    text = F.col("line_text")
    customer_id = F.explode(capture_all(text, CUSTOMER_ID_PATTERN, 1)).alias(
        "customer_id"
    )
    mentions = lines.filter(matches(text, r"^\s")).select(*DUMP_ORDER, customer_id)
    return semi_join(mentions, customers, ["customer_id"]).select(
        "file_id",
        F.col("line_no").alias("record_start"),
        line_chunk().alias("chunk"),
        F.lit(False).alias("is_first"),
        F.col("line_no").alias("erased_line"),
    )


def _redact_lines_by_chunk(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the lines that remain after redaction, including their `chunk` partition key."""
    products = _get_requested_keys(requests, "product", "asin")
    customers = _get_requested_keys(requests, "customer", "customer_id")
    markers = union_all(
        [
            _record_erasure_markers(lines, products),
            _line_erasure_markers(lines, customers),
        ]
    )
    marked_lines = assign_lines_to_records(
        lines.withColumn("chunk", line_chunk()), markers, "erased_line"
    )
    in_erased_record = F.col("record.is_erased") & ~lenient.is_line_kind("empty")
    is_erased = in_erased_record | F.col("erased_line").eqNullSafe(F.col("line_no"))
    return marked_lines.filter(F.isnotnull("line_text") & ~is_erased)


def redact_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop the (file_id, line_no, line_text) rows that a request erases, preserving line numbers.

    Requests with another kind or a null key are ignored. Only small marker rows are joined with the
    requests; the text is shuffled once, by chunk, regardless of record size or customer skew.
    """
    return _redact_lines_by_chunk(lines, requests).select(*DUMP_ORDER, "line_text")


def redact_dump_folder(
    spark: SparkSession, dump_dir: str, requests: DataFrame, output_dir: str
) -> None:
    """Write a redacted copy of each file in `dump_dir` to `output_dir` under the same name.

    Files that a load would reject are also redacted. The temporary copy of the text is deleted
    when the job ends. Raises DumpReadError or DumpWriteError.
    """
    with scratch_scope(spark):
        dump = read_dump_folder(spark, dump_dir)
        empty_files = set(list_dump_file_names(spark, dump_dir)).difference(
            dump.names.values()
        )
        write_dump_folder(
            _redact_lines_by_chunk(dump.lines, requests),
            dump.names,
            output_dir,
            empty_files,
        )
