"""Convert pages to WARC records, and reassemble WARC records into captures.

A capture is a response, revisit or resource record, together with the request and metadata records
linked to it by `WARC-Concurrent-To`. Crawlers set that link in either direction and may split a
capture across files, so captures are assembled with joins instead of relying on record order.
"""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import materialize
from shelfscope.llm.warc_files import write_records
from shelfscope.operators.joins import join_summary

CAPTURE_TYPES = ("response", "revisit", "resource")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"


def _format_header_lines(fields: dict[str, Column | str]) -> Column:
    """Format fields as `Name: value` lines, skipping null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", *lines)


def _make_record_id(capture_key: Column | str, record_type: str) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write the same ids."""
    hex_digest = F.md5(F.concat(capture_key, F.lit(record_type)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their payloads and, for revisits, the `original` capture they refer to."""
    url = F.regexp_replace(
        F.coalesce("url", F.lit(_PLACEHOLDER_URL)), r"[\x00-\x1F]", ""
    )
    captures = (
        pages.select(
            "page_id",
            F.replace(url, F.lit(" "), F.lit("%20")).alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("capture", F.md5(F.concat_ws(" ", "page_id", "digest", "url")))
    )
    first_capture = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url", "capture"))
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture.alias("original"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    joined = captures.join(materialize(originals.drop("n_copies")), "digest", "left")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _build_capture_records(date: str) -> Column:
    """Build an array of a capture's request, response (or revisit) and metadata records."""
    is_revisit = F.isnotnull("original")
    payload = F.col("payload")

    def build_record(
        record_type: str, fields: dict[str, Column | str], *block_parts: Column
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id("capture", record_type),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("url"),
        }
        content = F.concat(*(part.cast("binary") for part in block_parts))
        return F.struct(
            _format_header_lines(common_fields | fields).alias("header"),
            content.alias("block"),
        )

    def format_http_header(
        start_line: Column, fields: dict[str, Column | str]
    ) -> Column:
        return F.concat(
            start_line, F.lit("\r\n"), _format_header_lines(fields), F.lit("\r\n\r\n")
        )

    concurrent_to = {"WARC-Concurrent-To": _make_record_id("capture", "response")}
    host, path = (
        F.regexp_extract("url", "^[^/]*//([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = build_record(
        "request",
        concurrent_to | {"Content-Type": "application/http; msgtype=request"},
        format_http_header(
            F.concat(F.lit("GET /"), path, F.lit(" HTTP/1.1")), {"Host": host}
        ),
    )
    response = build_record(
        "response",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": _make_record_id("original.capture", "response"),
            "WARC-Refers-To-Target-URI": F.col("original.url"),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "Content-Type": "application/http; msgtype=response",
        },
        format_http_header(
            F.lit("HTTP/1.1 200 OK"),
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": F.length(payload),
            },
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(payload),
    )
    metadata = build_record(
        "metadata",
        concurrent_to | {"Content-Type": "application/warc-fields"},
        F.concat(_format_header_lines({"page-id": F.col("page_id")}), F.lit("\r\n")),
    )
    return F.array(request, response, metadata)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a WARC capture for each row of `pages` (page_id, url, html); return the files written.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id stores
    the payload and the others become revisits. The page id is stored in the metadata record.

    Null html becomes an empty payload, a null url becomes `about:blank`, and null ids sort last.
    Rows that tie on the smallest id are all written as responses, and duplicate rows produce
    duplicate records. Other columns are ignored. Pages are never truncated, and empty input
    produces no records.
    """
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    capture_records = _build_capture_records(timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"))
    return write_records(
        _build_captures(pages, min_revisit_bytes).select(F.inline(capture_records)),
        output_dir,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, and `requests` and `metadata` arrays.

    The structs contain all columns of `records`, so drop `payload` first if it is not needed. Two
    records are linked if one references the other or both reference the same third record. Metadata
    may also be linked through a capture's request. A capture stored twice produces two rows, but
    the arrays are deduplicated. Records that belong to no capture are dropped.
    """
    rows = materialize(records).select(F.struct("*").alias("record"))
    record_id = F.col("record.record_id")
    type_col = F.col("record.record_type")
    linked_ids = F.array_append(
        F.coalesce("record.concurrent_to", F.array()), record_id
    )
    join_key = F.explode(F.array_compact(linked_ids)).alias("handle")

    def find_linked_records(record_type: str, capture_keys: DataFrame) -> DataFrame:
        candidates = rows.filter(type_col == record_type).select("record", join_key)
        return candidates.join(capture_keys.distinct(), "handle").select(
            "capture_id", "record"
        )

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(type_col == record_type, F.col("record")))
        )

    responses = rows.filter(type_col.isin(*CAPTURE_TYPES)).select(
        record_id.alias("capture_id"), "record"
    )
    capture_keys = responses.select("capture_id", join_key)
    requests = materialize(find_linked_records("request", capture_keys))
    metadata = find_linked_records(
        "metadata", capture_keys.union(requests.select("capture_id", record_id))
    )
    linked_records = (
        requests.union(metadata)
        .groupBy("capture_id")
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    return join_summary(
        responses, linked_records.dropna(subset="capture_id"), "capture_id", "left"
    ).select(
        "capture_id",
        F.col("record").alias("response"),
        F.coalesce("requests", F.array()).alias("requests"),
        F.coalesce("metadata", F.array()).alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the (response, metadata) of the capture that a revisit refers to, or null.

    All rows and other columns are preserved. An existing `original` column is replaced.
    """
    captures = materialize(captures.drop("original"))
    join_key = f"target_{uuid4().hex}"
    originals = captures.dropna(subset="capture_id").select(
        F.col("capture_id").alias(join_key),
        F.struct("response", "metadata").alias("original"),
    )
    target_id = F.col("response.refers_to")
    revisits = captures.filter(target_id.isNotNull()).withColumn(join_key, target_id)
    referenced_originals = originals.join(
        revisits.select(join_key).distinct(), join_key, "left_semi"
    )
    resolved = join_summary(
        revisits, referenced_originals.dropDuplicates([join_key]), join_key, "left"
    ).drop(join_key)
    return captures.filter(target_id.isNull()).unionByName(
        resolved, allowMissingColumns=True
    )


def get_metadata_field(metadata: Column | str, name: str) -> Column:
    """Return the first value of a field in a capture's metadata records, or null."""
    metadata = F.col(metadata) if isinstance(metadata, str) else metadata
    value = F.regexp_extract(
        F.array_join(metadata["head"], "\n"), rf"(?im)^\Q{name}\E: *(.*)$", 1
    )
    return F.nullif(value, F.lit(""))
