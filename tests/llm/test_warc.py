"""The archives in these tests are synthetic, and some are deliberately corrupt."""

import gzip
import zlib
from hashlib import sha256
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from shelfscope.llm import queries, warc_files
from shelfscope.llm.warc import archive_pages, assemble_captures, resolve_revisits
from shelfscope.llm.warc_files import read_records
from tests.llm.corpus import (
    collect_column_by_id,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_rows, sample_dir


def make_warc_record(record_type, record_id, *fields, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        *fields,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"\r\n\r\n".join([header, block, b""])


def concurrent_to_header(record_id):
    return f"WARC-Concurrent-To: {record_id}"


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "<info>"),
        make_warc_record("request", "<q1>", concurrent_to_header("<r1>")),
        make_warc_record(
            "response",
            "<r2>",
            concurrent_to_header("<q2>"),
            concurrent_to_header("<m2>"),
            block=b"two",
        ),
        make_warc_record("metadata", "<m1>", "WARC-Concurrent-To:", "\t<q1>"),
        make_warc_record("request", "<stray>", concurrent_to_header("<missing>")),
    ]
    gzip_records = [
        make_warc_record("response", "<r1>", block=b"one"),
        make_warc_record("request", "<q2>"),
        make_warc_record("metadata", "<m2>"),
        make_warc_record(
            "metadata",
            "<m3>",
            concurrent_to_header("<q2>"),
            concurrent_to_header("<r2>"),
        ),
        make_warc_record("revisit", "<r3>", "WARC-Refers-To: <r2>"),
        make_warc_record("revisit", "<r4>", "WARC-Refers-To: <missing>"),
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "empty.warc.gz").touch()
    captures = resolve_revisits(assemble_captures(read_records(spark, str(tmp_path))))
    result = captures.selectExpr(
        "capture_id",
        "requests.record_id q",
        "metadata.record_id m",
        "original.response.payload",
    )
    expected = [
        ("<r1>", ["<q1>"], ["<m1>"], None),
        ("<r2>", ["<q2>"], ["<m2>", "<m3>"], None),
        ("<r3>", [], [], b"two"),
        ("<r4>", [], [], None),
    ]
    assert_rows(result, expected)


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    page = "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [
        (2, "http://b.example/x?y#z", page),
        (1, "http://a.example/\r\nWARC-Type: x", page),
    ]
    pages = with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", rows), "payload"
    )
    (tmp_path / "notes.txt").write_text("kept")
    written_files = archive_pages(pages, str(tmp_path))
    assert sum(n_records for _, n_records in collect_rows(written_files)) == 6
    assert (tmp_path / "notes.txt").exists()

    members = []
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 6 and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    assert any(
        b"GET /x?y HTTP/1.1\r\nHost: b.example\r\n" in member for member in members
    )

    responses = assemble_captures(read_records(spark, str(tmp_path))).select(
        "response.*"
    )
    expected = [("response", page.encode()), ("revisit", b"")]
    assert collect_rows(responses, "record_type", "payload") == expected


@pytest.mark.parametrize(
    "content", [b"<html>", make_warc_record("resource", "<r>", block=b"x" * 50)[:-20]]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc"):
        read_records(spark, str(tmp_path)).collect()


def test_resolve_revisits_handles_conflicting_columns(spark):
    schema = "capture_id string, response struct<refers_to: string>, metadata string"
    rows = [("a", {"refers_to": None}, "first"), ("b", {"refers_to": "a"}, "again")]
    resolved = resolve_revisits(
        with_conflicting_columns(frame(spark, schema, rows), "target", "original")
    )
    assert collect_column_by_id(resolved, "target", "capture_id") == ["extra", "extra"]
    assert collect_rows(resolved, "capture_id", "original.metadata") == [
        ("a", None),
        ("b", "first"),
    ]


def test_translates_hadoop_uri_schemes_and_rejects_unsupported_ones(monkeypatch):
    with pytest.raises(ValueError, match="not at elsewhere://bucket"):
        warc_files._locate("elsewhere://bucket/crawl")
    monkeypatch.setattr(warc_files, "FileSystem", SimpleNamespace(from_uri=str))
    assert warc_files._locate("s3a://bucket/a crawl") == "s3://bucket/a%20crawl"


def test_warc_round_trip_matches_reference_implementation(spark):
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(read_sample_rows("pages", "page_id", "html")):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(queries.warc_round_trip(spark, sample_dir("sf0.01")), expected)
