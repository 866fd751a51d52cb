"""Check that record parsing is independent of file split, Arrow batch and lane boundaries."""

import gzip
import re
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from shelfscope.cli import READ_FAILURE, main
from shelfscope.errors import DumpReadError
from shelfscope.functions.text import WHITESPACE_CHARS
from shelfscope.ingest import lenient, records, strict
from shelfscope.sources.dump_files import read_dump_folder, reading
from tests.awkward import generate_edge_case_tables
from tests.sample_dump import TEXT, write_dump
from tests.support import assert_rows, collect_rows

EDGE_CASE_TEXTS = [
    "\n".join(text for _, _, text in lines)
    for _, lines in groupby(
        sorted(generate_edge_case_tables()["dump_lines"]), lambda line: line[0]
    )
]
TEXTS = [
    *filter(None, EDGE_CASE_TEXTS),
    TEXT,
    TEXT.replace("\n", "\r\n"),
    "\n" * 300 + "no opening line\n" * 50 + " \r\n" * 100 + "Id:\nId:\n" + "é" * 400,
    "\n \n",
]
# Each value is (bytes per file split, bytes per lane, lines per Arrow batch).
SPLIT_CONFIGS = {
    "none": (2**27, 2**22, 10_000),
    "tiny": (61, 200, 2),
    "uneven": (1500, 1000, 7),
}


def reference_records(text: str) -> list[list[str]]:
    parsed_records = [[]]
    for line in (line.rstrip(WHITESPACE_CHARS) for line in text.split("\n")):
        if not line or line.startswith("Id:"):
            parsed_records.append([])
        if line:
            parsed_records[-1].append(line)
    return list(filter(None, parsed_records))


def expected_rows(*texts: str) -> list[tuple]:
    return [
        (file_id, record_no, len(lines), "\n".join(lines))
        for file_id, text in enumerate(texts, 1)
        for record_no, lines in enumerate(reference_records(text), 1)
    ]


@pytest.fixture
def cut(configure, monkeypatch):
    def set_split_sizes(split_bytes: int, lane_bytes: int, batch_lines: int):
        monkeypatch.setattr(records, "LANE_BYTES", lane_bytes)
        configure(
            {
                "spark.sql.files.maxPartitionBytes": str(split_bytes),
                "spark.sql.files.maxPartitionNum": "11",
                "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines),
            }
        )

    return set_split_sizes


@pytest.mark.parametrize("cuts", SPLIT_CONFIGS)
def test_record_texts_match_reference_implementation(spark, tmp_path, cut, cuts):
    cut(*SPLIT_CONFIGS[cuts])
    assert_rows(
        lenient.record_texts(spark, write_dump(tmp_path, *TEXTS)), expected_rows(*TEXTS)
    )


def test_nested_products_match_line_parser(spark, tmp_path, cut):
    folder = write_dump(tmp_path, *TEXTS)
    expected = []
    entries = (
        strict.parse(read_dump_folder(spark, folder).lines)
        .entries.toArrow()
        .to_pylist()
    )
    entries.sort(key=itemgetter("file_id", "line_no"))
    for (file_id, _), (first, *lines) in groupby(
        entries, itemgetter("file_id", "record_start")
    ):
        product_id, *fields = first["product"].values()
        links = [link for line in lines for link in line["links"] or []]
        array_fields = (
            [line[name] for line in lines if line[name]] for name in ("path", "review")
        )
        expected.append(
            (file_id, product_id, first["asin"], *fields, links, *array_fields)
        )
    assert sum(len(row[-1]) for row in expected) > 10
    for split_config in SPLIT_CONFIGS.values():
        cut(*split_config)
        assert_rows(strict.nested_products(spark, folder), expected)


def test_large_file_is_split_across_tasks(spark, tmp_path, cut, configure):
    cut(4000, 4000, 10_000)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = lenient.record_texts(spark, write_dump(tmp_path, TEXT * 200))
    partition_sizes = [
        n for (n,) in collect_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_reads_compressed_files_empty_files_and_names_with_spaces(spark, tmp_path):
    assert_rows(strict.nested_products(spark, str(tmp_path)), [])
    (tmp_path / "an empty part.txt").touch()
    (tmp_path / "first part.txt.gz").write_bytes(gzip.compress(TEXT.encode()))
    (tmp_path / "second part.txt").write_text("Id: 1\n")
    assert_rows(
        lenient.record_texts(spark, str(tmp_path)), expected_rows(TEXT, "Id: 1")
    )


@pytest.mark.parametrize("read", [lenient.record_texts, strict.nested_products])
def test_missing_and_undecodable_dumps_raise_read_error(spark, tmp_path, read):
    with pytest.raises(DumpReadError):
        read(spark, str(tmp_path / "nowhere"))
    # This file is corrupted on purpose.
    (tmp_path / "bad part.txt").write_bytes(b"Id: 1\nASIN: A\xff\n")
    with pytest.raises(DumpReadError, match=re.escape("UTF-8: bad part.txt")), reading(
        "here"
    ):
        read(spark, str(tmp_path)).collect()


def test_convert_accepts_valid_dump_and_rejects_corrupt_dump(tmp_path):
    # The second dump is corrupted on purpose.
    for name, content, exit_code in (
        ("good", TEXT, 0),
        ("bad", b"\xc3\x28", READ_FAILURE),
    ):
        dump = write_dump(tmp_path / name, content)
        output_dir = tmp_path / f"{name} tables"
        assert (
            main(["convert", dump, str(output_dir), "--to", "dump_record"]) == exit_code
        )
        assert any(output_dir.rglob("*.parquet")) == (exit_code == 0)
