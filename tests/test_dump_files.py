import gzip

import pytest

from shelfscope.errors import DumpReadError
from shelfscope.sources.dump_files import assign_file_ids, read_dump_folder
from tests.sample_dump import TEXT, write_dump
from tests.support import assert_rows


def numbered(file_id, text):
    lines = text.removesuffix("\n").split("\n")
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, 1)]


@pytest.mark.parametrize("block_bytes", ["97", "128m"])
def test_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    texts = [
        TEXT,
        TEXT.replace("\n", "\r\n"),
        "a\rb\N{LINE SEPARATOR}c\n\n" + "é" * 400 + "\nend",
    ]
    lines = read_dump_folder(spark, write_dump(tmp_path, *texts, first_id=9)).lines
    assert_rows(
        lines, [row for n, text in enumerate(texts, 9) for row in numbered(n, text)]
    )


def test_reads_compressed_files_and_names_with_spaces(spark, tmp_path):
    (tmp_path / "first part.txt.gz").write_bytes(gzip.compress(TEXT.encode()))
    (tmp_path / "second part.txt").write_text("Id: 1\n")
    lines = read_dump_folder(spark, str(tmp_path)).lines
    assert_rows(lines, numbered(1, TEXT) + numbered(2, "Id: 1"))


def test_same_file_name_in_different_folders_gets_distinct_ids(spark, tmp_path):
    write_dump(tmp_path / "day-9", TEXT)
    write_dump(tmp_path / "day-10", "Id: 1\n")
    lines = read_dump_folder(spark, str(tmp_path / "*")).lines
    assert_rows(lines, numbered(1, TEXT) + numbered(2, "Id: 1"))


@pytest.mark.parametrize(
    "expected",
    [
        {9: "dump-9.txt", 10: "dump-10.txt"},
        {1: "a.txt", 2: "b-7.txt"},
        {1: "01.txt", 2: "1.txt"},
        {1: "9.txt.bz2", 2: "10.txt.bz2"},
        {1: "2024-12.txt", 2: "2025-01.txt"},
    ],
)
def test_files_are_ordered_by_number_with_fallback_to_name(expected):
    assert assign_file_ids(reversed(expected.values())) == expected


def test_invalid_utf8_raises_read_error(spark, tmp_path):
    # The second file is corrupted on purpose.
    folder = write_dump(tmp_path, TEXT, b"ASIN: A\xff\n")
    with pytest.raises(DumpReadError, match="UTF-8: dump-2.txt$"):
        read_dump_folder(spark, folder)


def test_missing_folder_raises_read_error(spark, tmp_path):
    with pytest.raises(DumpReadError):
        read_dump_folder(spark, str(tmp_path / "nowhere"))
