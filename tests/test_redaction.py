import gzip

from shelfscope.cli import WRITE_FAILURE, main
from shelfscope.ingest.lines import CHUNK_BITS
from shelfscope.ingest.redaction import redact_dump_folder
from tests.sample_dump import TEXT, write_dump
from tests.support import frame

REQUESTS = [
    ("product", "GONE"),
    ("product", "GONE"),
    ("product", None),
    ("customer", "C1"),
    ("Product", "A1"),
    ("category", "C2"),
]
# A synthetic malformed dump, as (line, whether it is retained after redaction) pairs.
LINES = [
    ("ASIN: GONE", False),
    (" \r", True),
    ("Id: 1\r", True),
    ("ASIN: GONE\r", True),
    ("ASIN: A1\r", True),
    ("  similar: 1  GONE", True),
    ("    2003-4-9  cutomer: C1  rating: 5  votes: 4  helpful: 3", False),
    ("    2003-4-9  cutomer: C10  rating: 9  votes: 4  helpful: 3", True),
    ("    2003-4-9  cutomer: c1  rating: 5  votes: 4  helpful: 3", True),
    (" CUSTOMER:C1\r", False),
    ("\tcustomer: C2 customer:cutomer: C1", False),
    ("customer: C1", True),
    ("  title: C1 and customer: C2", True),
    ("Id: 2", False),
    ("  title: above the code", False),
    ("ASIN:  GONE \r", False),
    ("", True),
    ("  title: after an empty line", True),
]


def encode_lines(lines):
    return "".join(f"{line}\n" for line in lines).encode()


def read_folder_contents(folder):
    return {
        path.name: path.read_bytes() for path in folder.iterdir() if path.name[0] != "."
    }


def run_redaction(spark, source, target):
    requests = frame(spark, "target_kind string, target_key string", REQUESTS)
    redact_dump_folder(spark, str(source), requests, str(target))
    return read_folder_contents(target)


def test_redaction_removes_only_requested_lines_and_is_idempotent(spark, tmp_path):
    write_dump(
        tmp_path / "raw", encode_lines(line for line, _ in LINES), "ASIN: GONE", b""
    )
    original_files = read_folder_contents(tmp_path / "raw")
    retained_bytes = encode_lines(line for line, is_retained in LINES if is_retained)
    expected = {"dump-1.txt": retained_bytes, "dump-2.txt": b"", "dump-3.txt": b""}
    assert run_redaction(spark, tmp_path / "raw", tmp_path / "once") == expected
    assert run_redaction(spark, tmp_path / "once", tmp_path / "twice") == expected
    assert read_folder_contents(tmp_path / "raw") == original_files


def test_redacts_multi_chunk_records_in_compressed_file(spark, tmp_path):
    body = [f"    line {number}" for number in range(5 << CHUNK_BITS - 1)]
    retained_lines = ["Id: 2", "ASIN: A1", *body]
    write_dump(tmp_path / "raw", "Id: 3\n")
    content = encode_lines(["Id: 1", *body, "ASIN: GONE", *retained_lines])
    (tmp_path / "raw" / "old dump.gz").write_bytes(gzip.compress(content))
    files = run_redaction(spark, tmp_path / "raw", tmp_path / "clean")
    assert gzip.decompress(files.pop("old dump.gz")) == encode_lines(retained_lines)
    assert files == {"dump-1.txt": b"Id: 3\n"}


def test_in_place_redaction_is_rejected(folders, tmp_path):
    dump = write_dump(tmp_path / "raw", TEXT)
    assert main(["redact", dump, folders["awkward"], dump]) == WRITE_FAILURE
    assert read_folder_contents(tmp_path / "raw") == {"dump-1.txt": TEXT.encode()}
