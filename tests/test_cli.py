import inspect
import re
from pathlib import Path

import pytest

from shelfscope.cli import JOB_FAILURE, JOBS, READ_FAILURE, WRITE_FAILURE, main
from shelfscope.reports.dashboard import CATALOGUE_REPORTS, PRODUCT_REPORTS
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import PRODUCT
from tests.sample_dump import TEXT, UNLOADABLE_TEXT, write_dump
from tests.support import assert_rows


def extract_titles(stdout):
    return [line for line in stdout.splitlines() if line[:1].isalpha()]


def test_load_then_report(tmp_path, capsys, caplog):
    dump = write_dump(tmp_path / "dump", TEXT, UNLOADABLE_TEXT)
    assert (
        main(["load", dump, str(tmp_path / "warehouse"), "--dashboard", "--asin", "A0"])
        == 0
    )
    assert extract_titles(capsys.readouterr().out) == [
        "load",
        *PRODUCT_REPORTS,
        *CATALOGUE_REPORTS,
    ]
    assert "refused dump file dump-2.txt: a rating outside 1-5" in caplog.text


def test_read_failure_writes_nothing_and_skips_reports(tmp_path, capsys):
    # The second file is corrupted on purpose.
    dump = write_dump(tmp_path / "dump", TEXT, b"\xc3\x28")
    assert (
        main(["load", dump, str(tmp_path / "warehouse"), "--dashboard"]) == READ_FAILURE
    )
    assert not (tmp_path / "warehouse").exists() and not capsys.readouterr().out


def test_write_failure_has_distinct_exit_code(tmp_path):
    (tmp_path / "file").touch()
    dump = write_dump(tmp_path / "dump", TEXT)
    assert main(["load", dump, str(tmp_path / "file" / "warehouse")]) == WRITE_FAILURE


def test_dashboard_stops_at_first_failing_report(folders, tmp_path, capsys):
    for table in ("product", "product_group"):
        (tmp_path / f"{table}.parquet").symlink_to(
            f"{folders['awkward']}/{table}.parquet"
        )
    assert main(["dashboard", str(tmp_path)]) == JOB_FAILURE
    assert extract_titles(capsys.readouterr().out) == ["top_sellers"]


def test_convert_dump_then_run_job(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "result")
    assert main(["convert", write_dump(tmp_path / "dump", TEXT), tables_dir]) == 0
    assert main(["run", "ingest_counts", tables_dir, "--save", output_dir]) == 0
    assert_rows(spark.read.parquet(output_dir), [(4, 6, 11, 6, 3)])
    assert (
        main(["run", "ingest_counts", tables_dir, "--save", output_dir]) == JOB_FAILURE
    )


def test_stream_requires_input_directories(spark, tmp_path):
    command = ["stream", "dump_load", str(tmp_path / "warehouse")]
    with pytest.raises(SystemExit, match="--dump-dir"):
        main(command)
    assert main([*command, "--dump-dir", write_dump(tmp_path / "dump", TEXT)]) == 0
    assert Warehouse(spark, command[-1]).read(PRODUCT).count() == 4


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["jobs"]) == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed.keys() == JOBS.keys() and all(
        text.endswith(".") for text in listed.values()
    )


def test_job_docs_match_job_docstrings():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented = dict(re.findall(r"^\| `(\w+)` \| (.+?) \|", text, re.MULTILINE))
    assert documented == {name: inspect.getdoc(job) for name, job in JOBS.items()}
