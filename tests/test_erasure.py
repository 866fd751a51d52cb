"""A purge must erase its targets from disk without modifying files the warehouse does not own."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from shelfscope.cli import PURGE_INCOMPLETE, main
from shelfscope.errors import PurgeIncompleteError, WarehouseWriteError
from shelfscope.loading import erasure, export, merge
from shelfscope.loading.erasure import COUNTED_TABLES, RECEIPTS, purge
from shelfscope.loading.feeds import REVIEW_QUARANTINE
from shelfscope.operators.lists import ArrayKeyMatcher, without_items
from shelfscope.sources.warehouse import UNINDEXED_BYTES_SETTING, Warehouse
from shelfscope.tables import REMOVAL_REQUESTS, REVIEW, REVIEW_FEED, REVIEWER, Table
from tests.support import (
    assert_rows,
    get_input_files,
    frame,
    collect_rows,
    read_strings_on_disk,
    write_tables,
)

DAY, NOW = date(2025, 1, 1), datetime(2025, 1, 2)
ERASED_IDS = {"GONE", "LEFT", "STRANGER"}
REMOVAL_TARGETS = [
    ("product", "GONE"),
    ("customer", "LEFT"),
    ("customer", "LEFT"),
    ("customer", "STRANGER"),
    ("product", "ANN"),
    ("product", None),
    ("category", "STAYS"),
    ("Customer", "ANN"),
]
REVIEWS = [("STAYS", "ANN"), ("STAYS", "LEFT"), ("GONE", "ANN"), ("GONE", "LEFT")]
FEED_REVIEWS = [
    *REVIEWS,
    (None, "LEFT"),
    ("STAYS", " LEFT"),
    ("gone", None),
    ("UNKNOWN", "STRANGER"),
]
TABLES = {
    "product": [("STAYS", None, 1, 1), ("GONE", "Withdrawn", 2, 1)],
    "reviewer": [("ANN",), ("LEFT",)],
    "product_category": [("STAYS", 1), ("GONE", 1), ("GONE", 1)],
    "product_similar": [
        ("GONE", "GONE"),
        ("GONE", "STAYS"),
        ("STAYS", "GONE"),
        ("STAYS", "STAYS"),
    ],
    "review": [(*key, DAY, 5, 1, None) for key in REVIEWS],
    "marketplace_review": [
        (n, *key, DAY, 5, 1, 1) for n, key in enumerate(REVIEWS * 2)
    ],
    "review_feed": [
        (n, NOW, *key, DAY, 5, 1, 1, None) for n, key in enumerate(FEED_REVIEWS)
    ]
    * 2,
    "product_feed": [
        (1, None, "GONE", None, None, None),
        (2, NOW, None, None, None, None),
    ],
    "removal_requests": [(n, NOW, *target) for n, target in enumerate(REMOVAL_TARGETS)],
}
RECEIVED = [(0, 8, 4, 5), (1, 3, 4, 6), (2, 3, 4, 6), (3, 0, 0, 2), (4, 0, 0, 0)]


@pytest.fixture
def source(spark, tmp_path):
    return Warehouse(spark, write_tables(tmp_path / "source", **TABLES))


@pytest.fixture
def requests(source):
    return source.read(REMOVAL_REQUESTS)


@pytest.fixture
def copies(spark, source, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the copies"))
    warehouse.write(replace={table: source.read(table) for table in COUNTED_TABLES})
    return warehouse


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def assert_only_targets_erased(warehouse: Warehouse) -> None:
    reopened = Warehouse(warehouse.spark, warehouse.root)
    for table in COUNTED_TABLES:
        assert_rows(
            reopened.read(table), filter(ERASED_IDS.isdisjoint, TABLES[table.name])
        )
    assert_rows(reopened.read(RECEIPTS), RECEIVED)
    assert not ERASED_IDS & read_strings_on_disk(
        Path(warehouse.root.removeprefix("file:"))
    )


def test_purge_recovers_from_failures_and_is_idempotent(copies, requests, monkeypatch):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    for step in ("drop_outdated_indexes", "reclaim"):
        with monkeypatch.context() as patch, pytest.raises(
            (OSError, WarehouseWriteError)
        ):
            patch.setattr(Warehouse, step, simulate_outage)
            purge(copies, requests)
        assert not copies.has(RECEIPTS)
    assert_rows(purge(copies, requests), RECEIVED)
    paths = list(map(copies.paths, COUNTED_TABLES))
    assert_rows(
        purge(reopened := Warehouse(copies.spark, copies.root), requests), RECEIVED
    )
    assert list(map(reopened.paths, COUNTED_TABLES)) == paths
    assert_only_targets_erased(copies)


def test_purge_covers_derived_tables_old_versions_and_indexes(
    source, requests, tmp_path, configure
):
    configure({UNINDEXED_BYTES_SETTING: "0", "spark.sql.files.maxRecordsPerFile": "1"})
    source_snapshot = read_folder_contents(tmp_path / "source")
    folder = tmp_path / "sharing"
    warehouse = source.copy_to(str(folder))
    merge.upsert_reviews(warehouse, source.read(REVIEW_FEED))
    old_indexes = list(folder.glob("review*/keys*"))
    assert ERASED_IDS <= read_strings_on_disk(folder) and old_indexes

    purge(warehouse, requests)
    assert not ERASED_IDS & read_strings_on_disk(folder) and not any(
        map(Path.exists, old_indexes)
    )
    assert collect_rows(warehouse.read(REVIEW_QUARANTINE), "asin") == [("gone",)]
    erased_reviewers = frame(source.spark, REVIEWER, [("LEFT",)])
    assert get_input_files(warehouse.read_candidates(REVIEW, erased_reviewers)) == []
    assert read_folder_contents(tmp_path / "source") == source_snapshot


def test_purged_nested_exports_match_fresh_exports(source, requests, tmp_path):
    def run_exports(output: Warehouse) -> dict:
        catalogue = export.export_catalogue(warehouse, output)
        parts = export.export_parts(warehouse, output, max_items=100)
        return {"nested_catalogue": catalogue, "catalogue_part": parts}

    warehouse = source.copy_to(str(folder := tmp_path / "with exports"))
    run_exports(warehouse)
    assert {"GONE", "LEFT"} <= read_strings_on_disk(folder)

    purge(warehouse, requests)
    assert not ERASED_IDS & read_strings_on_disk(folder)
    for name, fresh_df in run_exports(Warehouse.for_output(source.spark)).items():
        assert (
            collect_rows(warehouse.read(Table.like(name, fresh_df, ["asin"])))
            == collect_rows(fresh_df)
            != []
        )


def test_purge_fails_without_receipts_if_target_remains_in_array(
    source, requests, tmp_path, monkeypatch
):
    warehouse = source.copy_to(str(tmp_path / "with exports"))
    export.export_catalogue(warehouse, warehouse)
    monkeypatch.setattr(erasure, "without_items", lambda df, _: df)
    with pytest.raises(PurgeIncompleteError, match="still names"):
        purge(warehouse, requests)
    assert not warehouse.has(RECEIPTS)


def test_without_items_preserves_order_of_remaining_elements(spark):
    arrays = [None, [], ["x"], ["b", "x", None, "a", "b", "y", "x"], ["X"], ["x"]]
    df = frame(spark, "tag int, key array<string>", [(None, items) for items in arrays])
    keys = frame(spark, "name string", [("x",), ("x",), ("y",), (None,)])
    cleaned = collect_rows(without_items(df, [ArrayKeyMatcher("key", None, keys)]))
    expected = [
        (None, items) for items in (None, [], [], ["b", None, "a", "b"], ["X"], [])
    ]
    assert sorted(cleaned, key=repr) == sorted(expected, key=repr)


def test_files_from_earlier_runs_are_listed_for_manual_deletion(
    source, tmp_path, capsys
):
    folder = Path(write_tables(tmp_path / "older", **TABLES | {"removal_requests": []}))
    # Deliberately truncate the file to simulate an interrupted write.
    (temp_dir := folder / "review" / "v1-stopped" / "_temporary").mkdir(parents=True)
    (temp_dir / "part-0.parquet").write_bytes(b"PAR1 LEFT")
    snapshot = read_folder_contents(folder)
    command = ["purge", source.root, str(folder)]

    assert main(command) == PURGE_INCOMPLETE
    listed = {
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    }
    assert listed == {
        temp_dir.parent,
        *(folder / f"{t.name}.parquet" for t in COUNTED_TABLES),
    }
    assert snapshot.items() <= read_folder_contents(folder).items()
    assert not (purged := Warehouse(source.spark, str(folder))).has(RECEIPTS)

    shutil.rmtree(temp_dir.parent)
    for file in listed - {temp_dir.parent}:
        file.unlink()
    assert main(command) == 0
    assert_only_targets_erased(purged)


def test_reinserted_target_is_detected_and_erased_on_retry(
    copies, requests, monkeypatch
):
    def erase_and_reinsert(warehouse, *args):
        original_erase(warehouse, *args)
        warehouse.write(
            append={REVIEWER: frame(copies.spark, REVIEWER, [("STRANGER",)])}
        )

    with monkeypatch.context() as patch, pytest.raises(
        PurgeIncompleteError, match="still names"
    ):
        original_erase = erasure._erase
        patch.setattr(erasure, "_erase", erase_and_reinsert)
        purge(copies, requests)
    assert_rows(purge(copies, requests.filter("request_id = 3")), [(3, 1, 0, 2)])
