import json

import pytest
from pyspark.sql import functions as F

from shelfscope.errors import WarehouseWriteError
from shelfscope.loading import flat
from shelfscope.loading.load import load_dump_folder
from shelfscope.plans import loads
from shelfscope.reports.dashboard import (
    CATALOGUE_REPORTS,
    PRODUCT_REPORTS,
    get_sort_columns,
    run_dashboard,
)
from shelfscope.sources.folders import Folder
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import (
    CATEGORY,
    FLAT_PRODUCTS,
    FLAT_REVIEWS,
    PRODUCT_GROUP,
    REVIEW,
    WAREHOUSE_TABLES,
)
from tests.sample_dump import LATER_TEXT, TEXT, UNLOADABLE_TEXT, write_dump
from tests.support import assert_rows, collect_rows

EXPECTED_INVENTORY = [
    ("A0", None, None, "Unknown", 0, 0, 0, 0),
    ("A1", "Tides Subtitle: A Guide", 500, "Book", 5, 3, 3, 11),
    ("A2", "Star Pilot", -1, "Video Games", 3, 0, 1, 3),
    ("A3", "Maps", 20, "Book", 2, 1, 1, 1),
]


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("first")
    dump_dir = write_dump(folder / "dump", TEXT, UNLOADABLE_TEXT)
    return load_dump_folder(spark, dump_dir, str(folder / "warehouse"))


def test_load_populates_all_tables_and_rejects_entire_invalid_file(spark, first_load):
    assert_rows(
        loads.product_inventory(spark, first_load.warehouse.root), EXPECTED_INVENTORY
    )
    assert collect_rows(first_load.offered_and_added()) == [
        ("category", 8, 8),
        ("product", 4, 4),
        ("product_category", 11, 10),
        ("product_group", 3, 3),
        ("product_similar", 5, 4),
        ("review", 6, 5),
        ("reviewer", 3, 3),
    ]
    assert first_load.refused == {2: "a rating outside 1-5; a salesrank beyond 32 bits"}


def test_dashboard_reports_on_loaded_tables(first_load):
    reports = {
        name: df.orderBy(get_sort_columns(df)).collect()
        for name, df in run_dashboard(first_load.warehouse, "A1")
    }

    def get_rows(name, *columns):
        return [tuple(row[column] for column in columns) for row in reports[name]]

    assert list(reports) == [*PRODUCT_REPORTS, *CATALOGUE_REPORTS]
    assert get_rows("positive_reviews", "customer_id", "rating") == [
        ("C1", 5),
        ("C2", 4),
        ("C3", 2),
    ]
    assert get_rows("negative_reviews", "customer_id", "rating") == [
        ("C3", 2),
        ("C2", 4),
        ("C1", 5),
    ]
    assert get_rows("better_similar", "similar_asin", "salesrank") == [
        ("A2", -1),
        ("A3", 20),
    ]
    assert get_rows("daily_rating", "avg_rating") == [(4.5,), (2.0,)]
    assert get_rows("top_sellers", "group_name", "asin") == [
        ("Book", "A3"),
        ("Book", "A1"),
    ]
    assert get_rows("useful_products", "avg_usefulness") == [(1.0,), (0.38,), (0.13,)]
    assert get_rows("useful_categories", "category_name", "avg_usefulness") == [
        ("Books[10]", 0.53),
        ("Travel[13]", 0.53),
        ("General[12]", 0.38),
        ("General[14]", 0.38),
        ("Science[11]", 0.38),
    ]
    assert get_rows("top_reviewers", "group_name", "customer_id", "num_reviews") == [
        ("Book", "C2", 2),
        ("Book", "C1", 1),
        ("Book", "C3", 1),
        ("Video Games", "C1", 1),
    ]


def test_product_reports_are_empty_for_unknown_asin_and_skipped_for_empty_asin(
    first_load,
):
    reports = dict(run_dashboard(first_load.warehouse, "a1"))
    assert [name for name, df in reports.items() if df.isEmpty()] == list(
        PRODUCT_REPORTS
    )
    assert list(dict(run_dashboard(first_load.warehouse, ""))) == list(
        CATALOGUE_REPORTS
    )


def test_incremental_load_is_append_only_and_idempotent(spark, tmp_path, first_load):
    root = first_load.warehouse.copy_to().root
    dump_dir = write_dump(tmp_path, LATER_TEXT)
    warehouse = load_dump_folder(spark, dump_dir, root).warehouse
    updated_row = ("A1", "Tides Subtitle: A Guide", 500, "Book", 6, 4, 4, 14)
    new_row = ("A4", None, None, "Unknown", 0, 0, 0, 0)
    expected = [EXPECTED_INVENTORY[0], updated_row, *EXPECTED_INVENTORY[2:], new_row]
    assert_rows(loads.product_inventory(spark, root), expected)
    for table in WAREHOUSE_TABLES:
        assert set(collect_rows(first_load.warehouse.read(table))) < set(
            collect_rows(warehouse.read(table))
        )
    assert (
        loads.check_warehouse_integrity(spark, root)
        .filter("n_violations > 0")
        .isEmpty()
    )
    assert (
        load_dump_folder(spark, dump_dir, root).warehouse.version == warehouse.version
    )


@pytest.mark.parametrize("failing_version", [1, 2, 3])
def test_rerun_resumes_failed_load(spark, tmp_path, monkeypatch, failing_version):
    dump_dir = write_dump(tmp_path / "dump", TEXT)
    root = str(tmp_path / "warehouse")
    original_create_text = Folder.create_text

    def fail_on_commit(folder, name, text):
        if json.loads(text)["version"] == failing_version:
            raise OSError("made-up outage")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(WarehouseWriteError):
        patch.setattr(Folder, "create_text", fail_on_commit)
        load_dump_folder(spark, dump_dir, root)
    partial_warehouse = Warehouse(spark, root)
    assert not partial_warehouse.has(REVIEW)

    resumed_warehouse = load_dump_folder(spark, dump_dir, root).warehouse
    assert_rows(loads.product_inventory(spark, root), EXPECTED_INVENTORY)
    for table in filter(partial_warehouse.has, WAREHOUSE_TABLES):
        assert resumed_warehouse.paths(table) == partial_warehouse.paths(table)


@pytest.mark.parametrize(
    ("job", "table", "some_new_names"),
    [
        (loads.dim_product_group, PRODUCT_GROUP, {"Video Games", "-"}),
        (loads.dim_category, CATEGORY, {"Moved[2]", "a[b][7]"}),
    ],
)
def test_dimension_surrogate_keys_are_stable(
    spark, folders, tmp_path, job, table, some_new_names
):
    source_dir = folders["awkward"]
    output_dir = str(tmp_path)
    existing = dict(collect_rows(Warehouse(spark, source_dir).read(table)))
    result = collect_rows(job(spark, source_dir, output_dir))
    inserted = {key: name for name, key, is_new in result if is_new}
    assert {key: name for name, key, is_new in result if not is_new} == existing
    assert (
        len({name for name, _, _ in result})
        == len(result)
        == len(existing) + len(inserted)
    )
    assert min(inserted) > max(existing) and some_new_names <= set(inserted.values())
    assert_rows(Warehouse(spark, output_dir).read(table), (existing | inserted).items())
    assert_rows(
        job(spark, source_dir, output_dir),
        [(name, key, False) for name, key, _ in result],
    )


def test_rebuild_overwrites_flat_tables_and_stores_rejected_rows(spark, tmp_path):
    root = str(tmp_path / "flat")
    flat.rebuild_from_folder(spark, write_dump(tmp_path / "old", LATER_TEXT), root)
    dump_dir = write_dump(tmp_path / "new", TEXT, UNLOADABLE_TEXT)
    assert collect_rows(flat.rebuild_from_folder(spark, dump_dir, root)) == [
        ("categories", 7, 0),
        ("customers", 3, 0),
        ("product_categories", 9, 0),
        ("product_similar", 2, 1),
        ("products", 4, 1),
        ("reviews", 5, 1),
    ]
    warehouse = Warehouse(spark, root)
    assert collect_rows(warehouse.read(FLAT_PRODUCTS), "asin") == [
        ("A0",),
        ("A1",),
        ("A2",),
        ("A3",),
    ]
    ratings = collect_rows(warehouse.read(FLAT_REVIEWS), "review_id", "rating")
    assert ratings == list(enumerate([5, 1, 4, 3, 1], 1))
    asin_col = F.get_json_object("row_json", "$.asin")
    assert collect_rows(
        warehouse.read(flat.REJECTED_ROWS).select("table_name", "reason", asin_col)
    ) == [
        ("product_similar", "unknown_similar_asin", "A1"),
        ("products", "int_range", "A5"),
        ("reviews", "rating_range", "A5"),
    ]


def test_flat_rebuild_rejects_warehouse_directory(spark, tmp_path, first_load):
    with pytest.raises(WarehouseWriteError, match="its own"):
        flat.rebuild_from_folder(
            spark, write_dump(tmp_path, TEXT), first_load.warehouse.root
        )
