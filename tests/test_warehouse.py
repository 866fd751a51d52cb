import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfscope.errors import MissingTableError, WarehouseWriteError
from shelfscope.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_shared_root,
)
from shelfscope.sources.warehouse import Revision, Warehouse
from shelfscope.tables import PRODUCT_GROUP, REVIEWER
from tests.support import (
    assert_rows,
    get_input_files,
    frame,
    collect_rows,
    write_tables,
)


def customers(spark, *customer_ids):
    return {
        REVIEWER: frame(
            spark, REVIEWER, [(customer_id,) for customer_id in customer_ids]
        )
    }


@pytest.fixture
def root(spark, tmp_path):
    return write_tables(tmp_path / "a warehouse", reviewer=[("old",)])


def test_appends_and_overwrites_are_snapshot_isolated(spark, root):
    earlier_reader = Warehouse(spark, root)
    Warehouse(spark, root).write(append=customers(spark, "new"))
    assert_rows(Warehouse(spark, root).read(REVIEWER), [("old",), ("new",)])
    Warehouse(spark, root).write(replace=customers(spark))
    assert_rows(Warehouse(spark, root).read(REVIEWER), [])
    assert_rows(earlier_reader.read(REVIEWER), [("old",)])


def test_failed_transaction_rolls_back_all_writes(spark, root):
    warehouse = Warehouse(spark, root)
    failing_df = (
        spark.range(2)
        .select("id", F.raise_error(F.lit("no")))
        .toDF(*PRODUCT_GROUP.columns)
    )
    with pytest.raises(WarehouseWriteError), warehouse.change():
        warehouse.write(replace=customers(spark, "new"))
        assert_rows(warehouse.read(REVIEWER), [("new",)])
        warehouse.write(append={PRODUCT_GROUP: failing_df})
    for reader in (warehouse, Warehouse(spark, root)):
        assert_rows(reader.read(REVIEWER), [("old",)])
    assert not list(Path(root).glob("*/v1-*"))


def test_transaction_deletes_only_its_own_superseded_files(spark, root, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    warehouse = Warehouse(spark, root)
    warehouse.write(append=customers(spark, "published"))
    with warehouse.change():
        warehouse.write(append=customers(spark, "passing", "staying"))
        (deletes_df,) = customers(spark, "passing", "published").values()
        assert warehouse.revise({REVIEWER: Revision([deletes_df])}) == {REVIEWER: 2}
    assert_rows(Warehouse(spark, root).read(REVIEWER), [("old",), ("staying",)])
    assert_rows(
        spark.read.parquet(f"{root}/reviewer/*"), [("published",), ("staying",)]
    )


def test_deletes_rows_from_partitioned_table(spark, tmp_path):
    df = frame(spark, "customer_id string, year int", [("a", 1), ("b", 1), ("c", 2)])
    df.write.partitionBy("year").parquet(str(tmp_path / "reviewer.parquet"))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.revise({REVIEWER: Revision([*customers(spark, "a").values()])})
    assert collect_rows(warehouse.read(REVIEWER), "customer_id") == [("b",), ("c",)]


def test_second_concurrent_writer_fails_with_conflict(spark, root):
    first_writer = Warehouse(spark, root)
    second_writer = Warehouse(spark, root)
    first_writer.write(append=customers(spark, "first"))
    with pytest.raises(WarehouseWriteError):
        second_writer.write(append=customers(spark, "second"))
    assert_rows(Warehouse(spark, root).read(REVIEWER), [("old",), ("first",)])


def test_copy_is_independent_and_relocatable(spark, root, tmp_path):
    original_paths = sorted(Path(root).rglob("*"))
    Warehouse(spark, root).copy_to(str(tmp_path / "copy")).write(
        append=customers(spark, "new")
    )
    moved_warehouse = Warehouse(
        spark, str(shutil.move(tmp_path / "copy", tmp_path / "moved"))
    )
    assert_rows(moved_warehouse.read(REVIEWER), [("old",), ("new",)])
    assert sorted(Path(root).rglob("*")) == original_paths


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        Warehouse(spark, str(tmp_path)).read(REVIEWER)


def test_scratch_tables_are_deleted_when_superseded_or_out_of_scope(spark):
    with scratch_scope(spark):
        checkpoint = IterationCheckpoint()
        first_df, _ = checkpoint.save(spark.range(3))
        second_df, metrics = checkpoint.save(
            first_df.filter("id > 0"), total=F.sum("id")
        )
        active_files = get_input_files(second_df) + get_input_files(
            materialize(second_df)
        )
        assert metrics == {"total": 3}
        assert all(map(Path.exists, active_files)) and not any(
            map(Path.exists, get_input_files(first_df))
        )
    assert not any(map(Path.exists, active_files))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert get_shared_root(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn", {}))
