"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope import tables
from shelfscope.session import build_session

INPUT_TABLES = (
    *tables.WAREHOUSE_TABLES,
    tables.DUMP_LINES,
    tables.REVIEW_FEED,
    tables.PRODUCT_FEED,
    tables.REMOVAL_REQUESTS,
    tables.MARKETPLACE_REVIEW,
)

# Keep buffers small because the test JVM runs thousands of tiny tasks.
LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_local_session(**settings: str) -> SparkSession:
    spark = build_session(LOCAL_SETTINGS | settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(
    spark: SparkSession, table: tables.Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """A DataFrame with the columns of a table or of a DDL string."""
    ddl = table if isinstance(table, str) else table.ddl
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Tables with no rows supplied are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table.ddl, rows_by_table.pop(table.name, ()))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the local paths of the files a DataFrame reads."""
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def read_strings_on_disk(folder: Path) -> set[str]:
    """Return all string values in Parquet files under a folder, including unreferenced files."""

    def iter_strings(value: object) -> Iterator[str]:
        if isinstance(value, str):
            yield value
        elif isinstance(value, (list, dict)):
            for item in value.values() if isinstance(value, dict) else value:
                yield from iter_strings(item)

    arrow_tables = (
        pq.read_table(file) for file in folder.rglob("*.parquet") if file.is_file()
    )
    return set(iter_strings([table.to_pylist() for table in arrow_tables]))


@contextmanager
def recorded_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Record Spark's event log within the block. The yielded list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    events = []
    folder.mkdir()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().split("\n")[:-1])


def extract_physical_plans(events: list[dict]) -> list[str]:
    """Return the initial physical plan of each query in an event log."""
    start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    return [event["physicalPlanDescription"] for event in start_events]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in a folder."""
    connection = duckdb.connect(config={"threads": 2})
    for table in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def _row_sort_key(row: tuple) -> str:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr([non_float_values, row])


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _close(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-12, abs_tol=1e-12)
    return got == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly these rows, in any order, within float tolerance."""
    got = collect_rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(got, expected):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(got) == len(expected), f"{len(got)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the result of running the SQL on a folder's tables."""
    expected = pa.table(connect_duckdb(folder).sql(sql))
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_rows(df, _to_sorted_tuples(expected))
