"""Run NumPy and Arrow code on size-limited batches in Spark's Python workers."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from threading import RLock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfscope
from shelfscope.llm.arrays import run_offsets
from shelfscope.session import set_default_configs
from shelfscope.sources.folders import UniqueFolder
from shelfscope.sources.scratch import get_shared_root

Columns = Sequence[Sequence]

# Intermediate arrays are dozens of times larger than the text, so limit batches by bytes, not rows.
BATCH_BYTES = 2 << 20

_distribution_lock = RLock()


@cache
def _get_shared_files_dir(context: SparkContext) -> UniqueFolder:
    """Return the directory for files distributed to executors.

    It outlives any scratch scope because executors added later fetch every distributed file.
    """
    spark = SparkSession.builder.getOrCreate()
    return UniqueFolder(spark, get_shared_root(spark), f"files-{context.applicationId}")


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all executors and return its name for `SparkFiles.get`."""
    name = hashlib.sha256(content).hexdigest()[:32] + suffix
    context = spark.sparkContext
    with _distribution_lock:
        folder = _get_shared_files_dir(context)
        if not folder.holds(name):
            folder.create_bytes(name, content)
            add_file = context.addPyFile if suffix == ".zip" else context.addFile
            add_file(f"{folder.path}/{name}")
    return name


@cache
def _build_library_archive() -> bytes:
    root = Path(shelfscope.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and set the Arrow batch size limit if it is unset."""
    set_default_configs(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )
    distribute_file(spark, _build_library_archive(), ".zip")


def _resolve_schemas(df: DataFrame, ddl: str) -> tuple[StructType, pa.Schema]:
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Columns],
    ddl: str,
) -> DataFrame:
    """Add the columns defined in `ddl`, replacing any existing columns with the same names.

    `func` takes one Arrow array per input and returns one sequence per new column. Only the
    inputs are serialized to Python, and only once, even if the caller filters on a new column.
    """
    schema, arrow_schema = _resolve_schemas(df, ddl)

    def compute_batch(*columns):
        return _to_record_batch(func(*columns), arrow_schema).to_struct_array()

    computed = F.arrow_udf(compute_batch, schema)(*inputs)
    replaced = {name.lower() for name in schema.names}
    passthrough = (
        name.replace("`", "``") for name in df.columns if name.lower() not in replaced
    )
    return df.select(
        *(f"`{name}`" for name in passthrough), F.inline(F.array(computed))
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Map each partition's batches to any number of rows, returned as sequences of columns."""
    schema, arrow_schema = _resolve_schemas(df, ddl)

    def process_partition(batches):
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_batches(df: DataFrame, func: Callable[..., Columns], ddl: str) -> DataFrame:
    """Map each batch, passed as one Arrow array per column, to any number of rows."""
    return map_partitions(
        df, lambda batches: (func(*batch.columns) for batch in batches), ddl
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
) -> DataFrame:
    """Map each group to any number of rows. The caller must ensure that group sizes are bounded."""
    schema, arrow_schema = _resolve_schemas(df, ddl)

    def process_group(group: pa.Table) -> pa.Table:
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([_to_record_batch(func(batch), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like `map_groups`, but for many mostly small groups with non-null numeric keys.

    `func` takes a batch of complete groups, sorted by `keys` and `order`, and the group offsets.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            pending = [batch[offsets[-1] :]]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
        for group in pending:
            yield from func(group, np.array([0, len(group)]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        ddl,
    )
