"""Write a stream to a warehouse with exactly-once semantics.

Spark replays an unfinished micro-batch from its checkpoint with the same batch ID. A batch's writes
and its ID are committed in one warehouse transaction, so on replay the batch is either fully
committed or absent. The checkpoint is stored in the warehouse directory to keep the two together.

Key lookups use the table indexes, so a batch reads only the files that contain one of its keys,
regardless of the total number of files.

No job sets a watermark, because every job must count arbitrarily late entries. State therefore
grows with the feed, and is stored in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfscope.operators.joins import anti_join_large, filter_to_batch_range
from shelfscope.operators.partitions import compute_task_count
from shelfscope.session import set_default_configs, temporary_settings
from shelfscope.sources.scratch import materialize, scratch_scope
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import Table

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each state partition has its own off-heap write buffer, and there may be hundreds of them.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partitioning settings for a file stream.

    With an `interval` such as "1 minute" the job keeps polling for files. Without one it processes
    the available files and returns, which suits scheduled runs. `state_partitions` overrides the
    session's shuffle partition count for the stream's state, and only applies to the first run.
    A stream bootstrapped from a stored table uses more partitions if that table requires them.
    """

    files_per_batch: int = 10_000
    interval: str | None = None
    state_partitions: int | None = None

    def with_room_for(self, spark: SparkSession, n_keys: int) -> Pace:
        """Return a copy with enough state partitions for an initial batch of `n_keys` keys."""
        configured_partitions = self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return replace(
            self,
            state_partitions=max(
                configured_partitions, compute_task_count(spark, n_keys)
            ),
        )

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a reader that processes files in modification time order, regardless of age."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def read_feed(self, spark: SparkSession, feed: Table, feed_dir: str) -> DataFrame:
        return self.reader(spark).schema(feed.ddl).parquet(str(feed_dir))


def deduplicate_stream(
    stream_df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in the first batch containing it, with the values of its lowest entry_id.

    `dropDuplicates` would keep an arbitrary row within a batch and shuffle all duplicates of a key
    to one task, so this uses an aggregation in update mode. `current_timestamp` is constant for a
    micro-batch and its replays, so a key is new if and only if it has a single batch timestamp.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            *(F.min_by(name, "entry_id").alias(name) for name in value_cols),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def filter_unlogged_entries(
    warehouse: Warehouse, log_table: Table, entries_df: DataFrame
) -> DataFrame:
    """Return the entries of a materialized batch that are not yet in `log_table`.

    Only log files that may contain one of the entries are read.
    """
    if not warehouse.paths(log_table):
        return entries_df
    candidates_df = warehouse.read_candidates(
        log_table, entries_df.select(*log_table.key)
    )
    return anti_join_large(
        entries_df,
        filter_to_batch_range(candidates_df, entries_df, "entry_id"),
        log_table.key,
    )


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable,
    trigger_config: Pace,
    save_batch: Callable = materialize,
) -> None:
    """Materialize each micro-batch with `save_batch`, then run `apply_batch` in one transaction."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Replayed batches must be computed too, so that Spark updates its state store.
            saved_batch = save_batch(batch_df)
            if batch_id > warehouse.last_batch(name):
                with warehouse.change():
                    apply_batch(saved_batch)
                    warehouse.record_batch(name, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    set_default_configs(warehouse.spark, STATE_STORE_SETTINGS)
    partition_settings = {
        "spark.sql.shuffle.partitions": str(trigger_config.state_partitions)
    }
    with temporary_settings(
        warehouse.spark, partition_settings if trigger_config.state_partitions else {}
    ):
        query = writer.start()
    query.awaitTermination()
