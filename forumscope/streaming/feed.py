"""Shared file source, checkpointing and sink utilities for streaming jobs.

On restart, Spark reprocesses any unfinished micro-batch from the checkpoint. Every job writes its
batches idempotently, so each row is counted exactly once.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forumscope.session import temporary_settings
from forumscope.sources import files
from forumscope.sources.merge_table import MergeTable, Resolver, last_write_wins
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import Table

# Use RocksDB to keep growing state on disk instead of the heap. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_REPLAY_FILE_BYTES = 8 << 20
_REPLAY_PARTITION_BYTES = 512 << 10

_starting = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    query: StreamingQuery
    #: Reads the output the job has written so far.
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, a job polls continuously. Without one, it
    processes the available files and stops, resuming from ``checkpoint`` on the next run.
    ``partitions`` overrides the number of shuffle partitions, and thus of state store partitions.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    files_per_batch: int = 1_000
    interval: str | None = None
    partitions: int | None = None

    def read(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        conf = self.spark.conf
        with _starting:
            query_conf = {
                name: conf.get(name, value) for name, value in _STATE_SETTINGS.items()
            }
            if self.partitions:
                query_conf["spark.sql.shuffle.partitions"] = str(self.partitions)
            # A query copies the session config at startup, so it can be restored immediately.
            with temporary_settings(self.spark, query_conf):
                return writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint
                )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows."""
        writer = df.writeStream.outputMode("update")
        return self.start(
            writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        )

    def merge_into(
        self, df: DataFrame, table_path: str, resolve: Resolver
    ) -> RunningJob:
        """Start a job that merges each micro-batch of ``df`` into the table at ``table_path``."""
        table = MergeTable.for_rows(df, table_path, resolve)
        return RunningJob(self.for_each_batch(df, table.merge), table.read)

    def keep_totals(self, agg_df: DataFrame, table_path: str, *keys: str) -> RunningJob:
        """Start a job that upserts a streaming aggregate, writing only the groups that changed."""
        return self.merge_into(agg_df, table_path, last_write_wins(*keys))


def replay(
    spark: SparkSession, table: Table, data_dir: str, n_batches: int = 3
) -> Feed:
    """Create a feed that replays a stored table in approximately ``n_batches`` micro-batches."""
    df = table.load(spark, data_dir)
    n_bytes = files.get_size_in_bytes(spark, table.path_in(data_dir))
    n_cores = spark.sparkContext.defaultParallelism
    target_files = n_batches * min(
        n_cores, n_bytes // (n_batches * _REPLAY_FILE_BYTES) + 1
    )
    source_dir = new_scratch_path(spark, "feed")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / target_files)).parquet(
        source_dir
    )
    n_files = sum(
        name.endswith(".parquet") for name in files.list_names(spark, source_dir)
    )
    files_per_batch = max(1, round(n_files / n_batches))
    # Each micro-batch commits every state partition, so use fewer partitions for small tables.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(shuffle_partitions, n_bytes // _REPLAY_PARTITION_BYTES + 1)
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    return Feed(
        spark, source_dir, checkpoint_dir, files_per_batch, partitions=n_partitions
    )
