"""Streaming query startup, checkpointing and state store configuration."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.operators.dedup import BUCKETS_PER_TASK
from tillhouse.session import runs_locally, shuffle_partitions
from tillhouse.storage import files

BatchHandler = Callable[[DataFrame, int], object]
"""A callback that takes a micro-batch and its id. It is called again when a batch is replayed after a crash."""

# RocksDB keeps state on disk, so heap size does not limit it. Changelog checkpointing uploads only a batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local disk, renames are atomic and Hadoop writes checksums, so Spark does not need to handle either.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Spark rejects an aggregation after a Python stateful operator because a watermark could drop its rows.
# These jobs have no watermark, so the check is safe to disable.
ID_BUCKET_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

IDS_PER_BUCKET = 8_192

_ID_BUCKETS_FILE = "id_buckets.json"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger configuration of a streaming job.

    Without an ``interval`` such as "10 seconds", the job processes all available data and stops. A checkpoint
    is tied to one job and its outputs: to start from scratch, use a new checkpoint and new outputs.

    For a web event backfill, set ``backlog`` to the approximate number of rows it will process in a few large batches.
    """

    checkpoint: str
    interval: str | None = None
    backlog: int | None = None

    def folder(self, name: str) -> str:
        """Return the path of an internal table under the job's checkpoint directory."""
        return f"{self.checkpoint}/tables/{name}"

    def part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def id_buckets(self, spark: SparkSession) -> int | None:
        """Return the number of id deduplication buckets for a backfill, or None for other runs.

        The value is fixed once the checkpoint has been created.
        """
        path = self.folder(_ID_BUCKETS_FILE)
        if self.backlog is not None and not files.exists(
            spark, f"{self.checkpoint}/metadata"
        ):
            min_buckets = BUCKETS_PER_TASK * shuffle_partitions(spark)
            files.write_json(
                spark,
                path,
                {"buckets": max(min_buckets, self.backlog // IDS_PER_BUCKET)},
            )
        return (files.read_json(spark, path) or {}).get("buckets")

    def start(
        self, rows: DataFrame, start_query: Callable[[DataStreamWriter], StreamingQuery]
    ) -> StreamingQuery:
        """Start a query. ``start_query`` receives a writer with checkpoint and trigger set, and chooses the sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = rows.sparkSession
        settings = dict(STATE_SETTINGS)
        if runs_locally(spark):
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if files.is_on_local_disk(spark, self.checkpoint):
            settings |= LOCAL_DISK_SETTINGS
        if files.exists(spark, self.folder(_ID_BUCKETS_FILE)):
            settings |= ID_BUCKET_SETTINGS
        with _QUERY_START_LOCK, _temporary_conf_defaults(spark, settings):
            return start_query(
                rows.writeStream.option("checkpointLocation", self.checkpoint).trigger(
                    **trigger
                )
            )

    def for_each_batch(
        self, rows: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query whose ``handler`` reads each micro-batch once."""
        return self.start(
            rows, lambda writer: writer.outputMode(mode).foreachBatch(handler).start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are unset in the session, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
