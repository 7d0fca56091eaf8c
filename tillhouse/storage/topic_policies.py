"""Log compaction and retention for topics stored as Parquet tables of messages."""

import hashlib
import io
import re
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.times import utc_day
from tillhouse.operators.dedup import keep_max_per_key
from tillhouse.schemas import MESSAGE
from tillhouse.storage import files
from tillhouse.storage.folders import repartition_for_write, write_empty_partitions
from tillhouse.storage.tables import replace_table

KEEP_FOREVER = -1

# Retention period for each of the shop's topics.
RETENTION_DAYS = {"web_events": 7, "orders": KEEP_FOREVER, "fraud_alerts": 3}

_PARTITION_COLUMN = "received_date"


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest message per key, dropping keys whose latest message is a tombstone (null payload)."""
    latest_df = keep_max_per_key(
        messages.where(F.isnotnull("msg_key")), ["msg_key"], ["log_offset"]
    )
    return latest_df.where(F.isnotnull("payload"))


def compact_topic(
    messages: DataFrame, compacted_path: str, keyless_path: str
) -> DataFrame:
    """Write and return the compacted log. Messages with a null key are written to ``keyless_path``."""
    replace_table(messages.where(F.isnull("msg_key")), keyless_path)
    return replace_table(compact(messages), compacted_path)


def append_to_topic(messages: DataFrame, path: str) -> None:
    """Append messages to a stored topic, partitioned by UTC arrival date."""
    output_df = messages.select(
        *MESSAGE.names, utc_day("received_at").alias(_PARTITION_COLUMN)
    )
    repartition_for_write(output_df, _PARTITION_COLUMN).write.mode(
        "append"
    ).partitionBy(_PARTITION_COLUMN).parquet(path)


def read_stored_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages of a stored topic, whether it is unpartitioned or partitioned by date."""
    return spark.read.schema(MESSAGE).parquet(path, recursiveFileLookup=True)


def enforce_retention(
    spark: SparkSession, path: str, retention_days: float, as_of: datetime
) -> DataFrame:
    """Delete messages received more than ``retention_days`` before ``as_of``, and return the remaining messages.

    Only files with expired messages are rewritten. A fully expired date partition is truncated. All other files
    keep their names, because consumers track files by name and would otherwise read messages twice.
    """
    if retention_days == KEEP_FOREVER:
        return read_stored_topic(spark, path)
    if retention_days < 0:
        raise ValueError(
            f"Retention is a number of days or {KEEP_FOREVER}, not {retention_days}."
        )
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} is the output of a stream, whose log of files would no longer be true."
        )

    cutoff = as_of.astimezone(UTC) - timedelta(days=retention_days)
    expired_df = read_stored_topic(spark, path).where(F.col("received_at") < cutoff)
    expired_partitions, files_to_prune = set(), []
    for (file_url,) in expired_df.select("_metadata.file_path").distinct().collect():
        partition_match = re.fullmatch(
            rf"(.*/{_PARTITION_COLUMN}=(\d{{4}}-\d\d-\d\d))/[^/]+", unquote(file_url)
        )
        if partition_match and partition_match[2] < cutoff.date().isoformat():
            expired_partitions.add(partition_match[1])
        else:
            files_to_prune.append(file_url)
    write_empty_partitions(spark, expired_partitions, MESSAGE)
    if files_to_prune:
        _prune_expired_messages(
            cutoff, files_to_prune, files.make_staging_folder(spark, path), spark
        )
    return read_stored_topic(spark, path)


def _prune_expired_messages(
    cutoff: datetime, file_urls: list[str], staging_path: str, spark: SparkSession
) -> None:
    """Rewrite each file in place, keeping only the messages received at or after ``cutoff``."""
    messages = spark.read.parquet(*map(unquote, file_urls))
    retained_df = messages.withColumn("file", F.sha1("_metadata.file_path")).where(
        F.col("received_at") >= cutoff
    )
    retained_df.repartition("file").write.option("maxRecordsPerFile", 0).partitionBy(
        "file"
    ).parquet(staging_path, "append")

    empty_parquet = io.BytesIO()
    pq.write_table(to_arrow_schema(messages.schema).empty_table(), empty_parquet)
    for file_url in file_urls:
        partition_path = (
            f"{staging_path}/file={hashlib.sha1(file_url.encode()).hexdigest()}"
        )
        if not files.exists(spark, partition_path):
            files.write_bytes(
                spark, f"{partition_path}/part-empty", empty_parquet.getvalue()
            )
        (part_file,) = files.glob_names(spark, f"{partition_path}/part-*")
        files.commit_path(spark, f"{partition_path}/{part_file}", unquote(file_url))
