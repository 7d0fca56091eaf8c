"""Full-refresh and cursor-based incremental extraction from external systems into the raw zone.

A stream's source can be any DataFrame, such as a JDBC table or an export directory. The cursor predicate is
a simple comparison with a literal, so Spark pushes it down to the source.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from tillhouse.session import run_concurrently
from tillhouse.storage import files
from tillhouse.storage.folders import overwrite_partitions, replace_folder


@dataclass(frozen=True)
class SourceStream:
    """A stream from an external system, with a cursor column that increases on every insert or update.

    Set ``ties`` if rows with the last cursor value can still arrive after a sync, as in a bulk update.
    Rows with that value are then re-read and deduplicated, so the target holds each distinct row once.
    """

    name: str
    cursor: str
    ties: bool = False


CHARGES = SourceStream("charges", "created_at")
REFUNDS = SourceStream("refunds", "created_at")


def crm_stream(name: str) -> SourceStream:
    """Define a stream for a CRM object, such as accounts or opportunities."""
    return SourceStream(name, "system_modstamp", ties=True)


def sync_streams(
    sources: Mapping[SourceStream, DataFrame],
    target_prefix: str,
    full_refresh: bool = False,
) -> dict[str, DataFrame]:
    """Sync each stream to the directory ``target_prefix + name`` and return the targets by stream name."""
    if not sources:
        return {}
    syncs = [
        partial(sync_stream, source, stream, target_prefix, full_refresh)
        for stream, source in sources.items()
    ]
    targets = run_concurrently(next(iter(sources.values())).sparkSession, syncs)
    return {stream.name: target for stream, target in zip(sources, targets)}


def sync_stream(
    source: DataFrame,
    stream: SourceStream,
    target_prefix: str,
    full_refresh: bool = False,
) -> DataFrame:
    """Append source rows newer than the saved cursor, and return the target with each row's ``sync_no``.

    Each sync writes its own partition before logging the new cursor. If it fails in between, the retry
    reuses the sync number and overwrites that partition, so retries are idempotent. A full refresh
    replaces both the target and its sync log, and restarts at sync 1.
    """
    spark = source.sparkSession
    target_path = target_prefix + quote(stream.name, safe="")
    log_dir = f"{target_path}/_syncs"
    reader = spark.read.schema(
        StructType([*source.schema, StructField("sync_no", IntegerType())])
    )

    last_sync = None if full_refresh else _read_last_sync(spark, log_dir)
    sync_no, cursor = (
        (last_sync["sync_no"] + 1, last_sync["cursor"]) if last_sync else (1, None)
    )
    rows = source.distinct() if stream.ties else source
    if cursor is not None:
        cursor_col = F.col(stream.cursor)
        cursor_value = _parse_cursor(source, stream, cursor)
        if stream.ties:
            already_synced = reader.parquet(target_path).filter(
                (cursor_col == cursor_value) & (F.col("sync_no") < sync_no)
            )
            rows = rows.filter(cursor_col >= cursor_value).subtract(
                already_synced.drop("sync_no")
            )
        else:
            rows = rows.filter(cursor_col > cursor_value)

    observation = Observation()
    rows = rows.observe(
        observation,
        _serialize_max_cursor(source, stream).alias("cursor"),
        F.count("*").alias("row_count"),
    )
    rows = rows.withColumn("sync_no", F.lit(sync_no))
    if full_refresh:
        replace_folder(rows, target_path, ["sync_no"])
    else:
        overwrite_partitions(rows, target_path, "sync_no")

    metrics = observation.get
    if not metrics.get("row_count"):
        metrics = {"cursor": cursor, "row_count": 0}
    files.write_json(
        spark,
        f"{log_dir}/{sync_no}",
        {"sync_no": sync_no, **metrics, "at": datetime.now(UTC).isoformat()},
    )
    return reader.parquet(target_path)


def _read_last_sync(spark: SparkSession, log_dir: str) -> dict | None:
    sync_nos_desc = sorted(
        map(int, files.glob_names(spark, f"{log_dir}/[0-9]*")), reverse=True
    )
    return next(
        filter(
            None,
            (
                files.read_json(spark, f"{log_dir}/{sync_no}")
                for sync_no in sync_nos_desc
            ),
        ),
        None,
    )


def _has_timestamp_cursor(source: DataFrame, stream: SourceStream) -> bool:
    return source.schema[stream.cursor].dataType == TimestampType()


def _serialize_max_cursor(source: DataFrame, stream: SourceStream) -> Column:
    """Aggregate the max cursor as a string. Timestamps use epoch microseconds to be time zone independent."""
    max_cursor = F.max(stream.cursor)
    return (
        F.unix_micros(max_cursor)
        if _has_timestamp_cursor(source, stream)
        else max_cursor
    ).cast("string")


def _parse_cursor(
    source: DataFrame, stream: SourceStream, serialized_cursor: str
) -> Column:
    if _has_timestamp_cursor(source, stream):
        return F.timestamp_micros(F.lit(int(serialized_cursor)))
    return F.lit(serialized_cursor).cast(source.schema[stream.cursor].dataType)
