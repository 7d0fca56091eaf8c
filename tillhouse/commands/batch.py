"""Batch commands for extraction, the data lake and the warehouse."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillhouse.commands.report import report_check_results
from tillhouse.plans.change_capture import apply_changes
from tillhouse.plans.click_lake import run_click_lake
from tillhouse.plans.features import rebuild_features
from tillhouse.plans.lake import LakePaths, ingest_bronze, upsert_silver, run_lake
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.extraction import SourceStream, sync_streams
from tillhouse.sources.order_events import explode_line_items, read_event_documents
from tillhouse.sources.raw_files import load_new_files
from tillhouse.storage import topic_policies
from tillhouse.storage.tables import read_table, replace_table
from tillhouse.storage.upsert import upsert


def sync(
    spark: SparkSession,
    streams: list[str],
    target_prefix: str,
    ties: bool = False,
    full_refresh: bool = False,
) -> None:
    """Extract source streams into the raw zone. Specify each stream as NAME:CURSOR_COLUMN:SOURCE_PATH."""
    stream_specs = (stream.split(":", 2) for stream in streams)
    sources = {
        SourceStream(name, cursor, ties): read_table(spark, path)
        for name, cursor, path in stream_specs
    }
    sync_streams(sources, target_prefix, full_refresh)


def load_files(
    spark: SparkSession,
    raw: str,
    schema: str,
    target: str,
    checkpoint: str,
    load_no: int,
    file_format: str = "json",
) -> None:
    """Incrementally append raw files that have not been loaded yet. Specify the schema as "name type, ..."."""
    load_new_files(spark, raw, file_format, schema, target, checkpoint, load_no)


def order_items(spark: SparkSession, documents: str, target: str) -> None:
    """Flatten a directory of JSON order events to one row per line item."""
    replace_table(explode_line_items(read_event_documents(spark, documents)), target)


def bronze(
    spark: SparkSession,
    raw: str,
    bronze: str,
    quarantine: str,
    infer_schema: bool = False,
) -> None:
    """Upsert orders from a directory of JSON Lines files into the bronze table."""
    ingest_bronze(spark, raw, bronze, quarantine, infer_schema)


def silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    quarantine: str,
    report: str | None = None,
) -> None:
    """Upsert cleaned bronze orders into the silver table and report the changes per day."""
    upsert_silver(spark, bronze, silver, quarantine, report)


def features(spark: SparkSession, silver: str, features: str) -> None:
    """Rebuild the user features from the silver table."""
    rebuild_features(spark, silver, features)


def lake(spark: SparkSession, root: str, raw: str | None = None) -> None:
    """Run the bronze, silver and features jobs using the default layout under a root directory."""
    run_lake(spark, LakePaths.under(root, raw))


def click_lake(spark: SparkSession, raw: str, root: str) -> None:
    """Incrementally load the archived web events topic through bronze into silver."""
    run_click_lake(spark, raw, root)


def warehouse(
    spark: SparkSession, root: str, orders: str, payments: str, web_events: str
) -> bool:
    """Publish the staging views and the marts from three raw tables, then run the model tests."""
    return report_check_results(
        Warehouse.open(spark, root).run(orders, payments, web_events)
    )


def merge(
    spark: SparkSession,
    source: str,
    target: str,
    keys: list[str],
    updates: list[str] = (),
) -> None:
    """Upsert one table into another. Specify each update as COLUMN=EXPRESSION, using t (target) and s (source)."""
    upsert(
        read_table(spark, source),
        target,
        keys,
        dict(update.split("=", 1) for update in updates),
    )


def mirror(spark: SparkSession, changes: str, key: str, target: str) -> None:
    """Apply a batch of CDC records to a mirror table."""
    apply_changes(read_table(spark, changes), key, target)


def compact(spark: SparkSession, topic: str, target: str, keyless: str) -> None:
    """Compact a stored topic to the latest message per key."""
    topic_policies.compact_topic(read_table(spark, topic), target, keyless)


def prune(
    spark: SparkSession,
    topic: str,
    retention_days: float,
    as_of: datetime | None = None,
) -> None:
    """Delete expired messages from a stored topic. A retention of -1 keeps all messages."""
    topic_policies.enforce_retention(
        spark, topic, retention_days, as_of or datetime.now(UTC)
    )
