"""Queries for source extraction, file ingestion, change data capture (CDC) and topic maintenance."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_day
from tillhouse.operators.frames import union_all, union_labelled
from tillhouse.plans import change_capture
from tillhouse.plans.lake import reconcile_silver
from tillhouse.queries.shop import FIRST_RUN, PRESENT, SECOND_RUN, Shop, is_before
from tillhouse.schemas import MESSAGE
from tillhouse.session import run_concurrently
from tillhouse.sources.extraction import (
    CHARGES,
    REFUNDS,
    crm_stream,
    sync_stream,
    sync_streams,
)
from tillhouse.sources.inference import infer_fields
from tillhouse.sources.order_events import explode_line_items
from tillhouse.sources.raw_files import load_new_files
from tillhouse.storage import topic_policies
from tillhouse.storage.tables import read_table
from tillhouse.streaming.rules import high_value_alerts


def payments_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges and refunds after four daily cursor-based syncs. The last sync finds no new records."""
    shop = Shop(spark, data_dir)
    sources = {CHARGES: shop.table("raw_payments"), REFUNDS: shop.table("raw_refunds")}
    for predicate in (
        is_before("created_at", FIRST_RUN),
        is_before("created_at", SECOND_RUN),
        F.lit(True),
        F.lit(True),
    ):
        snapshots = {stream: df.filter(predicate) for stream, df in sources.items()}
        targets = sync_streams(snapshots, shop.output("payments_"))

    id_columns = {"charges": "payment_id", "refunds": "refund_id"}
    columns = ["amount", "currency", "created_at", "sync_no"]
    records = {
        name: df.select(F.col(id_columns[name]).alias("record_id"), *columns)
        for name, df in targets.items()
    }
    return union_labelled(records, "stream_name")


def payments_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges after an incremental sync, a full refresh that overwrites it, and another incremental sync."""
    shop = Shop(spark, data_dir)
    charges = shop.table("raw_payments")
    prefix = shop.output("payments_")
    sync_stream(charges.filter(is_before("created_at", FIRST_RUN)), CHARGES, prefix)
    sync_stream(charges, CHARGES, prefix, full_refresh=True)
    return sync_stream(charges, CHARGES, prefix).drop("sync_no")


def crm_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CRM record versions after three syncs. The first sync runs partway through a bulk update."""
    shop = Shop(spark, data_dir)
    records = shop.table("crm_records").select(
        "stream_name", "record_id", "system_modstamp", "payload"
    )
    name = F.col("stream_name")
    known = ("accounts", "opportunities")
    filters = {crm_stream(stream): name == stream for stream in known} | {
        crm_stream("others"): ~name.isin(*known)
    }
    modified_at = F.col("system_modstamp")
    mid_update = (modified_at < FIRST_RUN) | (
        (modified_at == FIRST_RUN) & F.col("record_id").rlike(r"[0-9]\z")
    )
    for snapshot in (records.filter(mid_update), records, records):
        sources = {
            stream: snapshot.filter(predicate) for stream, predicate in filters.items()
        }
        targets = sync_streams(sources, shop.output("crm_"))
    return union_all(targets.values())


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order log after three incremental loads of daily files, including late-arriving older files."""
    shop = Shop(spark, data_dir)
    raw_path, target_path, checkpoint_path = map(
        shop.output, ("raw", "bronze", "checkpoint")
    )
    received_at = F.col("received_at")
    is_on_time = (received_at >= datetime(2026, 1, 8, tzinfo=UTC)) & (
        received_at < FIRST_RUN
    )
    for load_no, predicate in enumerate((is_on_time, ~is_on_time, None), start=1):
        if predicate is not None:
            topic_policies.append_to_topic(
                shop.table("order_log").filter(predicate), raw_path
            )
        bronze = load_new_files(
            spark, raw_path, "parquet", MESSAGE, target_path, checkpoint_path, load_no
        )
    return bronze.select(
        "log_offset",
        "msg_key",
        "payload",
        utc_day(received_at).alias("file_date"),
        "load_no",
    )


def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, presence and nulls of each top-level field across all messages in both topics."""
    return infer_fields(
        union_labelled(Shop(spark, data_dir).topics(), "topic"), by=["topic"]
    )


def order_event_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested order events into one typed row per line item."""
    return explode_line_items(Shop(spark, data_dir).table("order_events"))


def orders_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order CDC records in two batches and return the replica table."""
    shop = Shop(spark, data_dir)
    changes = shop.table("order_changes")
    replica_path = shop.output("orders")
    for predicate in (is_before("ts_ms", FIRST_RUN), ~is_before("ts_ms", FIRST_RUN)):
        change_capture.apply_changes(
            changes.filter(predicate), "order_id", replica_path
        )
    return read_table(spark, replica_path).drop("lsn")


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    changes = Shop(spark, data_dir).table("order_changes")
    return change_capture.version_history(
        changes, "order_id", "user_id", "status", "total_amount"
    )


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a snapshot of the orders table as of the start of February from its history."""
    changes = Shop(spark, data_dir).table("order_changes")
    history = change_capture.effective_history(
        changes, "order_id", "user_id", "status", "total_amount"
    )
    return change_capture.rows_as_of(history, FIRST_RUN)


def lake_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are missing from the lake, retained after deletion, or inconsistent with the source."""
    shop = Shop(spark, data_dir)
    return reconcile_silver(shop.current_orders(), shop.table("order_changes"))


def order_items_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with mismatches between the orders and order items CDC data."""
    shop = Shop(spark, data_dir)
    return change_capture.reconcile_items(
        shop.table("order_changes"), shop.table("order_item_changes")
    )


def compact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the orders topic to the latest message per key."""
    shop = Shop(spark, data_dir)
    compacted = topic_policies.compact_topic(
        shop.table("order_log"), shop.output("orders"), shop.output("keyless")
    )
    return compacted.select("msg_key", "log_offset", "received_at", "payload")


def retention_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages remaining in the three stored topics after the nightly retention run."""
    shop = Shop(spark, data_dir)
    topics = {
        "web_events": shop.table("web_event_log"),
        "orders": shop.table("order_log"),
        "fraud_alerts": high_value_alerts(shop.table("order_log"), *MESSAGE.names),
    }
    paths = {name: shop.output(name) for name in topics}

    def write_and_apply_retention(name: str) -> DataFrame:
        topic_policies.append_to_topic(topics[name], paths[name])
        days = topic_policies.RETENTION_DAYS[name]
        retained = topic_policies.enforce_retention(
            spark, paths[name], days, as_of=PRESENT + timedelta(hours=2)
        )
        return retained.select(F.lit(name).alias("topic"), "log_offset", "received_at")

    return union_all(
        run_concurrently(
            spark, [partial(write_and_apply_retention, name) for name in topics]
        )
    )
