"""Queries that run a streaming job until it has caught up and return its stored output."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions import strict_json
from tillhouse.functions.alerts import format_order_alert
from tillhouse.operators.compare import count_differences
from tillhouse.queries.shop import FIRST_RUN, REPLAY_BATCHES, Shop, is_before
from tillhouse.schemas import MESSAGE, ORDER
from tillhouse.sources.messages import DEAD_LETTER_SCHEMA
from tillhouse.sources.topics import read_topic, stream_table
from tillhouse.storage.catalog import Schema
from tillhouse.storage.tables import read_table
from tillhouse.streaming import (
    activity,
    fraud,
    landing,
    mirrors,
    orders,
    patterns,
    products,
    rules,
    sessions,
    sinks,
)
from tillhouse.streaming.dead_letters import replay_orders, validate_and_route_orders
from tillhouse.streaming.latency import measure_alert_latency
from tillhouse.streaming.runtime import await_all


def fraud_detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an alert for each order message with an amount above 1200."""
    return _publish_and_read(
        Shop(spark, data_dir), "order_log", rules.high_value_alerts
    )


def stock_deduction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a stock deduction for each add-to-cart message."""
    return _publish_and_read(
        Shop(spark, data_dir), "web_event_log", rules.stock_deductions
    )


def session_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an activity signal for each web event message."""
    return _publish_and_read(
        Shop(spark, data_dir), "web_event_log", rules.session_signals
    )


def reconcile_stream_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count mismatches between streamed stock deductions and add-to-cart events in the warehouse."""
    stream_df = stock_deduction_stream(spark, data_dir).select(
        "product_id", F.col("timestamp").alias("timestamp_ms")
    )
    batch_df = (
        Shop(spark, data_dir)
        .table("raw_web_events")
        .filter(F.col("event_type") == "add_to_cart")
    )
    return count_differences(
        stream_df, batch_df.select(*stream_df.columns), "stream_count", "batch_count"
    )


def fraud_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat notifications queued in the outbox, one per high-value alert."""
    shop = Shop(spark, data_dir)
    outbox = _append_and_read(
        shop, rules.build_fraud_notifications(shop.stream("order_log"))
    )
    return outbox.select(
        "log_offset",
        "total_amount",
        F.get_json_object("notification", "$.text").alias("alert_text"),
    )


def fraud_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fraud detection throughput and alert latency over the full order log."""
    shop = Shop(spark, data_dir)
    return measure_alert_latency(spark, shop.path("order_log"), shop.scratch)


def fraud_patterns_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published burst and outlier alerts with their notifications after two job restarts."""
    shop = Shop(spark, data_dir)
    topic_path, sink_path, outbox_path = map(
        shop.output, ("orders", "alerts", "outbox")
    )
    order_log = shop.table("order_log")
    offset = F.col("log_offset")
    first_cutoff, second_cutoff = order_log.agg(
        F.percentile_approx(offset, [1 / 3, 2 / 3])
    ).first()[0] or (0, 0)
    for predicate in (
        offset < first_cutoff,
        offset.between(first_cutoff, second_cutoff),
        offset > second_cutoff,
    ):
        order_log.filter(predicate).write.mode("append").parquet(topic_path)
        alerts = patterns.build_pattern_alerts(read_topic(spark, topic_path))
        patterns.publish_alerts(
            alerts, sink_path, outbox_path, shop.stream_run()
        ).awaitTermination()
    published = spark.read.json(sink_path, patterns.PATTERN_ALERT_SCHEMA).withColumn(
        "alert_text", format_order_alert()
    )
    notifications = spark.read.json(outbox_path, "text string").select(
        F.col("text").alias("alert_text")
    )
    return published.join(notifications, "alert_text", "left_semi").select(
        *alerts.columns, "alert_text"
    )


def record_rule_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom rule to web events to extract the session ID and device type of each checkout."""

    def extract_checkout_session(event: Column) -> Column:
        session_id, device_type = (
            strict_json.as_string(event[name]) for name in ("session_id", "device_type")
        )
        return F.when(
            event["event_type"] == "checkout",
            F.concat(session_id, F.lit("|"), device_type),
        )

    shop = Shop(spark, data_dir)
    payload = F.col("payload")
    schema = StructType.fromDDL(
        "event_type string, session_id variant, device_type variant"
    )
    checkout_session = F.transform(
        F.array(strict_json.parse_object(payload, schema)), extract_checkout_session
    )[0]
    rule = F.when(
        strict_json.might_contain_string(payload, "checkout"), checkout_session
    )
    return _append_and_read(shop, rules.apply_rule(shop.stream("web_event_log"), rule))


def web_events_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the web events topic, partitioned by event date, and return the archived messages."""
    shop = Shop(spark, data_dir)
    path = shop.output("archive")
    landing.archive_web_events(
        shop.stream("web_event_log"), path, shop.stream_run()
    ).awaitTermination()
    archive = spark.read.schema(f"{MESSAGE.toDDL()}, event_date date").parquet(path)
    return archive.select(
        "log_offset", "event_date", "received_at", "msg_key", "payload"
    )


def orders_staging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the orders topic to a raw staging table and return the table."""
    shop = Shop(spark, data_dir)
    raw_schema = Schema.open(spark, "raw", shop.output("warehouse"))
    table_name = f"orders_{uuid.uuid4().hex}"
    landing.stage_orders(
        shop.stream("order_log"), raw_schema, table_name, shop.stream_run()
    ).awaitTermination()
    return raw_schema.read(table_name)


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of malformed messages from both topics, with the cause of each rejection."""
    shop = Shop(spark, data_dir)
    topics = {
        "orders": shop.stream("order_log"),
        "web_events": shop.stream("web_event_log"),
    }
    valid_path = shop.output("messages")
    dead_letter_path = shop.output("dead_letters")
    landing.split_dead_letters(
        topics, valid_path, dead_letter_path, shop.stream_run()
    ).awaitTermination()
    dead_letters = spark.read.schema(DEAD_LETTER_SCHEMA).parquet(dead_letter_path)
    return dead_letters.select(
        "topic", "log_offset", "payload", "cause", "error_message", "rejected_at"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order message in the dead-letter queue with its outcome: repaired and replayed, or parked."""
    shop = Shop(spark, data_dir)
    sink, dlq_path, outcomes_path = map(
        shop.output, ("orders", "dead_letter_queue", "outcomes")
    )
    await_all(
        *validate_and_route_orders(
            shop.stream("order_log"),
            sink,
            dlq_path,
            shop.stream_run().part("screening"),
        )
    )
    await_all(
        replay_orders(
            read_topic(spark, dlq_path),
            sink,
            outcomes_path,
            shop.stream_run().part("replay"),
        )
    )
    dlq_columns = [
        "log_offset",
        "msg_key",
        "payload",
        "cause",
        "error_message",
        "rejected_at",
        "outcome",
    ]
    return read_table(spark, outcomes_path).select(
        *dlq_columns, "order_id", "total_amount", "created_at", "updated_at"
    )


def idempotent_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once orders topic, keeping the latest version of each order."""
    shop = Shop(spark, data_dir)
    return read_table(
        spark, _run_table_job(shop, mirrors.mirror_orders_topic, "order_log")
    ).select(*ORDER.names)


def order_items_cdc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order items CDC stream and return the replica table."""
    shop = Shop(spark, data_dir)
    items = read_table(
        spark,
        _run_table_job(
            shop, partial(mirrors.mirror_changes, key="item_id"), "order_item_changes"
        ),
    )
    return items.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "lsn"
    )


def user_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user features maintained from order CDC records, including updates, reassignments and deletes."""
    shop = Shop(spark, data_dir)
    return read_table(
        spark, _run_table_job(shop, orders.maintain_user_features, "order_changes")
    )


def revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue maintained from the order CDC and payment streams."""
    shop = Shop(spark, data_dir)
    return read_table(
        spark,
        _run_table_job(shop, orders.maintain_revenue, "order_changes", "raw_payments"),
    )


def session_stats_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count, event count and mean session duration per device and hour."""
    shop = Shop(spark, data_dir)
    shop.follow_raw_events(
        partial(sessions.maintain_session_stats, path=shop.output("statistics"))
    )
    return read_table(spark, shop.output("statistics"))


def clickstream_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the web events topic and return the sessions. The job also maintains per-device statistics."""
    shop = Shop(spark, data_dir)
    job = partial(
        sessions.maintain_session_stats,
        path=shop.output("statistics"),
        sessions=shop.output("sessions"),
    )
    shop.follow_web_events(job)
    return read_table(spark, shop.output("sessions"))


def stream_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for order amounts that are outliers in the user's trailing seven-day window."""
    shop = Shop(spark, data_dir)
    return read_table(spark, _run_table_job(shop, fraud.flag_outliers, "order_changes"))


def sliding_fraud_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a user made several large transactions."""
    shop = Shop(spark, data_dir)
    return read_table(
        spark, _run_table_job(shop, fraud.flag_burst_windows, "order_changes")
    )


def live_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock level and oversold flag after all add-to-cart events."""
    shop = Shop(spark, data_dir)
    shop.follow_raw_events(
        partial(
            products.track_stock,
            stock=shop.table("product_stock"),
            path=shop.output("stock"),
        )
    )
    return read_table(spark, shop.output("stock"))


def clickstream_to_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock level after the add-to-cart events in the web events topic."""
    shop = Shop(spark, data_dir)
    shop.follow_web_events(
        partial(
            products.track_stock,
            stock=shop.table("product_stock"),
            path=shop.output("stock"),
        )
    )
    return read_table(spark, shop.output("stock"))


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's top products by add-to-cart count using a sketch."""
    shop = Shop(spark, data_dir)
    return products.read_popular_products(
        spark, _run_table_job(shop, products.track_popular_products, "raw_web_events")
    )


def approx_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct session and user counts per day and device."""
    shop = Shop(spark, data_dir)
    return read_table(
        spark, _run_table_job(shop, activity.track_active_sessions, "raw_web_events")
    )


def late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard's hourly activity per device, routing late events to a separate table."""
    shop = Shop(spark, data_dir)
    messages = shop.stream("web_event_log", REPLAY_BATCHES)
    dashboard_path = shop.output("dashboard")
    await_all(
        activity.route_late_events(
            messages, dashboard_path, shop.output("late"), shop.stream_run()
        )
    )
    return read_table(spark, dashboard_path)


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user activity after two restarts from a checkpoint. The last restart has no new data."""
    shop = Shop(spark, data_dir)
    source = shop.output("events")
    sink = shop.output("activity")
    is_earlier = is_before("timestamp_ms", FIRST_RUN)
    for predicate in (is_earlier, ~is_earlier, None):
        if predicate is not None:
            shop.table("raw_web_events").filter(predicate).write.mode("append").parquet(
                source
            )
        activity.track_user_activity(
            stream_table(spark, source), sink, shop.stream_run()
        ).awaitTermination()
    return read_table(spark, sink)


def _publish_and_read(
    shop: Shop, topic: str, rule: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a rule to a topic, publish the output as JSON and read it back."""
    rows = rule(shop.stream(topic))
    sinks.publish_json(
        rows, shop.output("published"), shop.stream_run()
    ).awaitTermination()
    return (
        shop.spark.read.schema(rows.schema)
        .json(shop.output("published"))
        .select(*rows.columns)
    )


def _append_and_read(shop: Shop, rows: DataFrame) -> DataFrame:
    """Append a stream to a Parquet directory and read it back."""
    sinks.append_to_folder(
        rows, shop.output("appended"), shop.stream_run()
    ).awaitTermination()
    return shop.spark.read.schema(rows.schema).parquet(shop.output("appended"))


def _run_table_job(shop: Shop, job: Callable[..., StreamingQuery], *tables: str) -> str:
    """Run a streaming job on the given raw tables and return the path of its output table."""
    streams = [shop.stream(name, REPLAY_BATCHES) for name in tables]
    job(*streams, path=shop.output("table"), run=shop.stream_run()).awaitTermination()
    return shop.output("table")
