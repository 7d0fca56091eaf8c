"""Test that every streaming job writes correct results despite restarts, crashes and out-of-order input."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    delete_last_commit,
)
from tillhouse.commands import streams
from tillhouse.functions.times import utc_hour
from tillhouse.queries import load_sql
from tillhouse.queries import streams as unbroken
from tillhouse.schemas import MESSAGE
from tillhouse.storage.tables import read_table
from tillhouse.streaming.patterns import PATTERN_ALERT_SCHEMA
from tillhouse.streaming.products import read_popular_products
from tillhouse.streaming.runtime import StreamRun

NUM_CHUNKS = 3


@dataclass
class CrashRecoveryHarness:
    """Feed edge-case tables to a job in chunks, restarting after each and simulating a crash during the second."""

    data_dir: str
    folder: Path

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def drive(
        self, job: Callable[[StreamRun], None], *tables: str, in_order: bool = False
    ) -> None:
        run = StreamRun(self.path("checkpoint"))
        for chunk_index in range(NUM_CHUNKS):
            for name in tables:
                rows = pq.read_table(f"{self.data_dir}/{name}.parquet")
                (self.folder / name).mkdir(exist_ok=True)
                start, end = (
                    len(rows) * boundary // NUM_CHUNKS
                    for boundary in (chunk_index, chunk_index + 1)
                )
                chunk = (
                    rows.sort_by("log_offset")[start:end]
                    if in_order
                    else rows[chunk_index::NUM_CHUNKS]
                )
                pq.write_table(chunk, self.path(f"{name}/{chunk_index}.parquet"))
            job(run)
            if chunk_index == 1:
                delete_last_commit(run.checkpoint)
        job(run)

    def assert_result(self, actual_df: DataFrame, query: str) -> None:
        connection = connect_duckdb(self.data_dir)
        sql = load_sql(query)
        assert_matches_sql(
            actual_df.select(connection.sql(sql).columns), connection, sql
        )


@pytest.fixture
def ride(odd_dir, tmp_path):
    return CrashRecoveryHarness(odd_dir, tmp_path)


@pytest.mark.parametrize(
    ("command", "topic", "query", "schema"),
    [
        (
            streams.fraud_alerts,
            "order_log",
            "fraud_detection_stream",
            "alert_type string, order_id string, user_id string, total_amount double, severity string",
        ),
        (
            streams.stock_deductions,
            "web_event_log",
            "stock_deduction_stream",
            "product_id string, quantity_deducted int, timestamp bigint",
        ),
        (
            streams.session_signals,
            "web_event_log",
            "session_activity_stream",
            "session_id string, device string, active boolean",
        ),
    ],
    ids=["fraud", "stock", "sessions"],
)
def test_rules_publish_each_result_once_with_all_its_fields(
    spark, ride, command, topic, query, schema
):
    ride.drive(
        lambda run: command(spark, ride.path(topic), run, ride.path("sink")), topic
    )

    published = spark.read.json(ride.path("sink"), schema).drop("job", "batch_id")
    ride.assert_result(published, query)
    fields = spark.read.text(ride.path("sink")).select(F.json_object_keys("value"))
    assert_rows_equal(fields.distinct(), [[published.columns]])


@pytest.mark.parametrize(
    ("query", "command", "tables"),
    [
        ("idempotent_redelivery", streams.live_orders, ["order_log"]),
        ("user_features_stream", streams.live_features, ["order_changes"]),
        ("revenue_stream", streams.live_revenue, ["order_changes", "raw_payments"]),
        ("session_stats_by_device", streams.live_sessions, ["raw_web_events"]),
        ("checkpoint_resume", streams.live_users, ["raw_web_events"]),
        ("sliding_fraud_windows", streams.live_bursts, ["order_changes"]),
        ("stream_zscore", streams.live_outliers, ["order_changes"]),
        ("web_events_archive_stream", streams.archive, ["web_event_log"]),
    ],
)
def test_materialized_tables_match_reference_sql(spark, ride, query, command, tables):
    ride.drive(
        lambda run: command(spark, *map(ride.path, tables), ride.path("target"), run),
        *tables,
    )
    ride.assert_result(read_table(spark, ride.path("target")), query)


@pytest.mark.parametrize(
    ("query", "command", "read"),
    [
        (unbroken.approx_popular_products, streams.live_popular, read_popular_products),
        (unbroken.approx_active_sessions, streams.live_visitors, read_table),
    ],
)
def test_sketches_match_uninterrupted_run(spark, ride, query, command, read):
    ride.drive(
        lambda run: command(
            spark, ride.path("raw_web_events"), ride.path("target"), run
        ),
        "raw_web_events",
    )
    assert_rows_equal(read(spark, ride.path("target")), query(spark, ride.data_dir))


def test_order_items_cdc_matches_reference_sql(spark, ride):
    changes = ride.path("order_item_changes")
    target = ride.path("target")
    ride.drive(
        lambda run: streams.live_mirror(spark, changes, "item_id", target, run),
        "order_item_changes",
    )
    ride.assert_result(read_table(spark, target), "order_items_cdc_stream")


def test_fraud_outbox_matches_reference_sql(spark, ride):
    ride.drive(
        lambda run: streams.fraud_outbox(
            spark, ride.path("order_log"), ride.path("outbox"), run
        ),
        "order_log",
    )

    outbox = spark.read.parquet(ride.path("outbox"))
    assert_rows_equal(
        outbox.select(F.json_object_keys("notification")).distinct(), [[["text"]]]
    )
    alerts = outbox.withColumn(
        "alert_text", F.get_json_object("notification", "$.text")
    )
    ride.assert_result(alerts, "fraud_alert_outbox")


def test_orders_staging_table(spark, ride):
    topic = ride.path("order_log")
    root = ride.path("warehouse")
    ride.drive(
        lambda run: streams.stage_orders(spark, topic, root, run, "recovered_orders"),
        "order_log",
    )

    spark.catalog.refreshTable("raw.recovered_orders")
    ride.assert_result(spark.table("raw.recovered_orders"), "orders_staging_stream")


def test_dead_letter_split_preserves_all_input_messages(spark, ride):
    logs = {"orders": "order_log", "web_events": "web_event_log"}
    topics = [f"{name}={ride.path(log)}" for name, log in logs.items()]
    outputs = ride.path("passed"), ride.path("rejected")
    ride.drive(
        lambda run: streams.split_dead_letters(spark, topics, *outputs, run),
        *logs.values(),
    )

    valid_df, rejected_df = map(spark.read.parquet, outputs)
    ride.assert_result(rejected_df, "dead_letter_split")
    combined_df = valid_df.select(MESSAGE.names).union(
        rejected_df.select(MESSAGE.names)
    )
    assert_rows_equal(combined_df, spark.read.parquet(*map(ride.path, logs.values())))


def test_every_web_event_is_staged_or_rejected_with_reason(spark, ride):
    topic = ride.path("web_event_log")
    outputs = (ride.path("staged"), ride.path("rejected"))
    ride.drive(
        lambda run: streams.stage_web_events(spark, topic, *outputs, run),
        "web_event_log",
    )

    staged_df, rejected_df = map(spark.read.parquet, outputs)
    offsets = staged_df.select("log_offset").union(rejected_df.select("log_offset"))
    assert_rows_equal(offsets, spark.read.parquet(topic).select("log_offset"))
    assert all(row.cause and row.error_message for row in rejected_df.collect())


def test_dashboard_counts_and_routes_late_messages(spark, ride):
    topic, target, late_path = map(ride.path, ("web_event_log", "target", "late"))
    ride.drive(
        lambda run: streams.live_dashboard(spark, topic, target, late_path, run),
        "web_event_log",
    )

    dashboard = read_table(spark, target)
    late_messages = spark.read.parquet(late_path).select(MESSAGE.names)
    ride.assert_result(dashboard, "late_event_routing")
    assert late_messages.count() == dashboard.agg(F.sum("late_events")).first()[0] > 0
    assert late_messages.exceptAll(spark.read.parquet(topic)).isEmpty()


def test_topic_stock_updates_stock_and_dead_letters_invalid_messages(spark, ride):
    topic, target, rejected_path = map(
        ride.path, ("web_event_log", "target", "rejected")
    )
    stock_path = f"{ride.data_dir}/product_stock.parquet"
    ride.drive(
        partial(streams.topic_stock, spark, topic, stock_path, target, rejected_path),
        "web_event_log",
        in_order=True,
    )

    ride.assert_result(read_table(spark, target), "clickstream_to_stock")
    rejected_sql = "SELECT log_offset FROM web_event_log ANTI JOIN complete_messages USING (log_offset)"
    expected = (
        connect_duckdb(ride.data_dir)
        .sql(f"WITH {load_sql('shared/topic_events')} {rejected_sql}")
        .fetchall()
    )
    assert_rows_equal(read_table(spark, rejected_path).select("log_offset"), expected)


def test_topic_session_statistics_match_aggregated_sessions(spark, ride):
    paths = [
        ride.path(name)
        for name in ("web_event_log", "sessions", "statistics", "rejected")
    ]
    ride.drive(
        partial(streams.topic_sessions, spark, *paths), "web_event_log", in_order=True
    )

    sessions, statistics = (read_table(spark, path) for path in paths[1:3])
    ride.assert_result(sessions, "clickstream_to_sessions")
    aggregations = F.count("*"), F.sum("event_count"), F.avg("duration_seconds")
    assert_rows_equal(
        statistics,
        sessions.groupBy("device_type", utc_hour("session_start")).agg(*aggregations),
    )


def test_pattern_alerts_reach_both_outputs_once_and_share_sink_with_high_value_alerts(
    spark, ride
):
    topic, sink, outbox = map(ride.path, ("order_log", "sink", "outbox"))
    ride.drive(
        lambda run: streams.fraud_patterns(spark, topic, outbox, run, sink),
        "order_log",
        in_order=True,
    )
    streams.fraud_alerts(spark, topic, StreamRun(ride.path("other_checkpoint")), sink)

    alerts = spark.read.json(sink, PATTERN_ALERT_SCHEMA).drop("job", "batch_id")
    connection = connect_duckdb(ride.data_dir)
    expected = connection.sql(load_sql("fraud_patterns_to_outbox")).fetchall()
    assert_rows_equal(
        alerts.filter("observed IS NOT NULL"), [row[:-1] for row in expected]
    )
    assert_rows_equal(
        spark.read.json(outbox, "text string").select("text"),
        [row[-1:] for row in expected],
    )
    ride.assert_result(alerts.filter("observed IS NULL"), "fraud_detection_stream")
    assert len(list(Path(sink).glob("job=*"))) == 2


def test_every_order_is_accepted_replayed_or_parked_exactly_once(spark, ride):
    topic, orders, dead_letters, outcomes = map(
        ride.path, ("order_log", "orders", "letters", "outcomes")
    )

    def validate_and_repair(run):
        streams.check_orders(spark, topic, orders, dead_letters, run.part("check"))
        streams.repair_orders(spark, dead_letters, orders, outcomes, run.part("repair"))

    ride.drive(validate_and_repair, "order_log")
    ride.assert_result(read_table(spark, outcomes), "dead_letter_replay")
    parked_offsets = (
        read_table(spark, outcomes).filter("outcome = 'parked'").select("log_offset")
    )
    processed_offsets = (
        read_table(spark, orders).select("log_offset").union(parked_offsets)
    )
    assert_rows_equal(processed_offsets, read_table(spark, topic).select("log_offset"))
