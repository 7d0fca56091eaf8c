"""Commands for the streaming jobs.

A ``topic`` is ``kafka://host:port/name`` or a directory of Parquet messages. ``events``, ``changes`` and
``payments`` are append-only Parquet directories. A ``sink`` may also be ``console``.
"""

from functools import partial
from typing import Literal

from pyspark.sql import SparkSession

from tillhouse.sources.change_messages import CAPTURED_TABLES, change_records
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
from tillhouse.streaming.dead_letters import (
    publish_dead_letters,
    replay_orders,
    validate_and_route_orders,
)
from tillhouse.streaming.runtime import StreamRun, await_all


def fraud_alerts(
    spark: SparkSession,
    topic: str,
    run: StreamRun,
    sink: str = sinks.CONSOLE,
    threshold: float = rules.HIGH_VALUE_THRESHOLD,
) -> None:
    """Publish a critical alert for every order above the threshold."""
    await_all(
        sinks.publish_json(
            rules.high_value_alerts(read_topic(spark, topic), threshold=threshold),
            sink,
            run,
        )
    )


def fraud_outbox(spark: SparkSession, topic: str, outbox: str, run: StreamRun) -> None:
    """Append a chat notification for every high-value order to an outbox."""
    await_all(
        sinks.append_to_folder(
            rules.build_fraud_notifications(read_topic(spark, topic)), outbox, run
        )
    )


def fraud_patterns(
    spark: SparkSession,
    topic: str,
    outbox: str,
    run: StreamRun,
    sink: str = sinks.CONSOLE,
) -> None:
    """Publish an alert and a chat notification for every order that completes a burst or is an outlier."""
    await_all(
        patterns.publish_alerts(
            patterns.build_pattern_alerts(read_topic(spark, topic)), sink, outbox, run
        )
    )


def stock_deductions(
    spark: SparkSession, topic: str, run: StreamRun, sink: str = sinks.CONSOLE
) -> None:
    """Publish a stock deduction for every add-to-cart event."""
    await_all(
        sinks.publish_json(rules.stock_deductions(read_topic(spark, topic)), sink, run)
    )


def session_signals(
    spark: SparkSession, topic: str, run: StreamRun, sink: str = sinks.CONSOLE
) -> None:
    """Publish an activity signal for every web event."""
    await_all(
        sinks.publish_json(rules.session_signals(read_topic(spark, topic)), sink, run)
    )


def archive(spark: SparkSession, topic: str, target: str, run: StreamRun) -> None:
    """Archive the web events topic, partitioned by event date."""
    await_all(landing.archive_web_events(read_topic(spark, topic), target, run))


def stage_orders(
    spark: SparkSession, topic: str, root: str, run: StreamRun, table: str = "orders"
) -> None:
    """Append the orders topic to a table in the raw schema."""
    await_all(
        landing.stage_orders(
            read_topic(spark, topic), Schema.open(spark, "raw", root), table, run
        )
    )


def stage_web_events(
    spark: SparkSession, topic: str, target: str, dead_letters: str, run: StreamRun
) -> None:
    """Append valid web events to a staging table and route the rest to a dead-letter table."""
    await_all(
        landing.stage_web_events(read_topic(spark, topic), target, dead_letters, run)
    )


def stage_changes(
    spark: SparkSession,
    topic: str,
    table: Literal[*CAPTURED_TABLES],
    target: str,
    run: StreamRun,
) -> None:
    """Append one table's typed change records from the CDC topic as input for downstream CDC jobs."""
    await_all(
        sinks.append_to_folder(
            change_records(read_topic(spark, topic), table), target, run
        )
    )


def split_dead_letters(
    spark: SparkSession,
    topics: list[str],
    target: str,
    dead_letters: str,
    run: StreamRun,
) -> None:
    """Route malformed messages to a dead-letter table. Specify each topic as NAME=LOCATION."""
    topic_dfs = {
        name: read_topic(spark, location)
        for name, location in (topic.split("=", 1) for topic in topics)
    }
    await_all(landing.split_dead_letters(topic_dfs, target, dead_letters, run))


def forward_dead_letters(
    spark: SparkSession, dead_letters: str, topic: str, run: StreamRun
) -> None:
    """Publish the rows of a dead-letter table to a dead-letter topic."""
    await_all(publish_dead_letters(stream_table(spark, dead_letters), topic, run))


def check_orders(
    spark: SparkSession, topic: str, target: str, dead_letter_topic: str, run: StreamRun
) -> None:
    """Append orders that pass schema validation to a table and publish the rest to a dead-letter topic."""
    await_all(
        *validate_and_route_orders(
            read_topic(spark, topic), target, dead_letter_topic, run
        )
    )


def repair_orders(
    spark: SparkSession,
    dead_letter_topic: str,
    target: str,
    outcomes: str,
    run: StreamRun,
) -> None:
    """Replay repairable orders from the dead-letter topic into the check-orders target table."""
    await_all(
        replay_orders(read_topic(spark, dead_letter_topic), target, outcomes, run)
    )


def topic_mirrors(
    spark: SparkSession, topic: str, root: str, dead_letters: str, run: StreamRun
) -> None:
    """Maintain mirror tables for orders and order items from the JSON CDC topic."""
    await_all(
        *mirrors.mirror_change_topic(read_topic(spark, topic), root, dead_letters, run)
    )


def topic_stock(
    spark: SparkSession,
    topic: str,
    stock: str,
    target: str,
    dead_letters: str,
    run: StreamRun,
) -> None:
    """Maintain stock levels per product from the web events topic."""
    job = partial(products.track_stock, stock=read_table(spark, stock), path=target)
    await_all(
        *landing.follow_web_events(read_topic(spark, topic), job, dead_letters, run)
    )


def topic_sessions(
    spark: SparkSession,
    topic: str,
    target: str,
    statistics: str,
    dead_letters: str,
    run: StreamRun,
) -> None:
    """Sessionize the web events topic, maintaining all sessions and their statistics per device and hour."""
    job = partial(sessions.maintain_session_stats, path=statistics, sessions=target)
    await_all(
        *landing.follow_web_events(read_topic(spark, topic), job, dead_letters, run)
    )


def live_orders(spark: SparkSession, topic: str, target: str, run: StreamRun) -> None:
    """Maintain a table with one row per order from the orders topic."""
    await_all(mirrors.mirror_orders_topic(read_topic(spark, topic), target, run))


def live_mirror(
    spark: SparkSession, changes: str, key: str, target: str, run: StreamRun
) -> None:
    """Maintain a mirror of a database table from its CDC records."""
    await_all(mirrors.mirror_changes(stream_table(spark, changes), key, target, run))


def live_features(
    spark: SparkSession, changes: str, target: str, run: StreamRun
) -> None:
    """Maintain user features from order CDC records."""
    await_all(orders.maintain_user_features(stream_table(spark, changes), target, run))


def live_revenue(
    spark: SparkSession, changes: str, payments: str, target: str, run: StreamRun
) -> None:
    """Maintain daily revenue from order CDC records and payments."""
    await_all(
        orders.maintain_revenue(
            stream_table(spark, changes), stream_table(spark, payments), target, run
        )
    )


def live_sessions(
    spark: SparkSession, events: str, target: str, run: StreamRun
) -> None:
    """Maintain session statistics per device and hour."""
    await_all(sessions.maintain_session_stats(stream_table(spark, events), target, run))


def live_stock(
    spark: SparkSession, events: str, stock: str, target: str, run: StreamRun
) -> None:
    """Maintain stock levels per product."""
    await_all(
        products.track_stock(
            stream_table(spark, events), read_table(spark, stock), target, run
        )
    )


def live_popular(spark: SparkSession, events: str, target: str, run: StreamRun) -> None:
    """Track each day's top products by add-to-cart count."""
    await_all(products.track_popular_products(stream_table(spark, events), target, run))


def live_users(spark: SparkSession, events: str, target: str, run: StreamRun) -> None:
    """Track activity per user."""
    await_all(activity.track_user_activity(stream_table(spark, events), target, run))


def live_visitors(
    spark: SparkSession, events: str, target: str, run: StreamRun
) -> None:
    """Maintain approximate session and user counts per day and device."""
    await_all(activity.track_active_sessions(stream_table(spark, events), target, run))


def live_dashboard(
    spark: SparkSession, topic: str, target: str, late: str, run: StreamRun
) -> None:
    """Maintain hourly activity per device and route late messages to a separate table."""
    await_all(activity.route_late_events(read_topic(spark, topic), target, late, run))


def live_bursts(spark: SparkSession, changes: str, target: str, run: StreamRun) -> None:
    """Flag sliding windows in which a user made several large transactions."""
    await_all(fraud.flag_burst_windows(stream_table(spark, changes), target, run))


def live_outliers(
    spark: SparkSession, changes: str, target: str, run: StreamRun
) -> None:
    """Maintain alerts for amounts that are outliers within the user's trailing 7-day window."""
    await_all(fraud.flag_outliers(stream_table(spark, changes), target, run))
