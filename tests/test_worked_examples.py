"""Tests that check analyses against hand-calculated results on small synthetic datasets."""

from pyspark.sql import functions as F

from tests.helpers import (
    HOUR,
    MINUTE,
    T0,
    assert_rows_equal,
    make_df,
    utc_from_millis,
    make_messages_df,
)
from tests.odd_shop import COMMIT_SCHEMA
from tillhouse.plans.fraud import score_session_outliers
from tillhouse.quality.topics import consumer_backlog, delivery_lag


def test_amount_z_score_is_computed_per_session(spark):
    clicks = [("ann", T0, "first"), ("ann", T0 + 10 * MINUTE, "second")]
    amounts = {1: 10.0, 2: 30.0, 11: 500.0, 41: 900.0}
    orders = [
        (f"o{minute}", minute, "ann", T0 + minute * MINUTE, amount)
        for minute, amount in amounts.items()
    ]
    scored_df = score_session_outliers(
        make_df(
            spark,
            orders,
            "order_id string, lsn bigint, user_id string, created_at bigint, total_amount double",
        ),
        make_df(
            spark, clicks, "user_id string, timestamp_ms bigint, session_id string"
        ),
    )
    expected = [
        ("o1", "first", 1, None),
        ("o2", "first", 2, 1.0),
        ("o11", "second", 1, None),
    ]
    assert_rows_equal(
        scored_df.select("order_id", "session_id", "window_count", "z_score"), expected
    )


def test_delivery_lag_uses_only_messages_with_event_time(spark):
    payloads = [f'{{"updated_at":{ts}}}' for ts in (T0 - 2_000, T0 - 8_000, T0 + 1_000)]
    lag_df = delivery_lag({"orders": make_messages_df(spark, [*payloads, "{}", None])})
    assert_rows_equal(
        lag_df, [("orders", utc_from_millis(T0), 5, 3 * 28 + 2, 3, 2, 3.0, 8.0)]
    )


def test_backlog_grows_when_consumer_stops_committing(spark):
    messages = [
        (offset * 10, utc_from_millis(T0 + offset * HOUR)) for offset in range(4)
    ]
    commits = [
        (1, "g", utc_from_millis(T0), 0),
        (2, "g", utc_from_millis(T0), 5),
        (3, "g", utc_from_millis(T0 + 3 * HOUR), None),
    ]
    input_dfs = make_df(
        spark, messages, "log_offset bigint, received_at timestamp"
    ), make_df(spark, commits, COMMIT_SCHEMA)
    backlog_df = consumer_backlog(
        *(df.withColumn("topic", F.lit("t")) for df in input_dfs),
        utc_from_millis(T0 + 4 * HOUR),
    )
    expected = [(5, 0), (5, 1), (5, 2), (None, None)]
    assert_rows_equal(
        backlog_df,
        [
            ("t", "g", utc_from_millis(T0 + hour * HOUR), *row)
            for hour, row in enumerate(expected)
        ],
    )
