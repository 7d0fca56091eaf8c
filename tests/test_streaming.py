"""Tests for message rules and late data handling in stateful jobs. Malformed messages are synthetic."""

import json
import math
import os
import random
import statistics
import time
from dataclasses import replace
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    DAY,
    HOUR,
    MINUTE,
    T0,
    make_arrow_table,
    assert_rows_equal,
    connect_duckdb,
    delete_last_commit,
    make_df,
    utc_from_millis,
    make_messages_df,
    get_state_rows_updated,
)
from tillhouse.queries import load_sql, streams
from tillhouse.schemas import MESSAGE
from tillhouse.sources.topics import read_topic, stream_table
from tillhouse.sources.web_events import (
    distinct_events,
    filter_suspect_messages,
    parse_web_events,
    rejected_events,
)
from tillhouse.storage.tables import read_table
from tillhouse.streaming import (
    fraud,
    landing,
    orders,
    patterns,
    products,
    rules,
    sessions,
    sinks,
)
from tillhouse.streaming.runtime import (
    IDS_PER_BUCKET,
    STATE_SETTINGS,
    StreamRun,
    await_all,
)

CLICK_SCHEMA = (
    "event_id string, session_id string, device_type string, timestamp_ms bigint"
)
CART_EVENT_SCHEMA = (
    "event_id string, event_type string, product_id string, timestamp_ms bigint"
)
CHANGE_SCHEMA = "lsn bigint, order_id string, op string, row_after struct<user_id:string,created_at:bigint,total_amount:double>"


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/target"


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to the input directory and returns a streaming DataFrame over it."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def append_rows(schema, *rows):
        pq.write_table(
            make_arrow_table(rows, schema), input_dir / f"{next(file_ids)}.parquet"
        )
        return spark.readStream.schema(StructType.fromDDL(schema)).parquet(
            str(input_dir)
        )

    return append_rows


def message(offset, **fields):
    return offset, utc_from_millis(T0), None, json.dumps(fields)


def test_alerts_only_on_numeric_amounts_above_threshold(spark):
    amounts = [1500.0, 50.0, 1200, 1200.01, "1500", None, float("nan")]
    payloads = [
        {"order_id": f"o{n}", "user_id": "ann", "total_amount": amount}
        for n, amount in enumerate(amounts)
    ]
    payloads += [
        {"order_id": "x", "user_id": None, "total_amount": 2000},
        {"order_id": "y", "total_amount": 2000},
    ]
    expected_orders = [
        ("o0", "ann", 1500.0),
        ("o3", "ann", 1200.01),
        ("x", None, 2000.0),
    ]
    alerts_df = rules.high_value_alerts(make_messages_df(spark, [*payloads, "{", None]))
    assert_rows_equal(
        alerts_df,
        [("HIGH_VALUE_TRANSACTION", *order, "CRITICAL") for order in expected_orders],
    )


def test_only_add_to_cart_events_deduct_stock(spark):
    payloads = [
        {"event_type": "add_to_cart", "product_id": None, "timestamp": T0},
        {"event_type": "add_to_cart", "product_id": "lamp", "timestamp": "soon"},
        {"event_type": "add_to_cart", "timestamp": T0},
        {
            "event_type": "remove_from_cart",
            "product_id": "add_to_cart",
            "timestamp": T0,
        },
    ]
    assert_rows_equal(
        rules.stock_deductions(make_messages_df(spark, payloads)),
        [(None, 1, T0), ("lamp", 1, None)],
    )


def test_rule_error_or_invalid_output_drops_only_affected_message(spark):
    outputs = {
        "a": "A",
        "empty": "",
        "nothing": None,
        "number": 7,
        "half a character": "\ud83d",
    }
    result_df = rules.apply_rule(
        make_messages_df(spark, [*outputs, "unknown", None]),
        lambda payload: outputs[payload],
    )
    assert_rows_equal(result_df, [(0, "A"), (1, "")])


def test_late_event_merges_two_sessions(spark, arrive, run, target):
    def run_batch(*minutes):
        events_df = arrive(
            CLICK_SCHEMA,
            *(
                (f"e{minute}", "s", "mobile", T0 + minute * MINUTE)
                for minute in minutes
            ),
        )
        await_all(sessions.maintain_session_stats(events_df, target, run))
        return read_table(spark, target).drop("device_type")

    assert_rows_equal(
        run_batch(10, 70),
        [(utc_from_millis(T0), 1, 1, 0.0), (utc_from_millis(T0 + HOUR), 1, 1, 0.0)],
    )
    assert_rows_equal(run_batch(40, 10), [(utc_from_millis(T0), 1, 3, 3600.0)])


def test_session_stats_use_native_state_operators(spark, arrive, run, target):
    session_ids = [f"s{n}" for n in range(300)] + ["busy"] * 100
    for minutes in ((70, 130), (100,), (40,)):
        clicks = [
            (f"e{n}-{m}", sid, "mobile", T0 + m * MINUTE)
            for n, sid in enumerate(session_ids)
            for m in minutes
        ]
        query = sessions.maintain_session_stats(
            arrive(CLICK_SCHEMA, *clicks), target, run
        )
        await_all(query)
        assert get_state_rows_updated(query) == {
            "dedupe": len(clicks),
            "stateStoreSave": 301,
        }
    assert_rows_equal(
        read_table(spark, target),
        [("mobile", utc_from_millis(T0), 301, 1_600, 5_400.0)],
    )


def test_session_backfill_keeps_bucketed_dedup_state_across_restarts(
    spark, arrive, run, target
):
    backfill_run = replace(run, backlog=3_000)

    def run_batch(stream_run, *minutes):
        clicks = [
            (f"e{n}-{m}", f"s{n}", "mobile", T0 + m * MINUTE)
            for n in range(500)
            for m in minutes
        ]
        query = sessions.maintain_session_stats(
            arrive(CLICK_SCHEMA, *clicks), target, stream_run
        )
        await_all(query)
        assert get_state_rows_updated(query) == {
            "applyInPandasWithState": 32,
            "stateStoreSave": 500,
        }

    run_batch(backfill_run, 0, 60, 60)
    run_batch(backfill_run, 30, 0)
    delete_last_commit(run.checkpoint)
    run_batch(run, 90, 30, 60)
    assert_rows_equal(
        read_table(spark, target),
        [("mobile", utc_from_millis(T0), 500, 2_000, 5_400.0)],
    )


def test_bucket_count_scales_with_backlog_unless_checkpoint_is_unbucketed(
    spark, arrive, run, target
):
    assert (
        replace(run.part("large"), backlog=5_000 * IDS_PER_BUCKET).id_buckets(spark)
        == 5_000
    )
    await_all(sinks.append_to_folder(arrive("id string", ("a",)), target, run))
    assert replace(run, backlog=1).id_buckets(spark) is None


@pytest.mark.parametrize("buckets", [None, 1, 7])
def test_dedup_preserves_first_message_per_id_regardless_of_bucketing(
    spark, arrive, run, target, buckets
):
    # Synthetic edge-case IDs.
    ids = [None, "", "null", "a", "a\0b", "a\0c", 'a","b', "é", "e\u0301", "😀"]
    rng = random.Random(3)
    first_by_id = {}
    for offsets, id_pool in ((range(40), ids[::2]), (range(40, 140), ids)):
        rows = [
            (2**60 + n, rng.choice(id_pool), rng.choice([None, 2**63 - 1 - n]))
            for n in offsets
        ]
        first_by_id = {row[1]: row for row in rows[::-1]} | first_by_id
        for chunk in (rows[::2], rows[1::2]):
            topic_df = arrive(
                "log_offset bigint, event_id string, timestamp_ms bigint", *chunk[::-1]
            )
        await_all(
            sinks.append_to_folder(
                distinct_events(topic_df, ["timestamp_ms"], buckets=buckets),
                target,
                run,
            )
        )
    assert len(first_by_id) == len(ids)
    assert_rows_equal(read_table(spark, target), first_by_id.values())


def test_topic_sessions_are_idempotent_on_replay_and_use_native_state_operators(
    spark, arrive, run, target
):
    job = partial(
        sessions.maintain_session_stats,
        path=f"{target}/statistics",
        sessions=f"{target}/sessions",
    )
    # Synthetic IP address.
    make_click = partial(
        message, event_type="view_item", ip_address="192.0.2.1", device_type="mobile"
    )
    session_ids = [f"s{n}" for n in range(200)]
    offsets = count()

    def run_batch(*minutes):
        clicks = [
            (sid, T0 + minute * MINUTE) for sid in session_ids for minute in minutes
        ]
        messages = [
            make_click(
                next(offsets), event_id=f"{sid}-{ts}", session_id=sid, timestamp=ts
            )
            for sid, ts in clicks
        ]
        queries = landing.follow_web_events(
            arrive(MESSAGE.toDDL(), *messages), job, f"{target}/rejected", run
        )
        await_all(*queries)
        assert get_state_rows_updated(queries[0]) == {
            "dedupe": len(messages),
            "stateStoreSave": len(session_ids),
        }

    run_batch(0, 60)
    run_batch(30)
    delete_last_commit(run.checkpoint)
    run_batch(90)
    expected = [
        (
            sid,
            "mobile",
            utc_from_millis(T0),
            utc_from_millis(T0 + 90 * MINUTE),
            5_400.0,
            4,
        )
        for sid in session_ids
    ]
    assert_rows_equal(read_table(spark, f"{target}/sessions"), expected)
    assert_rows_equal(
        read_table(spark, f"{target}/statistics"),
        [("mobile", utc_from_millis(T0), 200, 800, 5_400.0)],
    )


def test_dead_letter_prefilter_skips_valid_messages_without_false_negatives(
    spark, arrive, run, target, capsys
):
    # The events and their corrupted variants are synthetic.
    event = {
        "event_id": "é",
        "session_id": "",
        "user_id": None,
        "event_type": "search",
        "timestamp": -10,
    }
    event |= {"ip_address": "192.0.2.1", "device_type": "tv", "new": True}
    text = json.dumps(event, separators=(",", ":"), ensure_ascii=False)
    valid_payloads = [
        text,
        json.dumps(dict(reversed(event.items())), ensure_ascii=False),
    ]
    assert filter_suspect_messages(make_messages_df(spark, valid_payloads)).isEmpty()

    fuzz_chars = ["", *' \n\0,:{}["\\0-.e']
    positions = range(len(text) + 1)
    payloads = [None, "", "{}", text * 2, *valid_payloads]
    payloads += [
        text[:pos] + char + text[pos + skip :]
        for pos in positions
        for char in fuzz_chars
        for skip in (0, 1)
    ]
    for name in event:
        without_field = json.dumps(
            {key: event[key] for key in event if key != name}, ensure_ascii=False
        )
        escaped_name = "\\u" + f"{ord(name[0]):04x}{name[1:]}"
        payloads += [
            without_field,
            f'{without_field[:-1]},"inner":{text}}}',
            f'{text[:-1]},"{escaped_name}":null}}',
        ]
        payloads += [
            f'{text[:-1]},"{name}":{value}}}'
            for value in ("null", '"1"', 1.5, 2**63, "NaN")
        ]
    payloads += [
        text[:-1] + ',"a":1' * 2_500 + "}",
        text[:-1] + ',"' + "n" * 60_000 + '":1}',
    ]

    topic_df = arrive(
        MESSAGE.toDDL(),
        *(
            (offset, utc_from_millis(T0), None, payload)
            for offset, payload in enumerate(payloads)
        ),
    )
    job = partial(sinks.append_to_folder, path=f"{target}/events")
    queries = landing.follow_web_events(topic_df, job, f"{target}/rejected", run)
    await_all(*queries)
    queries[1].explain()
    assert "RLIKE" in capsys.readouterr().out

    events_df, rejected_df = (
        read_table(spark, f"{target}/{name}") for name in ("events", "rejected")
    )
    expected_df = rejected_events(parse_web_events(make_messages_df(spark, payloads)))
    assert_rows_equal(rejected_df.drop("rejected_at"), expected_df.drop("rejected_at"))
    assert events_df.count() + rejected_df.count() == len(payloads)


def test_late_transactions_raise_and_retract_alert_for_later_transaction(
    spark, arrive, run, target
):
    def run_batch(*transactions):
        changes_df = arrive(
            CHANGE_SCHEMA,
            *(
                (ts, f"o{ts}", "c", ("ann", T0 + ts, amount))
                for ts, amount in transactions
            ),
        )
        await_all(fraud.flag_outliers(changes_df, target, run))
        return read_table(spark, target).select(
            "total_amount", "window_count", "z_score"
        )

    assert_rows_equal(
        run_batch((7 * DAY, 900.0), *((ts, 10.0) for ts in range(1, 10))), []
    )
    assert_rows_equal(run_batch((0, 10.0)), [(900.0, 11, 10**0.5)])
    assert_rows_equal(run_batch((7 * DAY - 1, 900.0), (-1, 900.0)), [])


def test_restart_picks_up_updated_product_catalog(spark, arrive, run, target):
    def run_batch(event_id, *stock_rows):
        events_df = arrive(CART_EVENT_SCHEMA, (event_id, "add_to_cart", "lamp", T0))
        catalog_df = make_df(
            spark, stock_rows, "product_id string, opening_quantity bigint"
        )
        await_all(products.track_stock(events_df, catalog_df, target, run))
        return read_table(spark, target)

    assert_rows_equal(run_batch("e1", ("lamp", 0)), [("lamp", 0, 1, -1, True)])
    assert_rows_equal(
        run_batch("e2", ("lamp", 2), ("rug", 1)),
        [("lamp", 2, 2, 0, False), ("rug", 1, 0, 1, False)],
    )


@pytest.mark.parametrize("read", [read_topic, stream_table])
def test_file_source_reads_files_much_older_than_latest(
    spark, arrive, run, target, tmp_path, read
):
    for offset, age_days in enumerate((0, 400)):
        arrive(MESSAGE.toDDL(), message(offset))
        os.utime(
            f"{tmp_path}/inbox/{offset}.parquet", (time.time() - age_days * 86_400,) * 2
        )
        await_all(sinks.append_to_folder(read(spark, f"{tmp_path}/inbox"), target, run))
    assert_rows_equal(read_table(spark, target).select("log_offset"), [(0,), (1,)])


def test_extreme_amounts_are_summed_and_retracted_without_precision_loss(
    spark, arrive, run, target
):
    def run_batch(*changes):
        await_all(
            orders.maintain_user_features(arrive(CHANGE_SCHEMA, *changes), target, run)
        )
        return read_table(spark, target)

    amounts = [("ann", 10.1), ("ann", 1e30), ("bo", 10.1), ("bo", math.inf)]
    initial_df = run_batch(
        *(
            (lsn, f"o{lsn}", "c", (user, T0, amount))
            for lsn, (user, amount) in enumerate(amounts)
        )
    )
    assert_rows_equal(
        initial_df, [("ann", 2, 1e30, 5e29), ("bo", 2, math.inf, math.inf)]
    )
    assert_rows_equal(
        run_batch((8, "o1", "d", None), (9, "o3", "d", None)),
        [("ann", 1, 10.1, 10.1), ("bo", 1, 10.1, 10.1)],
    )


def test_hot_key_is_preaggregated_and_each_batch_writes_only_changed_rows(
    spark, arrive, run, target
):
    versions = [(lsn, "busy", "u", ("ann", T0, float(lsn))) for lsn in range(5_000)]
    for changes in (versions, [(1, "other", "c", ("bo", T0, 1.0)), versions[7]]):
        query = orders.maintain_user_features(
            arrive(CHANGE_SCHEMA, *changes), target, run
        )
        await_all(query)
        assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert_rows_equal(
        read_table(spark, target).select("user_id", "lifetime_value"),
        [("ann", 4_999.0), ("bo", 1.0)],
    )
    assert_rows_equal(
        spark.read.parquet(target).select("batch_id", "user_id"),
        [(0, "ann"), (1, "bo")],
    )


def test_pattern_alerts_use_order_history_up_to_current_offset(
    spark, arrive, run, target
):
    rng = random.Random(5)
    order_rows = [
        (
            offset,
            T0 + rng.randrange(80) * 4 * HOUR + rng.choice([0, 0, 1, HOUR]),
            rng.choice([10] * 14 + [600]),
        )
        for offset in range(900)
    ]
    for batch in (order_rows[:400], order_rows[400:]):
        messages = [
            message(n, order_id=f"o{n}", user_id="ann", created_at=ts, total_amount=x)
            for n, ts, x in batch
        ]
        alerts_df = patterns.build_pattern_alerts(
            arrive(MESSAGE.toDDL(), *rng.sample(messages, len(messages)))
        )
        await_all(
            patterns.publish_alerts(
                alerts_df, f"{target}/sink", f"{target}/outbox", run
            )
        )

    expected = []
    for offset, ts, amount in order_rows:
        week, hour = (
            [x for _, t, x in order_rows[: offset + 1] if ts - span <= t <= ts]
            for span in (7 * DAY, HOUR)
        )
        if amount > 500 and hour.count(600) >= 3:
            expected.append((offset, patterns.BURST_ALERT_TYPE, float(hour.count(600))))
        if (
            len(set(week)) > 1
            and round(
                z := (amount - statistics.mean(week)) / statistics.pstdev(week), 6
            )
            > 3
        ):
            expected.append((offset, patterns.OUTLIER_ALERT_TYPE, z))
    assert {alert_type for _, alert_type, _ in expected} == {
        patterns.BURST_ALERT_TYPE,
        patterns.OUTLIER_ALERT_TYPE,
    }
    assert_rows_equal(
        spark.read.json(f"{target}/sink").select(
            "log_offset", "alert_type", "observed"
        ),
        expected,
    )


def test_popular_products_rejects_min_share_below_tracked_threshold(spark, target):
    with pytest.raises(ValueError, match="share"):
        products.read_popular_products(spark, target, min_share=0.005)


def test_console_sink_runs_without_leaking_session_config(spark, arrive, run):
    query = sinks.publish_json(arrive("id string", ("a",)), sinks.CONSOLE, run)
    await_all(query)
    assert query.lastProgress.numInputRows == 1
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_failed_query_stops_other_queries(arrive, run, tmp_path, target):
    df = arrive("id string", ("a",))
    healthy_query = sinks.append_to_folder(
        df, target, StreamRun(f"{tmp_path}/lasting", interval="1 second")
    )
    failing_query = sinks.publish_json(
        df.where(F.raise_error("id").isNull()), sinks.CONSOLE, run
    )
    with pytest.raises(StreamingQueryException):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_load_test_accounts_for_every_message_and_alert(spark, data_dir):
    (report,) = streams.fraud_alert_latency(spark, data_dir).collect()
    counts_sql = f"SELECT (SELECT count(*) FROM order_log), count(*) FROM ({load_sql('fraud_detection_stream')})"
    assert (report.message_count, report.alert_count) == connect_duckdb(
        data_dir
    ).execute(counts_sql).fetchone()
    assert (
        0
        <= report.p50_delay_seconds
        <= report.p99_delay_seconds
        <= report.max_delay_seconds
    )
    assert (
        report.target_met == (report.max_delay_seconds <= 2)
        and report.messages_per_second > 0
    )
