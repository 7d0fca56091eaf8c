"""Real-time visitor metrics. Each uses partial aggregation before the shuffle to avoid skew from hot keys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import duration_ms, from_millis, utc_day, utc_hour
from tillhouse.operators.dedup import deduplicate_stream
from tillhouse.schemas import MESSAGE, WEB_EVENT, pick
from tillhouse.session import cached
from tillhouse.sources.messages import parse_messages
from tillhouse.storage.tables import append_batch
from tillhouse.storage.views import build_summed_rows_view
from tillhouse.streaming import sinks
from tillhouse.streaming.runtime import StreamRun


def track_user_activity(events: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Maintain each user's event count, add-to-cart count, and first and last seen timestamps."""
    activity_df = events.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
        F.min(from_millis("timestamp_ms")).alias("first_seen"),
        F.max(from_millis("timestamp_ms")).alias("last_seen"),
    )
    return sinks.materialize_aggregate(activity_df, path, ["user_id"], run)


def track_active_sessions(
    events: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain approximate session and user counts per day and device. State holds two HLL sketches, not the IDs."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(distinct_sketch(column))

    daily_df = events.groupBy(
        utc_day(from_millis("timestamp_ms")).alias("event_date"), "device_type"
    ).agg(
        F.count("*").alias("event_rows"),
        estimate_distinct("session_id").alias("approx_sessions"),
        estimate_distinct("user_id").alias("approx_users"),
    )
    return sinks.materialize_aggregate(
        daily_df, path, ["event_date", "device_type"], run
    )


def route_late_events(
    messages: DataFrame,
    dashboard_path: str,
    late_messages_path: str,
    run: StreamRun,
    allowed_lateness: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain event and session counts per hour and device, and append late messages to a separate table.

    A message is late if it arrives more than ``allowed_lateness`` after its event time. Unlike a watermark, this does
    not depend on processing order. Event times that overflow a timestamp are counted under a null hour.
    """
    keys = ["hour_start", "device_type"]
    received_ms = F.ceil(F.unix_micros("received_at").cast("decimal(20,0)") / 1000)
    is_late = received_ms - duration_ms(allowed_lateness) > F.col("timestamp")
    events = (
        parse_messages(
            messages, pick(WEB_EVENT, "session_id", "timestamp", "device_type")
        )
        .filter(F.isnotnull("timestamp"))
        .withColumns(
            {"hour_start": utc_hour(from_millis("timestamp")), "is_late": is_late}
        )
    )
    # Streaming does not support distinct counts, so deduplicate sessions per hour and device before counting.
    sessions_df = events.filter(~F.col("is_late") & F.isnotnull("session_id")).select(
        *keys, "session_id"
    )
    flagged_df = events.select(
        *keys,
        "is_late",
        F.when(F.col("is_late"), F.struct(*MESSAGE.names)).alias("message")
    )
    combined_df = flagged_df.unionByName(
        deduplicate_stream(sessions_df, sessions_df.columns), allowMissingColumns=True
    )

    def compute_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count_if(~F.col("is_late")).alias("on_time_events"),
            F.count_if("is_late").alias("late_events"),
            F.count("session_id").alias("active_sessions"),
        )

    write_deltas = sinks.make_batch_table_writer(
        compute_deltas(combined_df),
        dashboard_path,
        build_summed_rows_view(compute_deltas(combined_df).columns, keys),
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_deltas(compute_deltas(batch_df), batch_id)
            append_batch(
                batch_df.filter("is_late").select("message.*"),
                batch_id,
                late_messages_path,
            )

    return run.for_each_batch(combined_df, route_batch)
