"""Stateful fraud detection on the order change stream, based on each user's recent transactions."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import duration_ms, from_millis
from tillhouse.operators.dedup import deduplicate_stream
from tillhouse.operators.trailing import SLOT
from tillhouse.plans.fraud import (
    BurstRule,
    OutlierRule,
    build_amount_window,
    extract_transactions,
    with_z_score,
)
from tillhouse.storage.views import build_latest_rows_view
from tillhouse.streaming import sinks
from tillhouse.streaming.runtime import StreamRun


def flag_burst_windows(
    order_changes: DataFrame,
    path: str,
    run: StreamRun,
    rule: BurstRule = BurstRule(),
    slide: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Flag sliding windows where a user has a burst of large transactions. Each is written as soon as it qualifies."""
    window_duration, slide_duration = (
        f"{duration_ms(duration)} milliseconds" for duration in (rule.window, slide)
    )
    large_transactions = extract_transactions(order_changes).filter(
        F.col("total_amount") > rule.large_amount
    )
    burst_windows = (
        deduplicate_stream(large_transactions, ["order_id", "lsn"])
        .withColumn("created_at", from_millis("created_at"))
        .groupBy("user_id", F.window("created_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("large_count"),
            F.sum("total_amount").alias("large_amount"),
            F.max("total_amount").alias("max_amount"),
        )
        .filter(F.col("large_count") >= rule.min_count)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(
            "user_id",
            "window_start",
            "window_end",
            "large_count",
            "large_amount",
            "max_amount",
        )
    )
    return sinks.materialize_aggregate(
        burst_windows, path, ["window_start", "user_id"], run
    )


def flag_outliers(
    order_changes: DataFrame,
    path: str,
    run: StreamRun,
    rule: OutlierRule = OutlierRule(),
    slot: timedelta = timedelta(hours=12),
) -> StreamingQuery:
    """Maintain the active alerts for outlier transaction amounts.

    A transaction is scored in the micro-batch it arrives in. A late transaction also changes the windows of
    subsequent ones, which are rescored: alerts that no longer apply are retracted.

    State is one aggregate per user and ``slot``, with everything the slot's windows need, so a batch is scored in one
    plan without reading history. Shorter slots reduce skew from very active users, but keep more state per transaction.
    """
    window = replace(build_amount_window(rule.window), longest_slot=slot)
    slots_df = window.gather(
        deduplicate_stream(extract_transactions(order_changes), ["order_id", "lsn"])
    )
    created_at = from_millis("created_at").alias("created_at")
    severity = F.lit("CRITICAL").alias("severity")
    alert = F.struct(
        "order_id",
        "lsn",
        "user_id",
        created_at,
        "total_amount",
        "window_count",
        "z_score",
        severity,
    )

    def compute_slot_alerts(updated_df: DataFrame) -> DataFrame:
        # No z-score among n amounts can exceed sqrt(n - 1), so most users can be filtered out before scoring.
        candidates_df = updated_df.filter(
            F.size("edges") + F.coalesce("between.n", F.lit(0)) - 1 >= rule.threshold**2
        )
        scored_df = with_z_score(
            window.summarize_gathered(candidates_df, "recent"), rule
        )
        return scored_df.groupBy("user_id", SLOT).agg(
            F.collect_list(F.when(F.col("is_alert"), alert)).alias("alerts")
        )

    active_alerts_sql = f"SELECT inline(alerts) FROM ({build_latest_rows_view(['alerts'], ['user_id', SLOT])})"
    write_alerts = sinks.make_batch_table_writer(
        compute_slot_alerts(slots_df), path, active_alerts_sql
    )
    return run.for_each_batch(
        slots_df,
        lambda df, batch_id: write_alerts(compute_slot_alerts(df), batch_id),
        "update",
    )
