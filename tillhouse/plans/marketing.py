"""Marketing analytics: conversion funnel, order attribution and audience segmentation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import from_millis, utc_day
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordered import as_of_join
from tillhouse.plans.models import purchases_per_user


def _event_time_if(event_type: str) -> Column:
    return F.when(F.col("event_type") == event_type, F.col("timestamp_ms"))


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage (view, cart, checkout) by the date and device of their first event.

    A session completes the funnel if and only if an add-to-cart event falls between its first view and its last
    checkout. This needs only two aggregations and a join, and avoids sorting or collecting a session's events.
    """
    sessions = events.groupBy("session_id").agg(
        F.min(F.struct("timestamp_ms", "event_id", "device_type")).alias("opening"),
        F.min(_event_time_if("view_item")).alias("first_view"),
        F.max(_event_time_if("add_to_cart")).alias("last_cart"),
    )
    funnel_bounds = (
        events.filter(F.col("event_type").isin("view_item", "checkout"))
        .groupBy("session_id")
        .agg(
            F.min(_event_time_if("view_item")).alias("start"),
            F.max(_event_time_if("checkout")).alias("end"),
        )
        .filter(F.col("start") <= F.col("end"))
    )
    cart_events = events.filter(F.col("event_type") == "add_to_cart").select(
        "session_id", "timestamp_ms"
    )
    completed_sessions = (
        salted_join(cart_events, funnel_bounds, ["session_id"])
        .filter(F.col("timestamp_ms").between(F.col("start"), F.col("end")))
        .select("session_id", F.lit(True).alias("completed"))
        .distinct()
    )
    return (
        sessions.join(completed_sessions, "session_id", "left")
        .groupBy(
            utc_day(from_millis("opening.timestamp_ms")).alias("session_date"),
            "opening.device_type",
        )
        .agg(
            F.count("*").alias("session_count"),
            F.count("first_view").alias("viewed"),
            F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted"),
            F.count("completed").alias("checked_out"),
        )
    )


def attribute_orders(
    orders: DataFrame, events: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Attribute each silver order to its user's last event within ``lookback`` (last touch) and compute the lag."""
    touch_cols = ["event_id", "session_id", "device_type", "category"]
    orders_df = orders.select(
        "order_id",
        "user_id",
        "total_amount",
        F.unix_millis("created_at").alias("timestamp_ms"),
    )
    touchpoints = events.select("user_id", "timestamp_ms", *touch_cols)
    return as_of_join(
        orders_df, touchpoints, ["user_id"], "timestamp_ms", lookback, "touch"
    ).select(
        "order_id",
        "user_id",
        "total_amount",
        *(f"touch.{name}" for name in touch_cols),
        (F.col("timestamp_ms") - F.col("touch.timestamp_ms")).alias("lag_ms"),
    )


def segment_users(events: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return each user's most viewed category, main device and order count. Ties go to the value that sorts first."""
    category = F.when(F.col("event_type") == "view_item", F.col("category")).alias(
        "category"
    )
    deduped = (
        events.filter(F.isnotnull("user_id"))
        .select("event_id", "user_id", "device_type", category)
        .distinct()
    )
    grouping_sets = [["user_id", "device_type"], ["user_id", "category"]]
    counts = deduped.groupingSets(
        grouping_sets, "user_id", "device_type", "category"
    ).count()

    def most_frequent(column: str) -> Column:
        return F.min(
            F.when(F.isnotnull(column), F.struct(-F.col("count"), column, "count"))
        )

    profiles = counts.groupBy("user_id").agg(
        most_frequent("category")["category"].alias("top_category"),
        most_frequent("category")["count"].alias("category_views"),
        most_frequent("device_type")["device_type"].alias("main_device"),
    )
    return (
        profiles.join(purchases_per_user(raw_orders), "user_id", "left")
        .fillna(0, ["category_views", "total_purchases"])
        .withColumn("is_buyer", F.col("total_purchases") > 0)
    )


def estimate_category_reach(events: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct users per category.

    Events are scanned once to build an HLL sketch per category and day. Weekly reach merges seven daily sketches.
    """
    daily_sketches = (
        events.dropna(subset=["user_id", "category"])
        .groupBy("category", utc_day(from_millis("timestamp_ms")).alias("day"))
        .agg(distinct_sketch("user_id").alias("users"))
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("category", F.date_add("day", "age").alias("reach_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("users"))).alias(
                "approx_daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(
                "approx_weekly_users"
            ),
        )
        .filter(F.isnotnull("approx_daily_users"))
    )
