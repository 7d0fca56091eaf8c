"""Warehouse models: three staging projections and the marts built on them.

These models do not trim or deduplicate. The marts reflect the raw tables as is, and the model tests report
any data quality issues.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillhouse.functions import money
from tillhouse.functions.times import from_millis_sql, utc_day
from tillhouse.operators.joins import salted_join
from tillhouse.operators.weights import WEIGHT, ensure_weights


class StagingColumn(NamedTuple):
    """A staging model column: its name, its type and, if renamed, its candidate source column names."""

    name: str
    type: str
    sources: tuple[str, ...] = ()


STG_ORDERS = (
    StagingColumn("order_id", "string"),
    StagingColumn("user_id", "string"),
    StagingColumn("total_amount", "double"),
    StagingColumn("order_status", "string", ("status",)),
    StagingColumn("payment_method", "string"),
    StagingColumn("shipping_address", "string"),
    StagingColumn("created_at", "timestamp"),
    StagingColumn("updated_at", "timestamp"),
)

STG_PAYMENTS = (
    StagingColumn("payment_id", "string"),
    StagingColumn("order_id", "string"),
    StagingColumn("amount_paid", "double", ("amount",)),
    StagingColumn("currency", "string"),
    StagingColumn("payment_status", "string", ("status",)),
    StagingColumn("payment_date", "timestamp", ("created_at",)),
)

STG_WEB_EVENTS = (
    StagingColumn("event_id", "string"),
    StagingColumn("session_id", "string"),
    StagingColumn("user_id", "string"),
    StagingColumn("event_type", "string"),
    StagingColumn("product_id", "string"),
    StagingColumn("category", "string"),
    StagingColumn("event_timestamp", "timestamp", ("timestamp_ms", "timestamp")),
    StagingColumn("ip_address", "string"),
    StagingColumn("device_type", "string"),
)


def staging_sql(model: Sequence[StagingColumn], source_schema: StructType) -> list[str]:
    """Build the SELECT expressions for a staging model. Source times may be epoch milliseconds or timestamps."""
    select_exprs = []
    for column in model:
        source_col = next(
            (name for name in column.sources if name in source_schema.names),
            column.name,
        )
        is_epoch_ms = column.type == "timestamp" and isinstance(
            source_schema[source_col].dataType, IntegralType
        )
        expr = (
            from_millis_sql(f"`{source_col}`")
            if is_epoch_ms
            else f"CAST(`{source_col}` AS {column.type})"
        )
        select_exprs.append(f"{expr} AS {column.name}")
    return select_exprs


def apply_staging_model(raw_df: DataFrame, model: Sequence[StagingColumn]) -> DataFrame:
    """Apply a staging model without publishing it."""
    return raw_df.selectExpr(*staging_sql(model, raw_df.schema))


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per staged order and payment. Orders without a payment are ``unpaid``, with 0 paid.

    The join is salted because payment retries skew the right side, which Spark cannot split in a left join.
    """
    attempts = payments.select("order_id", "amount_paid", "payment_status")
    return salted_join(orders, attempts, ["order_id"], "left", crowded="right").select(
        "order_id",
        "user_id",
        "total_amount",
        "order_status",
        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid"),
        F.coalesce("payment_status", F.lit("unpaid")).alias("payment_status"),
        "created_at",
    )


def orders_mart(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join orders to payments. Revenue is confirmed once the order is completed and the payment has succeeded."""
    is_confirmed = F.col("order_status").eqNullSafe("completed") & F.col(
        "payment_status"
    ).eqNullSafe("succeeded")
    return (
        orders_with_payments(orders, payments)
        .withColumnRenamed("created_at", "ordered_at")
        .withColumn("is_revenue_confirmed", is_confirmed)
    )


def weighted_orders_mart(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the orders mart for totals and tests: one row per staged order, weighted by its mart row count.

    ``amount_paid`` is the sum of successful payments. Payments are aggregated before the join to avoid
    many-to-many fan-out when a join key is duplicated on both sides.
    """
    is_successful = F.col("payment_status").eqNullSafe("succeeded")
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        F.bool_or(is_successful).alias("settled"),
        F.sum(F.when(is_successful, F.col("amount_paid"))).alias("amount_paid"),
    )
    ordered_at = F.col("created_at").alias("ordered_at")
    orders_df = orders.select(
        "order_id", "user_id", "total_amount", "order_status", ordered_at
    )
    is_confirmed = F.col("order_status").eqNullSafe("completed") & F.col(
        "settled"
    ).eqNullSafe(True)
    return salted_join(orders_df, payment_totals, ["order_id"], "left").select(
        *orders_df.columns,
        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid"),
        is_confirmed.alias("is_revenue_confirmed"),
        F.coalesce("attempts", F.lit(1)).alias(WEIGHT),
    )


def revenue_mart(mart_orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by order date. Gross revenue counts an order once per mart row."""
    orders_by_date = ensure_weights(mart_orders).groupBy(
        utc_day("ordered_at").alias("revenue_date")
    )
    return orders_by_date.agg(
        F.count_distinct("order_id").alias("total_orders"),
        money.sum_amounts(
            F.when(F.col("is_revenue_confirmed"), F.col("amount_paid"))
        ).alias("net_revenue"),
        F.sum(F.col("total_amount") * F.col(WEIGHT)).alias("gross_revenue"),
    )


def sort_by_date_desc(revenue: DataFrame) -> DataFrame:
    """Sort daily revenue for the finance report: newest first, with null dates last."""
    return revenue.orderBy(F.desc_nulls_last("revenue_date"))


def purchases_per_user(orders: DataFrame) -> DataFrame:
    """Count distinct orders per non-null user ID."""
    user_orders = orders.filter(F.isnotnull("user_id"))
    return user_orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_purchases")
    )


def campaigns_mart(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each user's devices and browsed categories. ``total_purchases`` is per user, so do not sum it.

    Events are deduplicated and orders are aggregated before the join to avoid many-to-many fan-out.
    """
    interests = events.select(
        "user_id", "device_type", F.col("category").alias("primary_category_viewed")
    )
    return (
        interests.distinct()
        .join(purchases_per_user(orders), "user_id", "left")
        .fillna(0, "total_purchases")
    )
