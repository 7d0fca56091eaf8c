"""Streaming order metrics: user features and daily revenue, maintained from order change events (CDC)."""

from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import money
from tillhouse.functions.times import from_millis, utc_day
from tillhouse.operators.dedup import deduplicate_stream
from tillhouse.plans.change_capture import row_versions
from tillhouse.streaming.rollups import Rollup, compute_signed_changes
from tillhouse.streaming.runtime import StreamRun


def maintain_user_features(
    order_changes: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the order count, lifetime value and average order value of each user with at least one order."""
    versions = row_versions(order_changes, "order_id").select(
        "order_id", "lsn", "deleted", "user_id", "total_amount"
    )
    lifetime_value_sql = (
        f"IF(priced_orders > 0, {money.from_retractable_parts_sql('value')}, NULL)"
    )
    user_rollup = Rollup(
        groups={"user_id": F.col("user_id")},
        count="total_purchases",
        sums={
            "priced_orders": F.isnotnull("total_amount").cast("bigint"),
            **money.to_retractable_parts("total_amount", "value"),
        },
        shown=[
            "user_id",
            "total_purchases",
            f"{lifetime_value_sql} AS lifetime_value",
            f"try_divide({lifetime_value_sql}, priced_orders) AS average_order_value",
        ],
        counted=~F.col("deleted"),
    )
    changes = compute_signed_changes(
        deduplicate_stream(versions, ["order_id", "lsn"]),
        ["order_id"],
        _fold_latest_version,
    )
    return run.for_each_batch(changes, user_rollup.writer(changes, path), mode="update")


def maintain_revenue(
    order_changes: DataFrame, payments: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the order count, net revenue and gross revenue per order date.

    Net revenue sums the settled payments of completed orders; gross revenue sums the value of all orders.
    Both streams share one state record per order, so an early payment stays in state until its order arrives.
    """
    is_completed = (F.col("status") == "completed").alias("completed")
    order_struct = F.struct(
        "lsn", "deleted", "created_at", "total_amount", is_completed
    )
    orders = row_versions(order_changes, "order_id").select(
        "order_id", order_struct.alias("order")
    )
    payment_columns = ["payment_id", "order_id", "amount"]
    settled_payments = payments.filter(
        (F.col("status") == "succeeded") & F.isnotnull("order_id")
    ).select(*payment_columns)
    paid_amounts = deduplicate_stream(settled_payments, payment_columns).select(
        "order_id", F.col("amount").alias("paid")
    )

    daily_rollup = Rollup(
        groups={"revenue_date": utc_day(from_millis("order.created_at"))},
        count="total_orders",
        sums={
            **money.to_retractable_parts(
                F.when(F.col("order.completed"), F.col("paid")), "net"
            ),
            **money.to_retractable_parts("order.total_amount", "gross"),
        },
        shown=[
            "revenue_date",
            "total_orders",
            f"{money.from_retractable_parts_sql('net')} AS net_revenue",
            f"{money.from_retractable_parts_sql('gross')} AS gross_revenue",
        ],
        counted=~F.col("order.deleted"),
    )
    changes = compute_signed_changes(
        orders.unionByName(paid_amounts, allowMissingColumns=True),
        ["order_id"],
        _fold_latest_order_with_payments,
    )
    return run.for_each_batch(
        changes, daily_rollup.writer(changes, path), mode="update"
    )


def _fold_latest_version(versions: list[dict]) -> list[dict]:
    return [max(versions, key=itemgetter("lsn"))]


def _fold_latest_order_with_payments(news: list[dict]) -> list[dict]:
    latest_order = max(
        (row["order"] for row in news if row["order"]),
        key=itemgetter("lsn"),
        default=None,
    )
    return [
        {"order": latest_order, "paid": sum(float(row["paid"] or 0) for row in news)}
    ]
