"""Order-to-payment reconciliation and revenue net of refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.times import utc_day
from tillhouse.operators.dedup import keep_max_per_key


def settled_payments(raw_payments: DataFrame) -> DataFrame:
    """Return one row per successful payment, even if it was extracted several times or with other statuses."""
    succeeded = raw_payments.filter(F.col("status") == "succeeded").select(
        "payment_id", "amount", "order_id"
    )
    return keep_max_per_key(succeeded, ["payment_id"], ["amount", "order_id"])


def reconcile_payments(orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Return completed silver orders that are unpaid, underpaid or overpaid, and orphaned payments (``no_order``)."""
    payments_by_order = (
        settled_payments(raw_payments)
        .groupBy("order_id")
        .agg(
            money.sum_amounts("amount").alias("amount_paid"),
            F.count("*").alias("payment_count"),
        )
    )
    order_totals = orders.select(
        "order_id",
        "total_amount",
        F.col("status").eqNullSafe("completed").alias("completed"),
    )
    amount_diff = F.col("amount_paid") - F.col("total_amount")
    issue = (
        F.when(F.isnull("completed"), "no_order")
        .when(~F.col("completed"), None)
        .when(F.isnull("payment_count"), "unpaid")
        .when(amount_diff < -money.HALF_CENT, "underpaid")
        .when(amount_diff > money.HALF_CENT, "overpaid")
    )
    return (
        order_totals.join(payments_by_order, "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            "total_amount",
            "amount_paid",
            "payment_count",
        )
        .filter(F.isnotnull("issue"))
        .fillna(0, ["amount_paid", "payment_count"])
    )


def revenue_after_refunds(
    orders: DataFrame, raw_payments: DataFrame, raw_refunds: DataFrame
) -> DataFrame:
    """Compute settled payments minus refunds for completed silver orders, per order date and rounded to cents.

    Refunds are attributed to the order date, regardless of when they were issued. Refunds are pre-aggregated per
    payment and payments per order, so every join is one-to-one.
    """
    refunds_by_payment = (
        raw_refunds.select("refund_id", "payment_id", "amount")
        .distinct()
        .groupBy("payment_id")
        .agg(F.sum("amount").alias("refunded"))
    )
    payments_by_order = (
        settled_payments(raw_payments)
        .join(refunds_by_payment, "payment_id", "left")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"), F.sum("refunded").alias("refunded"))
    )
    gross_revenue, refunds = (
        money.sum_amounts(F.when(F.col("status") == "completed", F.col(name)))
        for name in ("paid", "refunded")
    )
    return (
        orders.join(payments_by_order, "order_id", "left")
        .groupBy(utc_day("created_at").alias("revenue_date"))
        .agg(
            F.round(gross_revenue, 2).alias("confirmed_revenue"),
            F.round(refunds, 2).alias("refunded_amount"),
            F.round(gross_revenue - refunds, 2).alias("net_revenue"),
        )
    )
