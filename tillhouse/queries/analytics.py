"""Batch analytics for finance, marketing, fraud and inventory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import finance, fraud, inventory, marketing
from tillhouse.queries.shop import Shop


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue as defined by finance: settled payments for completed orders minus their refunds."""
    shop = Shop(spark, data_dir)
    return finance.revenue_after_refunds(
        shop.current_orders(), shop.table("raw_payments"), shop.table("raw_refunds")
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed orders with payment mismatches, and payments with no matching order."""
    shop = Shop(spark, data_dir)
    return finance.reconcile_payments(shop.current_orders(), shop.table("raw_payments"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel stage (view, cart, checkout) per day and device."""
    return marketing.session_funnel(Shop(spark, data_dir).table("raw_web_events"))


def session_conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the session, device and category of its user's last event in the prior 24 hours."""
    shop = Shop(spark, data_dir)
    return marketing.attribute_orders(
        shop.current_orders(), shop.table("raw_web_events")
    )


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by most viewed category, main device and whether they have made a purchase."""
    shop = Shop(spark, data_dir)
    return marketing.segment_users(
        shop.table("raw_web_events"), shop.table("raw_orders")
    )


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct users per category."""
    return marketing.estimate_category_reach(
        Shop(spark, data_dir).table("raw_web_events")
    )


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's z-score against its user's trailing seven-day window."""
    return fraud.score_outliers(
        fraud.extract_transactions(Shop(spark, data_dir).table("order_changes"))
    )


def session_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each in-session transaction's z-score against the other transactions in that browsing session."""
    shop = Shop(spark, data_dir)
    return fraud.score_session_outliers(
        fraud.extract_transactions(shop.table("order_changes")),
        shop.table("raw_web_events"),
    )


def rapid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large transactions that are at least the user's third within an hour."""
    return fraud.find_bursts(
        fraud.extract_transactions(Shop(spark, data_dir).table("order_changes"))
    )


def oversold_cart_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find add-to-cart events that occurred after the product went out of stock."""
    shop = Shop(spark, data_dir)
    return inventory.find_oversold_additions(
        shop.table("raw_web_events"), shop.table("product_stock")
    )
