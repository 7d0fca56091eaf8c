"""Training data for the recommendation models: web interactions and purchase quantities."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.order_events import explode_line_items

# The confidence of a user-product pair is 1 + ALPHA * interactions (Hu, Koren and Volinsky, 2008).
ALPHA = 40.0

# Maps each product interaction event type to its count column.
EVENT_COUNT_COLUMNS = {
    "view_item": "views",
    "add_to_cart": "cart_adds",
    "checkout": "purchases",
}


def interest_events(events: DataFrame) -> DataFrame:
    """Filter batch or streaming events to interactions with non-null user and product ids. Does not deduplicate."""
    return events.filter(
        F.col("event_type").isin(*EVENT_COUNT_COLUMNS)
        & F.isnotnull("user_id")
        & F.isnotnull("product_id")
    )


def interaction_pairs(events: DataFrame) -> DataFrame:
    """Count distinct events by type per user and product, adding ``preference`` (1 if purchased) and ``confidence``."""
    counts = [
        F.count_if(F.col("event_type") == event_type).alias(name)
        for event_type, name in EVENT_COUNT_COLUMNS.items()
    ]
    return (
        interest_events(events)
        .select("event_id", "user_id", "product_id", "event_type")
        .distinct()
        .groupBy("user_id", "product_id")
        .agg(*counts, F.count("*").alias("interactions"))
        .withColumn("preference", (F.col("purchases") > 0).cast("int"))
        .withColumn("confidence", 1 + ALPHA * F.col("interactions"))
    )


def purchase_ratings(
    order_events: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Return the total quantity ordered as ``rating``, and the first order time, per user and product.

    If ``before`` is set, only orders with an earlier, non-null event time count. Cancellations are not subtracted.
    """
    items = explode_line_items(
        order_events.filter(F.col("event_type") == "order.created")
    )
    purchases = items.filter(
        (F.col("quantity") > 0) & F.isnotnull("customer_id") & F.isnotnull("product_id")
    )
    if before:
        purchases = purchases.filter(F.col("event_time") < before)
    return purchases.groupBy(F.col("customer_id").alias("user_id"), "product_id").agg(
        F.sum(F.col("quantity").cast("double")).alias("rating"),
        F.min("event_time").alias("first_ordered_at"),
    )


def split_holdout(
    ratings: DataFrame, holdout_from: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and holdout sets, holding out those first ordered at or after ``holdout_from``."""
    is_holdout = F.coalesce(F.col("first_ordered_at") >= holdout_from, F.lit(False))
    return ratings.filter(~is_holdout), ratings.filter(is_holdout)
