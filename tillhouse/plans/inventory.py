"""Inventory checks. Each add-to-cart event consumes one unit of stock, and cart removals do not restore it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import from_millis
from tillhouse.operators.ordered import with_row_number


def cart_additions(events: DataFrame) -> DataFrame:
    """Return add-to-cart events with a non-null product ID from a batch or stream. Keeps duplicates."""
    return events.filter(
        (F.col("event_type") == "add_to_cart") & F.isnotnull("product_id")
    )


def find_oversold_additions(events: DataFrame, stock: DataFrame) -> DataFrame:
    """Return distinct cart additions that exceed a product's known opening stock, with the cumulative shortfall."""
    opening_stock = stock.select("product_id", "opening_quantity").dropna()
    additions = cart_additions(events).select(
        "event_id", "product_id", "session_id", "user_id", "timestamp_ms"
    )
    demand = additions.join(opening_stock, "product_id").distinct()
    return (
        with_row_number(demand, ["product_id"], ["timestamp_ms", "event_id"], "unit")
        .filter(F.col("unit") > F.col("opening_quantity"))
        .select(
            "event_id",
            "product_id",
            "session_id",
            "user_id",
            from_millis("timestamp_ms").alias("added_at"),
            (F.col("unit") - F.col("opening_quantity")).alias("units_short"),
        )
    )
