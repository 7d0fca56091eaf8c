"""Record schemas for the shop's topics and events. Non-nullable fields are required."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic message envelope. Timestamps inside the payload are epoch milliseconds.
MESSAGE = StructType(
    [
        StructField("log_offset", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("msg_key", StringType()),
        StructField("payload", StringType()),
    ]
)

ORDER = StructType(
    [
        StructField("order_id", StringType(), False),
        StructField("user_id", StringType(), False),
        StructField("total_amount", DoubleType(), False),
        StructField("status", StringType(), False),
        StructField("payment_method", StringType(), False),
        StructField("shipping_address", StringType(), False),
        StructField("created_at", LongType(), False),
        StructField("updated_at", LongType(), False),
    ]
)

WEB_EVENT = StructType(
    [
        StructField("event_id", StringType(), False),
        StructField("session_id", StringType(), False),
        StructField("user_id", StringType()),
        StructField("event_type", StringType(), False),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("timestamp", LongType(), False),
        StructField("ip_address", StringType(), False),
        StructField("device_type", StringType(), False),
    ]
)

LINE_ITEM = StructType(
    [
        StructField("product_id", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price", DoubleType()),
    ]
)

ORDER_EVENT = StructType(
    [
        StructField("event_id", StringType(), False),
        StructField("event_type", StringType()),
        StructField("event_time", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_id", StringType()),
        StructField("currency", StringType()),
        StructField("line_items", ArrayType(LINE_ITEM)),
        StructField("event_source", StringType()),
    ]
)


def pick(schema: StructType, *names: str) -> StructType:
    """Select the named fields from ``schema``, for jobs that parse only part of a record."""
    return StructType([schema[name] for name in names])
