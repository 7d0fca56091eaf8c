"""Read and flatten nested business events from the order service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.times import from_iso
from tillhouse.schemas import ORDER_EVENT

# Field aliases that event documents may use instead of the canonical names.
DOCUMENT_FIELD_NAMES = {"line_items": "items", "event_source": "source"}


def read_event_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``ORDER_EVENT`` rows from multiline JSON files, each containing one event or an array of events."""
    aliases = [
        StructField(alias, ORDER_EVENT[name].dataType)
        for name, alias in DOCUMENT_FIELD_NAMES.items()
    ]
    documents = spark.read.json(
        path, StructType([*ORDER_EVENT, *aliases]), multiLine=True, mode="FAILFAST"
    )
    coalesced_cols = {
        name: F.coalesce(name, alias) for name, alias in DOCUMENT_FIELD_NAMES.items()
    }
    return documents.withColumns(coalesced_cols).select(*ORDER_EVENT.names)


def explode_line_items(events: DataFrame) -> DataFrame:
    """Deduplicate events and explode their line items, numbered from 1. Events without items get ``item_no`` 0."""
    return (
        events.dropDuplicates(["event_id"])
        .withColumn("event_time", from_iso("event_time"))
        .select("*", F.posexplode_outer("line_items").alias("position", "item"))
        .select(
            "event_id",
            F.coalesce(F.col("position") + 1, F.lit(0)).alias("item_no"),
            "event_type",
            "event_time",
            "customer_id",
            "order_id",
            "currency",
            "item.product_id",
            "item.quantity",
            "item.unit_price",
            (F.col("item.quantity") * F.col("item.unit_price")).alias("line_amount"),
        )
    )
