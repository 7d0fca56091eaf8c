"""Streaming product metrics: stock levels and the most popular products per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import from_millis, utc_day
from tillhouse.plans.inventory import cart_additions
from tillhouse.sources.web_events import distinct_events
from tillhouse.storage.tables import read_table
from tillhouse.storage.views import BATCH_ID_COLUMN, ROWS_PLACEHOLDER
from tillhouse.streaming import sinks
from tillhouse.streaming.runtime import StreamRun

# A frequent-items sketch of this size has an error below 0.2% of the daily total.
MAX_TRACKED_PRODUCTS = 1_000

# At most this many products can each account for 1% of the daily total.
MAX_LISTED_PRODUCTS = 100

# The table stores cumulative deductions per product, which never decrease, and catalogue snapshots.
STOCK_LEVELS_VIEW = f"""SELECT *, opening_quantity - quantity_deducted AS remaining_quantity,
    coalesce(opening_quantity < quantity_deducted, false) AS oversold
FROM (
    SELECT product_id, max(opening_quantity) AS opening_quantity, coalesce(max(deducted), 0) AS quantity_deducted
    FROM {ROWS_PLACEHOLDER}
    WHERE deducted IS NOT NULL OR {BATCH_ID_COLUMN} = (SELECT max({BATCH_ID_COLUMN}) FROM {ROWS_PLACEHOLDER} WHERE deducted IS NULL)
    GROUP BY product_id
)"""


def track_stock(
    events: DataFrame, stock: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the stock level of every product that is stocked or added to a cart, ignoring duplicate events.

    The first micro-batch after each start also writes a snapshot of the ``stock`` catalogue.
    """
    opening_stock, num_buckets = stock.select(
        "product_id", "opening_quantity"
    ), run.id_buckets(events.sparkSession)
    additions = distinct_events(
        events, ["event_type", "product_id"], cart_additions, num_buckets
    )
    deductions = additions.groupBy("product_id").agg(F.count("*").alias("deducted"))
    deductions = deductions.withColumn(
        "opening_quantity", F.lit(None).cast(opening_stock.schema[1].dataType)
    )
    write_table, catalogue_written = (
        sinks.make_batch_table_writer(deductions, path, STOCK_LEVELS_VIEW),
        False,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal catalogue_written
        write_table(
            (
                batch
                if catalogue_written
                else batch.unionByName(opening_stock, allowMissingColumns=True)
            ),
            batch_id,
        )
        catalogue_written = True

    return run.for_each_batch(deductions, write_batch, mode="update")


def track_popular_products(
    events: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain daily top products by cart additions. State is one sketch per day, regardless of catalogue size."""
    daily_top_products = (
        cart_additions(events)
        .groupBy(utc_day(from_millis("timestamp_ms")).alias("event_date"))
        .agg(
            F.expr(
                f"approx_top_k(product_id, {MAX_LISTED_PRODUCTS}, {MAX_TRACKED_PRODUCTS})"
            ).alias("products"),
            F.count("*").alias("day_total"),
        )
    )
    return sinks.materialize_aggregate(daily_top_products, path, ["event_date"], run)


def read_popular_products(
    spark: SparkSession, path: str, min_share: float = 0.015
) -> DataFrame:
    """Return products whose estimated share of daily cart additions is at least ``min_share``.

    The default includes every product with a true share of at least 2% and excludes all those below 1%.
    """
    if min_share < 1 / MAX_LISTED_PRODUCTS:
        raise ValueError(
            f"Only products with a share of {1 / MAX_LISTED_PRODUCTS} or more are sure to be kept."
        )
    return (
        read_table(spark, path)
        .select(
            "event_date",
            F.inline("products").alias("product_id", "approx_cart_adds"),
            "day_total",
        )
        .filter(F.col("approx_cart_adds") >= F.col("day_total") * min_share)
    )
