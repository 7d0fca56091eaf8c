"""Staging views, marts and the daily warehouse run, published to the ``staging`` and ``marts`` schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import models
from tillhouse.plans.lake import LakePaths, upsert_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.shop import Shop
from tillhouse.streaming import landing


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of raw orders, with typed timestamps and warehouse column names."""
    shop, warehouse = _open(spark, data_dir)
    return warehouse.stage_orders(shop.path("raw_orders"))


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of raw payments."""
    shop, warehouse = _open(spark, data_dir)
    return warehouse.stage_payments(shop.path("raw_payments"))


def stg_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of raw web events."""
    shop, warehouse = _open(spark, data_dir)
    return warehouse.stage_web_events(shop.path("raw_web_events"))


def int_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their payments. This intermediate model feeds the orders mart and is never published."""
    shop = Shop(spark, data_dir)
    return models.orders_with_payments(
        shop.staged("raw_orders"), shop.staged("raw_payments")
    )


def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders mart: each order with its payments and revenue confirmation status."""
    shop, warehouse = _open(spark, data_dir)
    return warehouse.publish_orders(
        shop.staged("raw_orders"), shop.staged("raw_payments")
    )


def mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the finance mart: daily order count, confirmed revenue and gross revenue, sorted by date descending."""
    shop, warehouse = _open(spark, data_dir)
    return warehouse.publish_revenue(shop.orders_mart())


def mart_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marketing mart: each user's devices, categories and order count."""
    shop, warehouse = _open(spark, data_dir)
    return warehouse.publish_campaigns(
        shop.staged("raw_web_events"), shop.staged("raw_orders")
    )


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full warehouse build and report each model's row count and the orders mart's test results."""
    shop, warehouse = _open(spark, data_dir)
    return warehouse.run(
        *map(shop.path, ("raw_orders", "raw_payments", "raw_web_events"))
    )


def silver_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the lake's silver orders and return the finance mart."""
    shop, warehouse = _open(spark, data_dir)
    lake = LakePaths.under(shop.output("lake"))
    upsert_silver(spark, shop.path("raw_orders"), lake.silver, lake.quarantine)
    warehouse.run(lake.silver, shop.path("raw_payments"), shop.path("raw_web_events"))
    return models.sort_by_date_desc(warehouse.marts.read("mart_revenue"))


def clickstream_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream web events from the topic into a staging table and build the marketing mart from it."""
    shop, warehouse = _open(spark, data_dir)
    staging_path = shop.output("raw/web_events")
    dead_letter_path = shop.output("dead_letters")
    landing.stage_web_events(
        shop.stream("web_event_log"), staging_path, dead_letter_path, shop.stream_run()
    ).awaitTermination()
    return warehouse.publish_campaigns(
        warehouse.stage_web_events(staging_path), shop.staged("raw_orders")
    )


def _open(spark: SparkSession, data_dir: str) -> tuple[Shop, Warehouse]:
    shop = Shop(spark, data_dir)
    return shop, Warehouse.open(spark, shop.output("warehouse"))
