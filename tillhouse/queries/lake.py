"""Queries for the data lake layers, the shared upsert and user features."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_day
from tillhouse.operators.dedup import keep_max_per_key
from tillhouse.plans import features
from tillhouse.plans.change_capture import effective_history
from tillhouse.plans.click_lake import run_click_lake
from tillhouse.plans.lake import (
    DAILY_CHANGES_SCHEMA,
    LakePaths,
    clean_orders,
    ingest_bronze,
    upsert_silver,
    run_lake,
)
from tillhouse.queries.shop import FIRST_RUN, PRESENT, SECOND_RUN, Shop, is_before
from tillhouse.storage.tables import replace_table
from tillhouse.storage.upsert import upsert, upsert_if_unambiguous


def bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders after two incremental loads of JSON Lines files."""
    return _load_bronze_twice(Shop(spark, data_dir), infer_schema=False)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze column's type and non-null count after two loads with schema inference."""
    bronze = _load_bronze_twice(Shop(spark, data_dir), infer_schema=True)
    column_stats = [
        F.struct(F.lit(name), F.lit(dtype), F.count(name))
        for name, dtype in bronze.dtypes
    ]
    profile = bronze.agg(F.array(*column_stats).alias("columns"))
    return profile.select(
        F.inline("columns").alias("column_name", "column_type", "filled_rows")
    )


def silver_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders after upserting bronze rows from before ``FIRST_RUN``, then all bronze rows."""
    shop = Shop(spark, data_dir)
    paths = LakePaths.under(shop.scratch)
    replace_table(
        shop.table("raw_orders").filter(is_before("updated_at", FIRST_RUN)),
        paths.bronze,
    )
    upsert_silver(spark, paths.bronze, paths.silver, paths.quarantine)
    return upsert_silver(spark, shop.path("raw_orders"), paths.silver, paths.quarantine)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table from the stored silver orders."""
    return _store_features(Shop(spark, data_dir))[1]


def lake_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user features after two nightly runs of the full lake pipeline."""
    shop = Shop(spark, data_dir)
    paths = LakePaths.under(shop.scratch)
    for batch in _split_nightly_loads(shop):
        batch.write.mode("append").text(paths.raw)
        stored_features = run_lake(spark, paths)
    return stored_features


def lake_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver changes by order date for each of four loads. The last load has no new data."""
    shop = Shop(spark, data_dir)
    paths = LakePaths.under(shop.scratch)
    report_path = shop.output("report")
    received = F.col("received_at")
    cutoff = PRESENT - timedelta(days=1)
    for predicate in (
        received < FIRST_RUN,
        (received >= FIRST_RUN) & (received < cutoff),
        received >= cutoff,
        None,
    ):
        if predicate is not None:
            shop.table("order_log").filter(predicate).select("payload").write.mode(
                "append"
            ).text(paths.raw)
        ingest_bronze(spark, paths.raw, paths.bronze, paths.quarantine)
        upsert_silver(spark, paths.bronze, paths.silver, paths.quarantine, report_path)
    return (
        spark.read.schema(DAILY_CHANGES_SCHEMA)
        .parquet(report_path)
        .selectExpr("load_no", "* EXCEPT (load_no)")
    )


def clickstream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver web events with delivery counts after three nightly runs of the clickstream pipeline."""
    shop = Shop(spark, data_dir)
    raw_path = shop.output("raw/web_events")
    in_first_load = F.col("received_at") < FIRST_RUN
    for predicate in (in_first_load, ~in_first_load, None):
        if predicate is not None:
            shop.table("web_event_log").filter(predicate).write.mode("append").parquet(
                raw_path
            )
        silver = run_click_lake(spark, raw_path, shop.scratch)
    columns = silver.drop("log_offset", "deliveries").columns
    return silver.select(
        *columns,
        utc_day("event_timestamp").alias("event_date"),
        "log_offset",
        "deliveries"
    )


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recommendation request to its user's stored features."""
    shop = Shop(spark, data_dir)
    path, _ = _store_features(shop)
    return features.look_up_features(
        shop.table("rec_requests").select("request_id", "user_id"), path
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recommendation request to its user's purchase features as of the request time."""
    shop = Shop(spark, data_dir)
    requests = shop.table("rec_requests").select(
        "request_id", "user_id", "requested_at"
    )
    history = effective_history(
        shop.table("order_changes"), "order_id", "user_id", "total_amount"
    )
    return features.features_as_of(requests, "requested_at", history)


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose week-old features no longer match their current orders."""
    shop = Shop(spark, data_dir)
    previous_orders = clean_orders(
        shop.table("raw_orders").filter(is_before("updated_at", SECOND_RUN))
    )
    return features.find_outdated_features(
        features.purchase_features(previous_orders), shop.current_orders()
    )


def user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recency, frequency and monetary value (RFM) as of the dataset's end date."""
    return features.rfm_profile(Shop(spark, data_dir).current_orders(), PRESENT.date())


def upsert_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later orders into earlier ones, updating all columns and recording each row's merge action."""
    return _merge_later_orders(Shop(spark, data_dir), updates={})


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later orders into earlier ones, updating only ``status`` and ``updated_at`` on matched rows."""
    updates = {"status": "coalesce(s.status, t.status)", "updated_at": "s.updated_at"}
    return _merge_later_orders(Shop(spark, data_dir), updates)


def upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs that conflict when later orders are upserted into earlier ones without deduplication."""
    shop = Shop(spark, data_dir)
    earlier, later = _split_orders_by_time(shop)
    upsert(earlier, shop.output("orders"), on=["order_id"])
    return upsert_if_unambiguous(
        later, shop.output("orders"), ["order_id"], shop.output("conflicts")
    )


def _split_nightly_loads(shop: Shop) -> list[DataFrame]:
    order_log = shop.table("order_log")
    in_first_load = F.col("received_at") < FIRST_RUN
    return [
        order_log.filter(predicate).select("payload")
        for predicate in (in_first_load, ~in_first_load)
    ]


def _load_bronze_twice(shop: Shop, infer_schema: bool) -> DataFrame:
    paths = LakePaths.under(shop.scratch)
    for batch in _split_nightly_loads(shop):
        batch.write.mode("append").text(paths.raw)
        bronze = ingest_bronze(
            shop.spark, paths.raw, paths.bronze, paths.quarantine, infer_schema
        )
    return bronze


def _store_features(shop: Shop) -> tuple[str, DataFrame]:
    paths = LakePaths.under(shop.scratch)
    upsert_silver(shop.spark, shop.path("raw_orders"), paths.silver, paths.quarantine)
    return paths.features, features.rebuild_features(
        shop.spark, paths.silver, paths.features
    )


def _split_orders_by_time(shop: Shop) -> tuple[DataFrame, DataFrame]:
    orders = shop.table("raw_orders")
    is_earlier = F.isnull("updated_at") | is_before("updated_at", FIRST_RUN)
    return orders.filter(is_earlier), orders.filter(~is_earlier)


def _merge_later_orders(shop: Shop, updates: dict[str, str]) -> DataFrame:
    earlier, later = _split_orders_by_time(shop)
    deduplicated = keep_max_per_key(
        later.filter(F.isnotnull("order_id")), ["order_id"], ["updated_at"]
    )
    source = deduplicated.unionByName(later.filter(F.isnull("order_id")))
    upsert(earlier, shop.output("orders"), on=["order_id"])
    return upsert(
        source, shop.output("orders"), on=["order_id"], updates=updates, audit=True
    )
