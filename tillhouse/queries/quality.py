"""Queries for data quality suites, contracts, schema validation, freshness, drift and the promotion gate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_day
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.weights import WEIGHT
from tillhouse.plans import models
from tillhouse.quality import drift
from tillhouse.quality.contracts import check_contract, check_freshness, load_contracts
from tillhouse.quality.gate import promote_batches
from tillhouse.quality.records import enforce_schemas
from tillhouse.quality.suites import count_failures_by, load_suite, run_suite
from tillhouse.quality.topics import consumer_backlog, delivery_lag, split_stored_topics
from tillhouse.queries.shop import PRESENT, Shop
from tillhouse.session import materialize


def orders_quality_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders suite on silver, and on bronze for comparison, and return the stored results."""
    shop = Shop(spark, data_dir)
    datasets = {
        "silver_orders": shop.current_orders(),
        "bronze_orders": shop.table("raw_orders"),
    }
    results = run_suite(datasets, load_suite("orders"), shop.output("results"))
    return results.select(
        "dataset", "rule_name", "row_count", "failing_rows", "passed", "suite_passed"
    )


def revenue_suite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the revenue mart with net revenue rounded to cents, and return the stored suite results."""
    shop = Shop(spark, data_dir)
    revenue = models.revenue_mart(shop.orders_mart()).withColumn(
        "net_revenue", F.round("net_revenue", 2)
    )
    results = run_suite(
        {"mart_revenue": revenue}, load_suite("revenue"), shop.output("results")
    )
    return results.select(
        "rule_name", "row_count", "failing_rows", "observed_min", "passed"
    )


def mart_orders_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows in the orders mart by test and order ID."""
    mart = materialize(
        Shop(spark, data_dir).orders_mart().select("order_id", "user_id", WEIGHT)
    )
    return count_failures_by(
        mart, load_suite("mart_orders"), "order_id"
    ).withColumnRenamed("rule_name", "test_name")


def validate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the marts and order events against their domains' data contracts."""
    shop = Shop(spark, data_dir)
    contracts = load_contracts()
    mart_orders = models.orders_mart(*map(shop.staged, ("raw_orders", "raw_payments")))
    weighted = shop.orders_mart()
    mart_campaigns = models.campaigns_mart(
        shop.staged("raw_web_events"), shop.staged("raw_orders")
    )
    checks = {
        "mart_orders": check_contract(
            mart_orders, contracts["orders"], stand_in=weighted
        ),
        "order_events": check_contract(shop.table("order_events"), contracts["orders"]),
        "mart_revenue": check_contract(
            models.revenue_mart(weighted), contracts["finance"]
        ),
        "mart_campaigns": check_contract(mart_campaigns, contracts["marketing"]),
    }
    return union_labelled(checks, "dataset")


def freshness_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each domain's latest timestamp against its freshness SLA, 27 hours after the dataset ends."""
    shop = Shop(spark, data_dir)
    timestamps = {
        "orders": shop.table("raw_orders").select("updated_at"),
        "finance": shop.table("raw_payments").select("created_at"),
        "marketing": shop.table("raw_web_events").select("timestamp_ms"),
    }
    return check_freshness(
        timestamps, load_contracts(), as_of=PRESENT + timedelta(hours=27)
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's mean order amount with the mean of the preceding two weeks."""
    shop = Shop(spark, data_dir)
    return drift.monitor_drift(shop.current_orders(), shop.output("quality_alerts"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of order amounts per day."""
    return drift.daily_quantiles(Shop(spark, data_dir).current_orders())


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily batches of silver orders passed the orders suite and were promoted to gold."""
    shop = Shop(spark, data_dir)
    orders = shop.current_orders().withColumn("batch_date", utc_day("created_at"))
    results = promote_batches(
        orders,
        "batch_date",
        load_suite("orders"),
        shop.output("gold"),
        shop.output("verdicts"),
    )
    return results.select(
        "batch_date",
        "row_count",
        F.col("user_id_not_null").alias("null_user_rows"),
        F.col("total_amount_between").alias("out_of_range_rows"),
        "promoted",
        "published_rows",
    )


def enforce_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from both topics that fail schema validation, with the first error for each."""
    shop = Shop(spark, data_dir)
    rejected = enforce_schemas(
        shop.topics(), shop.output("records"), shop.output("dead_letters")
    )
    return rejected.select("topic", "log_offset", "problem", "field_name")


def dead_letter_postmortem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages a batch run sent to the dead-letter table, by topic, day and cause."""
    shop = Shop(spark, data_dir)
    return split_stored_topics(
        shop.topics(), shop.output("messages"), shop.output("dead_letters")
    )


def topic_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and producer-to-topic latency per topic and hour."""
    return delivery_lag(Shop(spark, data_dir).topics())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag, in messages, at the end of every hour for both topics."""
    shop = Shop(spark, data_dir)
    commits = {
        "orders": shop.table("order_commits"),
        "web_events": shop.table("web_event_commits"),
    }
    return consumer_backlog(
        union_labelled(shop.topics(), "topic"),
        union_labelled(commits, "topic"),
        PRESENT,
    )
