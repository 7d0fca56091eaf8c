"""Data quality commands. If a check fails, the command fails after writing its results."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.commands.report import report_check_results
from tillhouse.functions.times import utc_day
from tillhouse.quality.contracts import check_contract, check_freshness, load_contracts
from tillhouse.quality.drift import monitor_drift
from tillhouse.quality.gate import promote_batches
from tillhouse.quality.records import enforce_schemas
from tillhouse.quality.suites import load_suite, run_suite
from tillhouse.quality.topics import split_stored_topics
from tillhouse.storage.tables import read_table


def suite(
    spark: SparkSession,
    name: str,
    tables: list[str],
    results: str,
    file: str | None = None,
) -> bool:
    """Run a built-in or custom TOML validation suite on stored tables and append the results."""
    results_df = run_suite(
        {path: read_table(spark, path) for path in tables},
        load_suite(name, file),
        results,
    )
    return report_check_results(
        results_df.select("dataset", "rule_name", "row_count", "failing_rows", "passed")
    )


def contract(
    spark: SparkSession, domain: str, table: str, file: str | None = None
) -> bool:
    """Validate a stored table against a domain's data contract."""
    return report_check_results(
        check_contract(read_table(spark, table), load_contracts(file)[domain])
    )


def freshness(
    spark: SparkSession,
    domain: str,
    table: str,
    column: str,
    as_of: datetime | None = None,
    file: str | None = None,
) -> bool:
    """Check the latest timestamp in a column against a domain's freshness SLA."""
    timestamp_dfs = {domain: read_table(spark, table).select(column)}
    return report_check_results(
        check_freshness(
            timestamp_dfs, load_contracts(file), as_of or datetime.now(UTC)
        ),
        "is_fresh",
    )


def drift(spark: SparkSession, silver: str, alerts: str, since: datetime) -> bool:
    """Write an alert for each day with order amount drift, and fail if any is on or after the given date."""
    drift_df = monitor_drift(read_table(spark, silver), alerts).filter(
        F.col("order_date") >= utc_day(F.lit(since))
    )
    return report_check_results(
        drift_df.select(
            "order_date", "drift_score", (~F.col("drifted")).alias("passed")
        )
    )


def promote(spark: SparkSession, silver: str, target: str, verdicts: str) -> bool:
    """Publish each daily batch of silver orders that passes the orders validation suite."""
    orders_df = read_table(spark, silver).withColumn(
        "batch_date", utc_day("created_at")
    )
    return report_check_results(
        promote_batches(
            orders_df, "batch_date", load_suite("orders"), target, verdicts
        ),
        "promoted",
    )


def enforce_schema(
    spark: SparkSession, topic: str, messages: str, records: str, dead_letters: str
) -> bool:
    """Split stored messages from the orders or web_events topic into typed records and dead letters."""
    rejected_df = enforce_schemas(
        {topic: read_table(spark, messages)}, records, dead_letters
    )
    return report_check_results(
        rejected_df.groupBy("problem", "field_name")
        .count()
        .withColumn("passed", F.lit(False))
    )


def screen(
    spark: SparkSession, topic: str, messages: str, target: str, dead_letters: str
) -> bool:
    """Split a stored topic into parseable messages and dead letters, and report daily results."""
    daily_stats_df = split_stored_topics(
        {topic: read_table(spark, messages)}, target, dead_letters
    )
    return report_check_results(
        daily_stats_df.withColumn("passed", F.col("rejected_share") == 0)
    )
