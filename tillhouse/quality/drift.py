"""Drift monitoring for the daily distribution of order amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import moments
from tillhouse.functions.alerts import alert_text
from tillhouse.functions.times import utc_day
from tillhouse.quality.suites import load_suite
from tillhouse.session import materialize
from tillhouse.storage.keyed import KeyedTable

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _daily_amounts(orders: DataFrame) -> DataFrame:
    return orders.select(
        utc_day("created_at").alias("order_date"), "total_amount"
    ).dropna()


def daily_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the daily count, min, max and approximate ``QUANTILES`` of silver order amounts."""
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _daily_amounts(orders)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.min("total_amount").alias("min_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("total_amount").alias("max_amount"),
        )
    )


def daily_drift(
    orders: DataFrame, baseline_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Measure how far each day's mean amount deviates from its trailing baseline, in standard errors.

    Amounts outside the orders suite's range are counted but excluded from the statistics. Orders are scanned
    once: each daily summary is exploded to the later dates whose baseline window includes it.
    """
    is_out_of_range = load_suite("orders").rule("total_amount_between").is_broken()
    daily_stats = (
        _daily_amounts(orders)
        .groupBy("order_date")
        .agg(
            F.count_if(is_out_of_range).alias("out_of_range"),
            moments.summarize(F.when(~is_out_of_range, F.col("total_amount"))).alias(
                "amounts"
            ),
        )
    )

    def current_day_value(column: str) -> Column:
        return F.max(F.when(F.col("age") == 0, F.col(column))).alias(column)

    stats_with_baseline = (
        daily_stats.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            current_day_value("out_of_range"),
            current_day_value("amounts"),
            F.sort_array(
                F.collect_list(F.when(F.col("age") > 0, F.col("amounts")))
            ).alias("baseline"),
        )
        .filter(F.isnotnull("out_of_range"))
        .withColumn("baseline", moments.merge_summaries(F.col("baseline")))
    )
    scaled_mean_diff = (F.col("amounts.mean") - F.col("baseline.mean")) * F.sqrt(
        "amounts.n"
    )
    z_score = F.try_divide(
        scaled_mean_diff, moments.population_stddev(F.col("baseline"))
    )
    return stats_with_baseline.select(
        "order_date",
        F.coalesce("amounts.n", F.lit(0)).alias("order_count"),
        "out_of_range",
        F.col("amounts.mean").alias("mean_amount"),
        F.col("baseline.mean").alias("baseline_mean"),
        z_score.alias("drift_score"),
        F.coalesce(F.abs(z_score) > threshold, F.lit(False)).alias("drifted"),
    )


def monitor_drift(orders: DataFrame, alerts_path: str) -> DataFrame:
    """Return ``daily_drift`` and upsert one alert for each day with drift or out-of-range amounts."""
    drift_df = materialize(daily_drift(orders))
    message = F.format_string(
        "%s: drift score %s, %d amounts out of range",
        F.col("order_date").cast("string"),
        F.coalesce(F.round("drift_score", 2).cast("string"), F.lit("unknown")),
        "out_of_range",
    )
    title = F.when(F.col("drifted"), "ORDER_AMOUNT_DRIFT").otherwise(
        "ORDER_AMOUNT_OUT_OF_RANGE"
    )
    alerts = drift_df.filter(F.col("drifted") | (F.col("out_of_range") > 0))
    alerts = alerts.withColumn("alert_text", alert_text(title, message))
    KeyedTable.open(
        orders.sparkSession, alerts_path, alerts.schema, ["order_date"]
    ).put(alerts)
    return drift_df
