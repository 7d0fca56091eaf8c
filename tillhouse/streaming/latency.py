"""Load test for fraud detection that measures message throughput and alert latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import from_records
from tillhouse.sources.topics import stream_table
from tillhouse.streaming import sinks
from tillhouse.streaming.rules import high_value_alerts
from tillhouse.streaming.runtime import StreamRun

TARGET_DELAY = timedelta(seconds=2)
DELAY_QUANTILES = {
    "p50_delay_seconds": 0.5,
    "p95_delay_seconds": 0.95,
    "p99_delay_seconds": 0.99,
}


def measure_alert_latency(
    spark: SparkSession,
    topic_path: str,
    output_path: str,
    min_batches: int = 10,
    target_latency: timedelta = TARGET_DELAY,
) -> DataFrame:
    """Run the fraud job at maximum throughput on ``topic_path``, write to ``output_path`` and return a one-row report.

    The source's rate limit splits the topic into at least ``min_batches`` micro-batches, and all timings come from
    query progress. Under this load a message may arrive just after a batch starts and wait for the next one, so alert
    latency is measured from the start of the previous batch to the commit that makes the alert visible.
    """
    alerts = high_value_alerts(stream_table(spark, topic_path, min_batches)).observe(
        "raised", F.count("*").alias("alerts")
    )
    query, progress_by_batch = (
        sinks.append_to_folder(
            alerts, f"{output_path}/alerts", StreamRun(f"{output_path}/checkpoint")
        ),
        {},
    )
    finished = False
    while not finished:
        # Poll while the query runs, because Spark retains progress for only the last 100 batches.
        finished = query.awaitTermination(5)
        progress_by_batch |= {
            progress.batchId: progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        }

    start_times = {
        batch_id: datetime.fromisoformat(progress.timestamp).timestamp()
        for batch_id, progress in progress_by_batch.items()
    }
    records = [
        {
            "messages": progress.numInputRows,
            "alerts": sum(row["alerts"] for row in progress.observedMetrics.values()),
            "waiting_since": start_times.get(batch_id - 1, start_times[batch_id]),
            "committed": start_times[batch_id]
            + progress.durationMs["triggerExecution"] / 1000,
        }
        for batch_id, progress in progress_by_batch.items()
    ]
    progress_df = from_records(
        spark,
        records,
        "messages bigint, alerts bigint, waiting_since double, committed double",
    )
    return _report(progress_df, target_latency.total_seconds())


def _report(progress_df: DataFrame, target_seconds: float) -> DataFrame:
    elapsed = F.max("committed") - F.min("waiting_since")
    latency = F.when(F.col("alerts") > 0, F.col("committed") - F.col("waiting_since"))
    quantiles = F.percentile(latency, list(DELAY_QUANTILES.values()), F.col("alerts"))
    alerts_within_target = F.sum(
        F.when(latency <= target_seconds, F.col("alerts")).otherwise(0)
    )
    return progress_df.agg(
        F.count("*").alias("batch_count"),
        F.sum("messages").alias("message_count"),
        F.sum("alerts").alias("alert_count"),
        elapsed.alias("elapsed_seconds"),
        F.try_divide(F.sum("messages"), elapsed).alias("messages_per_second"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
        F.max(latency).alias("max_delay_seconds"),
        F.lit(target_seconds).alias("target_seconds"),
        F.try_divide(alerts_within_target, F.sum("alerts")).alias(
            "share_within_target"
        ),
        F.every(latency <= target_seconds).alias("target_met"),
    )
