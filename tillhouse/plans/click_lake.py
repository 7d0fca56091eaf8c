"""Clickstream lake pipeline: archived messages to bronze, then bronze to one typed silver row per event.

Bronze is partitioned by batch and silver by event date. Each nightly run reads only new files and batches,
and rewrites only the affected date partitions. An interrupted run can be resumed by rerunning it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import from_millis
from tillhouse.schemas import MESSAGE
from tillhouse.session import cached
from tillhouse.sources.topics import read_topic
from tillhouse.sources.web_events import (
    complete_events,
    parse_web_events,
    rejected_events,
)
from tillhouse.storage import files
from tillhouse.storage.keyed import KeyedTable, Partitioning
from tillhouse.storage.tables import append_batch
from tillhouse.storage.views import BATCH_ID_COLUMN
from tillhouse.streaming.runtime import StreamRun

FIRST_DELIVERY_SCHEMA = (
    "session_id string, user_id string, event_type string, product_id string, category string, "
    "event_timestamp timestamp, ip_address string, device_type string, log_offset bigint"
)
SILVER_EVENT_SCHEMA = (
    f"event_id string, {FIRST_DELIVERY_SCHEMA}, deliveries bigint, last_load int"
)

_TRIMMED_COLUMNS = ("event_id", "session_id", "user_id", "product_id")
_PROGRESS_FILE = "_last_load.json"


def load_bronze_clicks(spark: SparkSession, raw_path: str, bronze_path: str) -> None:
    """Append messages to bronze from the Parquet files under ``raw_path`` that have not been ingested yet."""
    run = StreamRun(f"{bronze_path}/_loads")
    run.for_each_batch(
        read_topic(spark, raw_path), partial(append_batch, path=bronze_path)
    ).awaitTermination()


def upsert_silver_clicks(
    spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert unprocessed bronze batches into silver and return the silver table.

    IDs are trimmed and events are deduplicated across batches, keeping the message with the lowest offset.
    ``deliveries`` counts each event's messages. Malformed or incomplete messages go to ``quarantine_path``.
    """
    partitioning = Partitioning.by_day("event_date", "unix_millis(event_timestamp)")
    table = KeyedTable.open(
        spark,
        silver_path,
        StructType.fromDDL(SILVER_EVENT_SCHEMA),
        ["event_id"],
        partitioning,
    )
    batch_id = (
        files.read_json(spark, f"{silver_path}/{_PROGRESS_FILE}")
        or {BATCH_ID_COLUMN: -1}
    )[BATCH_ID_COLUMN] + 1
    while files.exists(spark, f"{bronze_path}/{BATCH_ID_COLUMN}={batch_id}/_SUCCESS"):
        with cached(
            parse_web_events(
                spark.read.schema(MESSAGE).parquet(
                    f"{bronze_path}/{BATCH_ID_COLUMN}={batch_id}"
                )
            )
        ) as parsed:
            append_batch(rejected_events(parsed), batch_id, quarantine_path)
            events = complete_events(parsed).withColumns(
                {name: F.trim(name) for name in _TRIMMED_COLUMNS}
            )
            events = events.withColumn("event_timestamp", from_millis("timestamp_ms"))
            table.revise(
                events, partial(_with_delivery_counts, events, batch_id)
            ).store()
        files.write_json(
            spark, f"{silver_path}/{_PROGRESS_FILE}", {BATCH_ID_COLUMN: batch_id}
        )
        batch_id += 1
    return table.read().drop("last_load")


def run_click_lake(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """Run the nightly bronze and silver steps with the default layout under ``root`` and return the silver table."""
    bronze_path, silver_path, quarantine_path = (
        f"{root}/{layer}/web_events" for layer in ("bronze", "silver", "quarantine")
    )
    load_bronze_clicks(spark, raw_path, bronze_path)
    return upsert_silver_clicks(spark, bronze_path, silver_path, quarantine_path)


def _with_delivery_counts(events: DataFrame, load: int, stored: DataFrame) -> DataFrame:
    """Merge new events with stored rows, keeping each event's first delivery and updating its delivery count.

    ``last_load`` records the last batch counted, so a batch replayed after a crash is not double-counted.
    """
    first_delivery = F.min_by(
        F.struct(*StructType.fromDDL(FIRST_DELIVERY_SCHEMA).names), "log_offset"
    )
    new_delivery_count = F.when(F.max("last_load") >= load, 0).otherwise(
        F.count_if(F.isnull("deliveries"))
    )
    return (
        stored.unionByName(events, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            first_delivery.alias("first"),
            (F.coalesce(F.max("deliveries"), F.lit(0)) + new_delivery_count).alias(
                "deliveries"
            ),
            F.greatest(F.max("last_load"), F.lit(load)).alias("last_load"),
        )
        .select("event_id", "first.*", "deliveries", "last_load")
    )
