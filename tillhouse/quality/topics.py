"""Health metrics for stored topics: delivery latency, consumer lag and unparseable messages."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillhouse.functions.times import HOUR_MS, epoch_ms, from_millis, utc_day, utc_hour
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.ordered import running_totals
from tillhouse.session import cached
from tillhouse.sources.messages import UNREADABLE_CAUSES, parse_messages, split_readable
from tillhouse.storage.tables import replace_table

# The payload field that holds the send timestamp for each topic.
SENT_AT_FIELDS = {"orders": "updated_at", "web_events": "timestamp"}


def delivery_lag(
    topics: Mapping[str, DataFrame], lag_threshold: timedelta = timedelta(seconds=2)
) -> DataFrame:
    """Compute volume and, for messages with a send timestamp, delivery lag per topic and arrival hour.

    ``prompt_count`` counts messages delivered within ``lag_threshold``. Producer clock skew can make the lag negative.
    """

    def measure_arrivals(topic: str) -> DataFrame:
        parsed = parse_messages(
            topics[topic], StructType().add(SENT_AT_FIELDS[topic], LongType())
        )
        lag = (
            F.unix_micros("received_at")
            - F.unix_micros(from_millis(SENT_AT_FIELDS[topic]))
        ) / 1_000_000
        return parsed.select(
            "received_at", F.octet_length("payload").alias("bytes"), lag.alias("lag")
        )

    return (
        union_labelled({topic: measure_arrivals(topic) for topic in topics}, "topic")
        .groupBy("topic", utc_hour("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
            F.count("lag").alias("timed_count"),
            F.count_if(F.col("lag") <= lag_threshold.total_seconds()).alias(
                "prompt_count"
            ),
            F.avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def consumer_backlog(
    messages: DataFrame, commits: DataFrame, until: datetime
) -> DataFrame:
    """Return the end-of-hour offset and backlog per topic and consumer group, from its first commit to ``until``.

    ``unread_count`` is the number of messages received so far minus those below the committed offset, floored at 0.
    A group that stops committing keeps its last offset, so its backlog grows. A cleared offset gives null.
    """

    def epoch_hour(timestamp_col: str) -> Column:
        return F.floor(F.unix_millis(timestamp_col) / HOUR_MS).alias("hour")

    keys = ["topic", "consumer_group"]
    end_hour = F.lit(epoch_ms(until) // HOUR_MS)
    latest_offset = F.max_by("committed_offset", "commit_id").alias("at")
    hourly_commits = commits.groupBy(*keys, epoch_hour("committed_at")).agg(
        latest_offset
    )
    message_offsets = messages.select(
        "topic", F.col("log_offset").alias("at"), F.lit(1).alias("read")
    )
    offsets = hourly_commits.filter(F.col("hour") < end_hour).unionByName(
        message_offsets, allowMissingColumns=True
    )
    consumed = running_totals(
        offsets,
        ["topic"],
        ["at", F.asc_nulls_first("read"), "consumer_group", "hour"],
        "read",
    )
    hourly_progress = (
        consumed.filter(F.isnotnull("hour"))
        .withColumn(
            "next",
            F.coalesce(
                F.lead("hour").over(Window.partitionBy(*keys).orderBy("hour")), end_hour
            ),
        )
        .withColumn("hour", F.explode(F.sequence("hour", F.col("next") - 1)))
    )
    arrivals = messages.groupBy("topic", epoch_hour("received_at")).agg(
        F.count("*").alias("received")
    )
    timeline = hourly_progress.unionByName(arrivals, allowMissingColumns=True)
    unread_count = F.greatest(
        F.coalesce("received", F.lit(0)) - F.coalesce("read", F.lit(0)), F.lit(0)
    )
    return (
        running_totals(
            timeline,
            ["topic"],
            ["hour", F.asc_nulls_first("consumer_group")],
            "received",
        )
        .filter(F.isnotnull("consumer_group"))
        .select(
            *keys,
            F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
            F.col("at").alias("committed_offset"),
            F.when(F.isnotnull("at"), unread_count).alias("unread_count"),
        )
    )


def split_stored_topics(
    topics: Mapping[str, DataFrame], valid_path: str, dead_letters_path: str
) -> DataFrame:
    """Split stored topics into parseable messages and dead letters, overwrite both tables, and return a summary.

    The summary has one row per topic and arrival date, with dead-letter counts by cause and the rejection rate.
    """
    with cached(
        parse_messages(union_labelled(topics, "topic"), StructType())
    ) as messages:
        readable, rejected = split_readable(messages)
        readable, rejected = replace_table(readable, valid_path), replace_table(
            rejected, dead_letters_path
        )
    return (
        rejected.unionByName(readable, allowMissingColumns=True)
        .groupBy("topic", utc_day("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("message_count"),
            *(
                F.count_if(F.col("cause") == cause).alias(f"{cause}_count")
                for cause in UNREADABLE_CAUSES
            ),
            (F.count("cause") / F.count("*")).alias("rejected_share"),
        )
    )
