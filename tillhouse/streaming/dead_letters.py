"""Publish invalid messages to the dead-letter topic, and replay the orders that can be repaired."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, VariantType

from tillhouse.functions import strict_json
from tillhouse.functions.times import from_iso
from tillhouse.operators.dedup import deduplicate_stream
from tillhouse.quality.records import validate_records
from tillhouse.schemas import ORDER
from tillhouse.sources.messages import (
    DEAD_LETTER_SCHEMA,
    to_dead_letters,
    describe_cause,
    unreadable_cause,
    with_json_struct,
)
from tillhouse.streaming import sinks
from tillhouse.streaming.runtime import StreamRun

# Source topics that may share one dead-letter topic. Their offsets are interleaved in this order.
SOURCE_TOPICS = ("orders", "web_events", "changes")

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def publish_dead_letters(
    dead_letters: DataFrame, topic: str, run: StreamRun
) -> StreamingQuery:
    """Publish ``DEAD_LETTER_SCHEMA`` rows as JSON (source, time, error and cause) under their original message keys."""
    topic_position = F.array_position(F.lit(list(SOURCE_TOPICS)), F.col("topic"))
    messages = dead_letters.select(
        (
            F.shiftleft("log_offset", len(SOURCE_TOPICS).bit_length()) + topic_position
        ).alias("log_offset"),
        F.col("rejected_at").alias("received_at"),
        "msg_key",
        F.to_json(F.struct(*DEAD_LETTER_SCHEMA.names), _JSON_OPTIONS).alias("payload"),
    )
    return sinks.publish_messages(messages, topic, run)


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse messages from the dead-letter topic into ``DEAD_LETTER_SCHEMA`` rows."""
    return messages.select(
        F.inline(F.array(F.from_json("payload", DEAD_LETTER_SCHEMA, _JSON_OPTIONS)))
    )


def validate_and_route_orders(
    messages: DataFrame, orders_path: str, dead_letter_topic: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append messages that match the order schema to ``orders_path``, and publish the rest to ``dead_letter_topic``.

    A null payload is valid: it is a tombstone for a deleted order, and produces a row with only its offset and key.
    """
    validated_df = validate_records(
        messages.withColumn("topic", F.lit("orders")), ORDER
    )
    is_valid = F.isnull("problem") | F.isnull("payload")
    is_unreadable = F.col("problem") == "unreadable"
    error_message = F.when(is_unreadable, describe_cause(unreadable_cause())).otherwise(
        F.format_string(
            "The field %s does not fit the order schema: %s.", "field_name", "problem"
        )
    )
    rejected_df = to_dead_letters(
        validated_df.filter(~is_valid),
        F.when(is_unreadable, "unreadable").otherwise("schema"),
        error_message,
    )
    valid_df = validated_df.filter(is_valid).select(
        "log_offset", "msg_key", *ORDER.names
    )
    return [
        sinks.route_to_folders(
            valid_df, lambda df: {f"{orders_path}/route=direct": df}, run.part("orders")
        ),
        publish_dead_letters(rejected_df, dead_letter_topic, run.part("dead_letters")),
    ]


def replay_orders(
    dead_letter_messages: DataFrame,
    orders_path: str,
    outcomes_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Repair dead-lettered orders, and append those that become valid to ``orders_path`` exactly once.

    Amounts given as plain decimal strings are converted to numbers, and ISO-8601 strings with a time zone to epoch
    milliseconds. Every dead letter is written to ``outcomes_path`` as ``replayed``, with its record, or as ``parked``.
    """

    def repair_field(field: StructField) -> Column:
        value = F.col("values")[field.name]
        if field.dataType == LongType():
            return F.coalesce(
                strict_json.as_integer(value),
                F.unix_millis(from_iso(strict_json.as_string(value))),
            )
        return (
            strict_json.as_amount(value)
            if field.dataType == DoubleType()
            else strict_json.as_string(value)
        )

    dead_letters = deduplicate_stream(
        parse_dead_letters(dead_letter_messages).filter("topic = 'orders'"),
        ["log_offset"],
    )
    is_valid = reduce(Column.__and__, map(F.isnotnull, ORDER.names))
    outcomes_df = (
        with_json_struct(
            dead_letters,
            StructType([StructField(name, VariantType()) for name in ORDER.names]),
            "values",
        )
        .select(
            *DEAD_LETTER_SCHEMA.names,
            *(repair_field(field).alias(field.name) for field in ORDER),
        )
        .withColumn("outcome", F.when(is_valid, "replayed").otherwise("parked"))
        .withColumns({name: F.when(is_valid, F.col(name)) for name in ORDER.names})
    )

    def route_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        replayed_df = batch_df.filter("outcome = 'replayed'").select(
            "log_offset", "msg_key", *ORDER.names
        )
        return {f"{orders_path}/route=replayed": replayed_df, outcomes_path: batch_df}

    return sinks.route_to_folders(outcomes_df, route_batch, run)
