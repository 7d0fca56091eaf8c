"""Ingest topics into the data lake and warehouse: raw archive, staging tables and dead letters."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.times import from_millis, utc_day
from tillhouse.operators.frames import union_labelled
from tillhouse.schemas import MESSAGE, ORDER, WEB_EVENT, pick
from tillhouse.sources.messages import READABLE, parse_messages, split_readable
from tillhouse.sources.web_events import (
    complete_events,
    filter_suspect_messages,
    parse_web_events,
    rejected_events,
)
from tillhouse.storage.catalog import Schema
from tillhouse.streaming import sinks
from tillhouse.streaming.runtime import StreamRun


def archive_web_events(
    messages: DataFrame, archive_path: str, run: StreamRun
) -> StreamingQuery:
    """Archive every raw message, partitioned by event date with arrival date as the fallback."""
    event_date = utc_day(F.coalesce(from_millis("timestamp"), "received_at")).alias(
        "event_date"
    )
    archive_df = parse_messages(messages, pick(WEB_EVENT, "timestamp")).select(
        *MESSAGE.names, event_date
    )
    return sinks.append_to_folder(
        archive_df, archive_path, run, partition_by="event_date"
    )


def stage_orders(
    messages: DataFrame, schema: Schema, table_name: str, run: StreamRun
) -> StreamingQuery:
    """Append the order fields of every parseable message to a catalog table, without deduplication."""
    orders = (
        parse_messages(messages, ORDER)
        .filter(READABLE)
        .select("log_offset", *ORDER.names)
    )
    return sinks.append_to_table(orders, schema, table_name, run)


def stage_web_events(
    messages: DataFrame, staging_path: str, dead_letter_path: str, run: StreamRun
) -> StreamingQuery:
    """Append web events that have all required fields to ``staging_path``, and the rest to ``dead_letter_path``."""

    def route_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            staging_path: complete_events(batch_df),
            dead_letter_path: rejected_events(batch_df),
        }

    return sinks.route_to_folders(parse_web_events(messages), route_batch, run)


def follow_web_events(
    messages: DataFrame,
    start_query: Callable[..., StreamingQuery],
    dead_letter_path: str,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Call ``start_query(events, run=...)`` on the complete events, and append the rest to ``dead_letter_path``."""
    rejected_df = rejected_events(parse_web_events(filter_suspect_messages(messages)))
    return [
        start_query(
            complete_events(parse_web_events(messages)), run=run.part("events")
        ),
        sinks.append_to_folder(rejected_df, dead_letter_path, run.part("dead_letters")),
    ]


def split_dead_letters(
    topics: Mapping[str, DataFrame],
    valid_path: str,
    dead_letter_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append parseable messages from ``topics`` to ``valid_path``, and the rest to ``dead_letter_path``."""

    def route_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        valid_df, rejected_df = split_readable(batch_df)
        return {valid_path: valid_df, dead_letter_path: rejected_df}

    return sinks.route_to_folders(
        parse_messages(union_labelled(topics, "topic"), StructType()), route_batch, run
    )
