"""Parse batch or streaming messages from the web events topic into typed events."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.strict_json import is_plain_record
from tillhouse.operators.dedup import deduplicate_stream, deduplicate_stream_bucketed
from tillhouse.schemas import WEB_EVENT
from tillhouse.sources.messages import (
    READABLE,
    to_dead_letters,
    describe_cause,
    parse_messages,
    unreadable_cause,
)

REQUIRED_FIELDS = [field.name for field in WEB_EVENT if not field.nullable]


def parse_web_events(messages: DataFrame) -> DataFrame:
    """Add the parsed event fields to every message, for use by ``complete_events`` and ``rejected_events``."""
    return parse_messages(messages.withColumn("topic", F.lit("web_events")), WEB_EVENT)


def filter_suspect_messages(messages: DataFrame) -> DataFrame:
    """Prefilter to potentially invalid messages, a superset of those that ``rejected_events`` returns."""
    return messages.filter(~is_plain_record(F.col("payload"), WEB_EVENT))


def complete_events(parsed: DataFrame) -> DataFrame:
    """Return events with all required fields, keeping ``log_offset`` and renaming ``timestamp`` to ``timestamp_ms``."""
    events = parsed.filter(_is_complete()).select("log_offset", *WEB_EVENT.names)
    return events.withColumnRenamed("timestamp", "timestamp_ms")


def rejected_events(parsed: DataFrame) -> DataFrame:
    """Return malformed or incomplete messages as dead letters with the rejection reason."""
    cause = F.when(F.col(READABLE), "incomplete").otherwise(unreadable_cause())
    missing_fields = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in REQUIRED_FIELDS)
    )
    error = F.coalesce(
        describe_cause(F.col("cause")),
        F.format_string("The event has no usable %s.", missing_fields),
    )
    return to_dead_letters(parsed.filter(~_is_complete()), cause, error)


def distinct_events(
    events: DataFrame,
    columns: list[str],
    filter_events: Callable[[DataFrame], DataFrame] = lambda events: events,
    buckets: int | None = None,
) -> DataFrame:
    """Deduplicate a stream by event id and return the ``columns`` of the events that pass ``filter_events``.

    The message with the lowest ``log_offset`` is kept for each id. Rows without offsets come from a table, where
    duplicates are identical, so they are filtered first to reduce state. State is keyed by event id, or by bucket
    if ``buckets`` is set (see ``StreamRun.id_buckets``).
    """

    def deduplicate(df: DataFrame, order_col: str | None = None) -> DataFrame:
        if buckets:
            return deduplicate_stream_bucketed(df, "event_id", buckets, order_col)
        return deduplicate_stream(df, ["event_id"], order_col)

    if "log_offset" in events.columns:
        return filter_events(
            deduplicate(events.select("log_offset", "event_id", *columns), "log_offset")
        )
    return deduplicate(filter_events(events.select("event_id", *columns)))


def _is_complete() -> Column:
    return reduce(Column.__and__, map(F.isnotnull, REQUIRED_FIELDS))
