"""Streaming sessionization of web events and session statistics."""

from datetime import timedelta
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import (
    duration_ms,
    from_millis,
    from_millis_sql,
    utc_hour,
)
from tillhouse.session import cached
from tillhouse.sources.web_events import distinct_events
from tillhouse.storage.views import build_latest_rows_view
from tillhouse.streaming.rollups import SIGN_COLUMN, Rollup, compute_signed_changes
from tillhouse.streaming.runtime import BatchHandler, StreamRun
from tillhouse.streaming.sinks import make_batch_table_writer

_SESSION_KEYS = ["session_id", "device_type"]


def maintain_session_stats(
    events: DataFrame,
    path: str,
    run: StreamRun,
    gap: timedelta = timedelta(minutes=30),
    sessions: str | None = None,
) -> StreamingQuery:
    """Maintain the session count, event count and mean session duration per device type and session start hour.

    A session ends after more than ``gap`` of inactivity. Open sessions are counted immediately, and a late event may
    move a session's start or merge two sessions; Spark's ``session_window`` can report neither. If ``sessions`` is
    given, a table with one row per session is also maintained at that path.
    """
    spans = distinct_events(
        events,
        [*_SESSION_KEYS, "timestamp_ms"],
        buckets=run.id_buckets(events.sparkSession),
    ).select(
        *_SESSION_KEYS,
        F.col("timestamp_ms").alias("start_ms"),
        F.col("timestamp_ms").alias("end_ms"),
        F.lit(1).cast("bigint").alias("events"),
    )
    gap_ms = duration_ms(gap)
    changes = compute_signed_changes(
        spans,
        _SESSION_KEYS,
        partial(merge_spans, gap_ms=gap_ms),
        partial(merge_all_spans, gap_ms=gap_ms),
    )
    write_stats = Rollup(
        groups={
            "hour_start": utc_hour(from_millis("start_ms")),
            "device_type": F.col("device_type"),
        },
        count="session_count",
        sums={
            "event_count": F.col("events"),
            "duration_ms": F.col("end_ms") - F.col("start_ms"),
        },
        shown=[
            "device_type",
            "hour_start",
            "session_count",
            "event_count",
            "duration_ms / session_count / 1000 AS mean_duration_seconds",
        ],
    ).writer(changes, path)
    if sessions is None:
        return run.for_each_batch(changes, write_stats, mode="update")

    write_sessions = _make_session_table_writer(changes, sessions)

    def write_sessions_and_stats(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_sessions(batch, batch_id)
            write_stats(batch, batch_id)

    return run.for_each_batch(changes, write_sessions_and_stats, mode="update")


def merge_spans(spans: list[dict], gap_ms: int) -> list[dict]:
    """Merge spans (``start_ms``, ``end_ms``, ``events``) that are at most ``gap_ms`` apart.

    A single event is a zero-length span, so existing sessions and new events merge in one pass.
    """
    merged = []
    for span in sorted(spans, key=itemgetter("start_ms")):
        if merged and span["start_ms"] - merged[-1]["end_ms"] <= gap_ms:
            merged[-1]["end_ms"] = max(merged[-1]["end_ms"], span["end_ms"])
            merged[-1]["events"] += span["events"]
        else:
            merged.append(dict(span))
    return merged


def merge_all_spans(spans: pa.Table, gap_ms: int) -> pa.Table:
    """Apply a vectorized ``merge_spans`` per session id and device type. Spans with a null start are left unchanged."""
    valid_spans = spans.filter(spans["start_ms"].is_valid())
    null_spans = spans.filter(spans["start_ms"].is_null())
    if not len(valid_spans):
        return null_spans
    session_codes, device_codes = (
        valid_spans[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for key in _SESSION_KEYS
    )
    keys = session_codes.astype(np.int64) << 32 | device_codes
    starts, ends, event_counts = (
        valid_spans[name].to_numpy() for name in ("start_ms", "end_ms", "events")
    )

    # With each key's starts and ends sorted independently, a gap occurs wherever a start is after the previous end.
    sort_indices = np.lexsort((starts, keys))
    keys, starts, ends = (
        keys[sort_indices],
        starts[sort_indices],
        ends[np.lexsort((ends, keys))],
    )
    gaps = np.maximum(starts[1:], ends[:-1]).astype(np.uint64) - ends[:-1].astype(
        np.uint64
    )
    start_indices = np.flatnonzero(
        np.r_[True, (keys[1:] != keys[:-1]) | (gaps > gap_ms)]
    )

    merged = (
        valid_spans.select([*_SESSION_KEYS, "start_ms"])
        .take(sort_indices[start_indices])
        .append_column("end_ms", [np.maximum.reduceat(ends, start_indices)])
        .append_column(
            "events", [np.add.reduceat(event_counts[sort_indices], start_indices)]
        )
    )
    return pa.concat_tables([merged.cast(spans.schema), null_spans])


def _make_session_table_writer(changes: DataFrame, path: str) -> BatchHandler:
    view_sql = f"""SELECT session_id, device_type,
        {from_millis_sql("start_ms")} AS session_start, {from_millis_sql("end_ms")} AS session_end,
        (end_ms - start_ms) / 1000 AS duration_seconds, events AS event_count
    FROM ({build_latest_rows_view(changes.columns, [*_SESSION_KEYS, "start_ms"], SIGN_COLUMN)}) WHERE {SIGN_COLUMN} > 0"""
    return make_batch_table_writer(changes, path, view_sql)
