"""Burst and outlier alerts on the orders topic, emitted once as each order arrives.

Each order is evaluated against its user's history at the time of arrival: transactions with neither a later offset
nor a later creation time. Later messages therefore never change an alert, so it is safe to send as a notification.
"""

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.alerts import format_order_alert
from tillhouse.operators.dedup import deduplicate_stream
from tillhouse.operators.trailing import ROLE, SLOT
from tillhouse.plans.fraud import BurstRule, OutlierRule, build_amount_window
from tillhouse.schemas import ORDER, pick
from tillhouse.session import cached
from tillhouse.sources.messages import parse_messages
from tillhouse.streaming.runtime import StreamRun
from tillhouse.streaming.sinks import make_json_publisher
from tillhouse.streaming.state import to_keyed_json, step_by_key

BURST_ALERT_TYPE = "RAPID_TRANSACTIONS"
OUTLIER_ALERT_TYPE = "AMOUNT_OUTLIER"

PATTERN_ALERT_SCHEMA = (
    "order_id string, alert_type string, log_offset bigint, user_id string, total_amount double, observed double, "
    "severity string"
)

SummaryStats = tuple[int, float, float]
"""The count, mean and sum of squared deviations from the mean for a set of amounts."""

_EMPTY_STATS: SummaryStats = (0, 0.0, 0.0)
_WINDOW_STATS_SCHEMA = "order_id string, log_offset bigint, total_amount double, n bigint, mean double, squares double"


def build_pattern_alerts(
    messages: DataFrame,
    burst: BurstRule = BurstRule(),
    outlier: OutlierRule = OutlierRule(),
    slot: timedelta = timedelta(hours=56),
) -> DataFrame:
    """Return a stream of ``PATTERN_ALERT_SCHEMA`` rows. Requires update mode.

    Only the first complete message of each order counts as a transaction. State is keyed by rule, user and time
    ``slot``, so no single key holds a user's entire history.
    """
    order_schema = pick(ORDER, "order_id", "user_id", "total_amount", "created_at")
    complete_orders = (
        parse_messages(messages, order_schema, numeric_text=False)
        .select("log_offset", *order_schema.names)
        .dropna()
    )
    transactions = deduplicate_stream(complete_orders, ["order_id"], "log_offset")

    # Both rules share one deduplicated stream, so each order id is stored only once for deduplication.
    is_large = F.col("total_amount") > burst.large_amount
    windows = {BURST_ALERT_TYPE: burst.window, OUTLIER_ALERT_TYPE: outlier.window}
    slot_assignments = {
        name: replace(build_amount_window(duration), longest_slot=slot).places()
        for name, duration in windows.items()
    }
    slots_by_rule = F.create_map(
        F.lit(BURST_ALERT_TYPE),
        F.when(is_large, slot_assignments[BURST_ALERT_TYPE]),
        F.lit(OUTLIER_ALERT_TYPE),
        slot_assignments[OUTLIER_ALERT_TYPE],
    )
    exploded = transactions.select(
        "*", F.explode(slots_by_rule).alias("alert_type", "places")
    ).drop("created_at")
    exploded = exploded.select("*", F.inline("places")).drop("places")

    keys = ["alert_type", "user_id", SLOT]
    window_stats = step_by_key(
        to_keyed_json(exploded, keys),
        exploded.select(*keys).schema,
        _compute_window_stats,
        StructType.fromDDL(_WINDOW_STATS_SCHEMA),
    )
    is_burst = F.col("alert_type") == BURST_ALERT_TYPE
    z_score = F.try_divide(
        F.col("total_amount") - F.col("mean"), F.sqrt(F.col("squares") / F.col("n"))
    )
    is_outlier = F.round(F.abs(F.nanvl(z_score, F.lit(0.0))), 6) > outlier.threshold
    return (
        window_stats.filter(
            F.when(is_burst, F.col("n") >= burst.min_count).otherwise(is_outlier)
        )
        .withColumns(
            {
                "observed": F.when(is_burst, F.col("n")).otherwise(z_score),
                "severity": F.lit("CRITICAL"),
            }
        )
        .select(*StructType.fromDDL(PATTERN_ALERT_SCHEMA).names)
    )


def publish_alerts(
    alerts: DataFrame, sink: str, outbox: str, run: StreamRun
) -> StreamingQuery:
    """Publish each alert as JSON to ``sink``, and its chat notification (a single ``text`` field) to ``outbox``."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            make_json_publisher(sink)(batch, batch_id)
            make_json_publisher(outbox)(
                batch.select(format_order_alert().alias("text")), batch_id
            )

    return run.for_each_batch(alerts, publish_batch, mode="update")


class _StatsFenwickTree:
    """A Fenwick tree of amount statistics by timestamp. Prefix queries take O(log n) and only merge, never subtract."""

    def __init__(self, timestamps: Iterable[int]) -> None:
        self._times = sorted(set(timestamps))
        self._tree = [_EMPTY_STATS] * (len(self._times) + 1)

    def add(self, timestamp: int, amount: float) -> None:
        node = bisect_right(self._times, timestamp)
        while node < len(self._tree):
            self._tree[node] = _merge_stats(self._tree[node], (1, amount, 0.0))
            node += node & -node

    def up_to(self, timestamp: int) -> SummaryStats:
        stats = _EMPTY_STATS
        node = bisect_right(self._times, timestamp)
        while node:
            stats = _merge_stats(stats, self._tree[node])
            node = node & (node - 1)
        return stats


def _compute_window_stats(earlier: str, news: str) -> Iterator[str]:
    """Yield trailing-window statistics, in offset order, for each new row whose window ends in this slot.

    A window covers a suffix of its oldest slot, so that slot's timestamps are negated to allow a prefix query.
    """
    previous_rows, new_rows = (
        sorted(json.loads(f"[{rows_json}]"), key=itemgetter("log_offset"))
        for rows_json in (earlier, news)
    )
    rows = previous_rows + new_rows
    middle_stats = _EMPTY_STATS
    newest_tree = _StatsFenwickTree(
        row["created_at"] for row in rows if row[ROLE] == "newest"
    )
    oldest_tree = _StatsFenwickTree(
        -row["created_at"] for row in rows if row[ROLE] == "oldest"
    )
    for index, row in enumerate(rows):
        timestamp = row["created_at"]
        amount = float(row["total_amount"])
        if row[ROLE] == "between":
            middle_stats = _merge_stats(middle_stats, (1, amount, 0.0))
        elif row[ROLE] == "oldest":
            oldest_tree.add(-timestamp, amount)
        else:
            newest_tree.add(timestamp, amount)
            if index >= len(previous_rows):
                n, mean, sum_of_squares = _merge_stats(
                    _merge_stats(oldest_tree.up_to(-timestamp), middle_stats),
                    newest_tree.up_to(timestamp),
                )
                yield json.dumps(
                    row | {"n": n, "mean": mean, "squares": sum_of_squares}
                )


def _merge_stats(left: SummaryStats, right: SummaryStats) -> SummaryStats:
    if not left[0] or not right[0]:
        return left if left[0] else right
    n, delta = left[0] + right[0], right[1] - left[1]
    mean_shift = delta * right[0] / n
    return n, left[1] + mean_shift, left[2] + right[2] + delta * mean_shift * left[0]
