"""Fraud signals from transaction history: amount outliers and bursts of large transactions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import moments
from tillhouse.functions.times import from_millis
from tillhouse.operators.ordered import as_of_join
from tillhouse.operators.trailing import TrailingWindow


@dataclass(frozen=True)
class OutlierRule:
    """Flags amounts more than ``threshold`` standard deviations from the mean of the user's trailing ``window``."""

    window: timedelta = timedelta(hours=168)
    threshold: float = 3.0


@dataclass(frozen=True)
class BurstRule:
    """Flags ``min_count`` or more transactions above ``large_amount`` by one user within ``window``."""

    window: timedelta = timedelta(minutes=60)
    min_count: int = 3
    large_amount: float = 500.0


def extract_transactions(order_changes: DataFrame) -> DataFrame:
    """Return order inserts with a non-null user, amount and timestamp from a batch or stream. Keeps duplicates."""
    required_fields = ["user_id", "created_at", "total_amount"]
    inserts = order_changes.filter(F.col("op") == "c")
    return inserts.select(
        "order_id", "lsn", *(f"row_after.{name}" for name in required_fields)
    ).dropna(subset=required_fields)


def build_amount_window(
    length: timedelta, keys: Sequence[str] = ("user_id",)
) -> TrailingWindow:
    """Build the trailing window over transaction amounts used by the fraud rules."""
    return TrailingWindow(keys, "created_at", "total_amount", length)


def score_outliers(
    transactions: DataFrame, rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Compute each distinct transaction's z-score in its user's trailing window; null if all amounts are equal."""
    return with_z_score(
        _with_window_stats(transactions, build_amount_window(rule.window)), rule
    )


def score_session_outliers(
    transactions: DataFrame,
    events: DataFrame,
    rule: OutlierRule = OutlierRule(),
    session_timeout: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Compute each distinct transaction's z-score within its browsing session.

    A transaction belongs to the session of the user's latest web event at most ``session_timeout`` earlier.
    Transactions with no matching session are dropped.
    """
    sessions = events.select(
        "user_id", F.col("timestamp_ms").alias("created_at"), "session_id"
    )
    joined = as_of_join(
        transactions, sessions, ["user_id"], "created_at", session_timeout, "active"
    )
    session_transactions = joined.filter(F.isnotnull("active")).select(
        *transactions.columns, "active.session_id"
    )
    return with_z_score(
        _with_window_stats(
            session_transactions,
            build_amount_window(rule.window, ["user_id", "session_id"]),
        ),
        rule,
    )


def find_bursts(transactions: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return the distinct large transactions that trigger or extend a burst, with the burst's count and total."""
    count = F.col("recent.n")
    return (
        _with_window_stats(
            transactions.filter(F.col("total_amount") > rule.large_amount),
            build_amount_window(rule.window),
        )
        .filter(count >= rule.min_count)
        .withColumns(
            {"burst_count": count, "burst_amount": count * F.col("recent.mean")}
        )
        .drop("recent")
    )


def with_z_score(df: DataFrame, rule: OutlierRule) -> DataFrame:
    """Replace the window summary column ``recent`` with ``window_count``, ``z_score`` and ``is_alert``."""
    z_score = F.try_divide(
        F.col("total_amount") - F.col("recent.mean"),
        moments.population_stddev(F.col("recent")),
    )
    return (
        df.withColumns({"window_count": F.col("recent.n"), "z_score": z_score})
        # Round so that floating-point error does not trigger an alert for a score exactly at the threshold.
        .withColumn(
            "is_alert",
            F.coalesce(F.round(F.abs("z_score"), 6) > rule.threshold, F.lit(False)),
        ).drop("recent")
    )


def _with_window_stats(transactions: DataFrame, window: TrailingWindow) -> DataFrame:
    return window.summarize(transactions.distinct(), "recent").withColumn(
        "created_at", from_millis("created_at")
    )
