"""Stateless per-message rules. Each works on both batch and streaming DataFrames and requires no shuffle.

Messages missing a required key are dropped, while explicit nulls pass through as null.
Malformed messages are dropped and never fail the job.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.alerts import format_order_alert
from tillhouse.functions.strict_json import might_contain_string, to_json_object
from tillhouse.schemas import ORDER, WEB_EVENT, pick
from tillhouse.sources.messages import has_key, parse_messages

HIGH_VALUE_THRESHOLD = 1200.0


def high_value_alerts(
    messages: DataFrame, *carried: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return a critical alert for each order message with a numeric amount above ``threshold``.

    The ``carried`` columns are passed through and precede the alert columns.
    """
    orders = parse_messages(
        messages, pick(ORDER, "order_id", "user_id", "total_amount"), numeric_text=False
    )
    return orders.filter(
        (F.col("total_amount") > threshold) & has_key("order_id") & has_key("user_id")
    ).select(
        *carried,
        F.lit("HIGH_VALUE_TRANSACTION").alias("alert_type"),
        "order_id",
        "user_id",
        "total_amount",
        F.lit("CRITICAL").alias("severity"),
    )


def build_fraud_notifications(messages: DataFrame) -> DataFrame:
    """Return the offset, amount and ``notification`` (a JSON chat payload) of each high-value alert."""
    notification = to_json_object(format_order_alert().alias("text")).alias(
        "notification"
    )
    return high_value_alerts(messages, "log_offset").select(
        "log_offset", "total_amount", notification
    )


def stock_deductions(messages: DataFrame) -> DataFrame:
    """Return a one-unit stock deduction for each add-to-cart message."""
    candidates = messages.filter(might_contain_string(F.col("payload"), "add_to_cart"))
    events = parse_messages(
        candidates, pick(WEB_EVENT, "event_type", "product_id", "timestamp")
    )
    additions = events.filter(
        (F.col("event_type") == "add_to_cart")
        & has_key("product_id")
        & has_key("timestamp")
    )
    return additions.select(
        "product_id", F.lit(1).alias("quantity_deducted"), "timestamp"
    )


def session_signals(messages: DataFrame) -> DataFrame:
    """Return an activity signal with the device type for each session message."""
    events = parse_messages(messages, pick(WEB_EVENT, "session_id", "device_type"))
    return events.filter(has_key("session_id") & has_key("device_type")).select(
        "session_id", F.col("device_type").alias("device"), F.lit(True).alias("active")
    )


def apply_rule(
    messages: DataFrame, rule: Column | Callable[[str], str | None]
) -> DataFrame:
    """Apply a user-defined ``rule`` to each payload and return ``log_offset`` and the string ``rule_output``.

    Messages with a null result are dropped. A column expression over ``payload`` runs in the JVM and should return
    null rather than raise, like the ``try_`` functions. If a Python function raises or returns anything other than
    a valid string, only that message is dropped.
    """
    rule_output = (
        rule.cast("string") if isinstance(rule, Column) else _apply_rule_as_udf(rule)
    )
    # The generator blocks predicate pushdown, so the rule runs once per message and is not re-evaluated by the filter.
    outputs = messages.select(
        "log_offset", F.explode_outer(F.array(rule_output)).alias("rule_output")
    )
    return outputs.filter(F.isnotnull("rule_output"))


def _apply_rule_as_udf(rule: Callable[[str], str | None]) -> Column:
    def try_apply_rule(payload: str) -> bytes | None:
        try:
            output = rule(payload)
            return None if output is None else output.encode()
        except Exception:
            return None

    return F.udf(try_apply_rule, "binary", useArrow=True)("payload").cast("string")
