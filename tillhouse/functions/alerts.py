"""Column expressions for formatting chat notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders: title, severity, message.
NOTIFICATION_FORMAT = "🚨 *%s* [Severity: %s]\n%s"


def alert_text(
    title: Column | str, message: Column | str, severity: Column | str = "high"
) -> Column:
    """Format a chat notification. Each argument is a Column or a string literal."""
    return F.format_string(
        NOTIFICATION_FORMAT, F.lit(title), F.upper(F.lit(severity)), F.lit(message)
    )


def format_order_alert() -> Column:
    """Format a notification from the ``alert_type``, ``severity``, ``order_id`` and ``user_id`` columns."""
    order_id, user_id = (
        F.coalesce(col_name, F.lit("unknown")) for col_name in ("order_id", "user_id")
    )
    return alert_text(
        F.col("alert_type"),
        F.format_string("order %s, user %s", order_id, user_id),
        F.col("severity"),
    )
