"""Mergeable summary statistics of amounts: ``struct<n, mean, squares, low, high>``.

``squares`` is the sum of squared deviations from the mean. Summaries are merged as in Chan, Golub and LeVeque
(1979) and never subtracted, so a very large amount causes no precision loss in the variance of nearby small ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_summary(
    n: Column,
    mean: Column,
    squared_deviations: Column,
    minimum: Column,
    maximum: Column,
) -> Column:
    """Build a summary struct from its fields, or null if the count is zero."""
    fields = {
        "n": n,
        "mean": mean,
        "squares": squared_deviations,
        "low": minimum,
        "high": maximum,
    }
    return F.when(
        n > 0, F.struct(*(field.alias(name) for name, field in fields.items()))
    )


def summarize(amount: Column | str) -> Column:
    """Aggregate a group's non-null amounts into a summary."""
    n = F.count(amount)
    return build_summary(
        n, F.avg(amount), F.var_pop(amount) * n, F.min(amount), F.max(amount)
    )


def _merge_summary_pair(left: Column, right: Column) -> Column:
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    mean_shift = delta * (right["n"] / n)
    merged = build_summary(
        n,
        left["mean"] + mean_shift,
        left["squares"] + right["squares"] + delta * mean_shift * left["n"],
        F.least(left["low"], right["low"]),
        F.greatest(left["high"], right["high"]),
    )
    return F.coalesce(merged, left, right)


def merge_summaries(summaries: Column) -> Column:
    """Merge an array of summaries into one, skipping null elements."""
    null_summary = F.lit(None).cast(
        "struct<n:bigint,mean:double,squares:double,low:double,high:double>"
    )
    return F.aggregate(summaries, null_summary, _merge_summary_pair)


def population_stddev(summary: Column) -> Column:
    """Return the population standard deviation of a summary, or null if all of its amounts are equal."""
    return F.when(
        summary["low"] < summary["high"], F.sqrt(summary["squares"] / summary["n"])
    )
