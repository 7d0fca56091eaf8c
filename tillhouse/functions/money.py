"""Helpers for monetary amounts, which the shop records as doubles in major currency units."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005

# Amounts up to MAX_DECIMAL_AMOUNT are summed as decimals, with headroom for a hundred billion values of that size.
MONEY_DECIMAL_TYPE = "decimal(38,10)"
MAX_DECIMAL_AMOUNT = 1e16

# Larger amounts are summed as doubles in this unit, so a total beyond the double range can recover after a retraction.
OVERFLOW_UNIT = 2.0**40


def sum_amounts(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def amounts_differ(left: str, right: str) -> Column:
    """Return whether two amounts differ by more than half a cent."""
    return F.abs(F.col(left) - F.col(right)) > HALF_CENT


def to_retractable_parts(amount: Column | str, name: str) -> dict[str, Column]:
    """Split an amount into columns that can be added to totals and later retracted without residual error.

    The column ``name`` holds the amount as a decimal. The other columns track values outside the decimal range:
    oversized amounts and their count, and the counts of positive and negative infinities. NaN counts as both.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    is_oversized = (F.abs(amount) > MAX_DECIMAL_AMOUNT) & (F.abs(amount) < math.inf)
    return {
        name: F.when(F.abs(amount) <= MAX_DECIMAL_AMOUNT, amount).cast(
            MONEY_DECIMAL_TYPE
        ),
        f"{name}_huge": F.when(is_oversized, amount / OVERFLOW_UNIT),
        f"{name}_huge_count": is_oversized.cast("bigint"),
        f"{name}_plus_infinities": (amount >= math.inf).cast("bigint"),
        f"{name}_minus_infinities": (-amount >= math.inf).cast("bigint"),
    }


def from_retractable_parts_sql(name: str) -> str:
    """Return SQL that combines the summed ``to_retractable_parts`` of ``name`` into a double, defaulting to 0."""
    return (
        f"coalesce(double({name}), 0D) + IF({name}_huge_count > 0, {name}_huge * {OVERFLOW_UNIT}D, 0D)"
        f" + IF({name}_plus_infinities > 0, double('inf'), 0D) - IF({name}_minus_infinities > 0, double('inf'), 0D)"
    )
