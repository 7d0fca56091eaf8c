"""Weighted datasets, where ``row_weight`` is the number of original rows that each row represents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT = "row_weight"


def ensure_weights(df: DataFrame) -> DataFrame:
    """Add a weight of 1 to every row unless the weight column already exists."""
    return df if WEIGHT in df.columns else df.withColumn(WEIGHT, F.lit(1))


def count_rows(condition: Column | None = None) -> Column:
    """Return a weighted count aggregate, optionally filtered by ``condition``. Requires the weight column."""
    weight = F.col(WEIGHT) if condition is None else F.when(condition, F.col(WEIGHT))
    return F.coalesce(F.sum(weight), F.lit(0))


def collapse_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with the weights of its duplicates summed."""
    return ensure_weights(df).groupBy(*columns).agg(count_rows().alias(WEIGHT))
