"""Reconciliation of two DataFrames that are expected to match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_differences(
    left: DataFrame, right: DataFrame, left_count_column: str, right_count_column: str
) -> DataFrame:
    """Return the distinct rows whose counts differ between the two sides, with both counts. Comparison is null-safe."""
    combined_df = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return (
        combined_df.groupBy(*left.columns)
        .agg(
            F.count_if("_left").alias(left_count_column),
            F.count_if(~F.col("_left")).alias(right_count_column),
        )
        .filter(F.col(left_count_column) != F.col(right_count_column))
    )
