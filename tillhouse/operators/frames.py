"""Small helpers for DataFrames and literals."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Spark's default advisory size for a shuffle partition.
TASK_BYTES = 64 << 20


def quoted(identifier: str) -> str:
    """Quote a string as a single SQL identifier or column name, even if it contains dots."""
    return "`" + identifier.replace("`", "``") + "`"


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in one task according to Spark's size estimate. Does not trigger a job."""
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= TASK_BYTES
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without using a Python worker."""
    return spark.range(0, numPartitions=1).select(
        F.inline(F.array().cast(ArrayType(schema.toNullable())))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union named DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as run results, without using a Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(records, default=str)), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
