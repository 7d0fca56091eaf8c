"""Overwrite Parquet folders, in full or by partition, so that existing data stays readable if a job fails."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import fits_one_task, create_empty_df
from tillhouse.session import run_concurrently
from tillhouse.storage import files


def replace_folder(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    save: Callable[[DataFrameWriter], None] | None = None,
) -> None:
    """Overwrite ``path`` with ``df``. Pass ``save`` to customize the write, e.g. to save as a catalog table.

    Spark's overwrite mode deletes the existing data before computing the new rows. The new rows are therefore staged
    first, and only once that succeeds is the table truncated and the staged files moved into place.
    """
    spark = df.sparkSession
    save = save or partial(DataFrameWriter.parquet, path=path)

    def make_writer(output_df: DataFrame) -> DataFrameWriter:
        return output_df.write.mode("overwrite").partitionBy(*partition_by)

    if not files.exists(spark, path):
        save(make_writer(df))
        return
    staging_path = files.make_staging_folder(spark, path)
    make_writer(df).parquet(staging_path)
    save(make_writer(create_empty_df(spark, df.schema)))
    for name in files.glob_names(spark, f"{staging_path}/[^_.]*"):
        files.commit_path(spark, f"{staging_path}/{name}", f"{path}/{name}")


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition ``df`` by the partition column ``column`` to limit the number of output files per partition.

    Adaptive query execution splits large partitions, but would coalesce a small write into a single task.
    """
    if fits_one_task(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
    return df.hint("rebalance", column)


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Dynamically overwrite the partitions present in ``df``. Spark commits them after every task has succeeded."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(path)


def write_empty_partitions(
    spark: SparkSession, partition_paths: Iterable[str], schema: StructType
) -> None:
    """Truncate the given partitions, which a dynamic partition overwrite cannot do."""
    empty_df = create_empty_df(spark, schema)
    run_concurrently(
        spark,
        [
            partial(empty_df.write.parquet, path, "overwrite")
            for path in partition_paths
        ],
    )
