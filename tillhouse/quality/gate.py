"""Quality gate that promotes a batch to the next layer only if it passes its validation suite."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import null_safe_join
from tillhouse.quality.suites import Suite, validate
from tillhouse.session import materialize
from tillhouse.storage import files
from tillhouse.storage.folders import (
    repartition_for_write,
    overwrite_partitions,
    write_empty_partitions,
)
from tillhouse.storage.keyed import KeyedTable


def promote_batches(
    df: DataFrame, batch_col: str, suite: Suite, target_path: str, results_path: str
) -> DataFrame:
    """Publish the batches, keyed by ``batch_col``, that pass ``suite`` and store every batch's validation result.

    Promotion is all-or-nothing per batch and overwrites the batch's target partition, so reruns are idempotent.
    A published batch that now fails has its partition emptied. The input is materialized first so that the
    published rows are exactly those validated. Returns one row per batch with each rule's failing row count,
    ``promoted``, and the ``published_rows`` counted in the target.
    """
    spark = df.sparkSession
    df = materialize(df)
    failure_counts = [
        F.max(F.when(F.col("rule_name") == rule.name, F.col("failing_rows"))).alias(
            rule.name
        )
        for rule in suite.rules
    ]
    results = materialize(
        validate(df, suite, [batch_col])
        .groupBy(batch_col)
        .agg(
            F.max("row_count").alias("row_count"),
            *failure_counts,
            F.every("passed").alias("promoted")
        )
    )
    results_table = KeyedTable.open(spark, results_path, results.schema, [batch_col])
    results_table.put(results)

    def read_target() -> DataFrame:
        return spark.read.schema(df.schema).parquet(target_path)

    if files.exists(spark, target_path):
        dirs = read_target().select(
            batch_col,
            F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"),
        )
        failed_dirs = null_safe_join(
            dirs.distinct(),
            results.filter("NOT promoted").select(batch_col),
            [batch_col],
            "left_semi",
        )
        write_empty_partitions(
            spark,
            [unquote(row.folder) for row in failed_dirs.collect()],
            df.drop(batch_col).schema,
        )

    # Read the results back from their table so Spark has size statistics and can broadcast them when small.
    valid_df = null_safe_join(
        df,
        results_table.read().filter("promoted").select(batch_col),
        [batch_col],
        "left_semi",
    )
    overwrite_partitions(
        repartition_for_write(valid_df, batch_col), target_path, batch_col
    )

    published_counts = (
        read_target().groupBy(batch_col).agg(F.count("*").alias("published_rows"))
    )
    return null_safe_join(results, published_counts, [batch_col], "left").fillna(
        0, "published_rows"
    )
