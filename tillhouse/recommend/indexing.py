"""Map string ids to the dense integer indexes that MLlib's ALS requires.

The mapping is a table because hashes can collide and ``StringIndexer`` collects all ids to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_row_number
from tillhouse.storage import files

INDEX_SCHEMA = "kind string, source_id string, id_index int, first_run int"


def build_index(df: DataFrame, existing_index: DataFrame | None = None) -> DataFrame:
    """Index the user and product ids missing from ``existing_index``, continuing from its maximum for each kind."""
    ids = df.select(
        F.col("user_id").alias("user"), F.col("product_id").alias("product")
    )
    ids = ids.unpivot([], ["user", "product"], "kind", "source_id").dropna().distinct()
    offset = F.lit(-1)
    if existing_index is not None:
        ids = ids.join(existing_index, ["kind", "source_id"], "left_anti")
        for kind, max_index in (
            existing_index.groupBy("kind").agg(F.max("id_index")).collect()
        ):
            offset = F.when(F.col("kind") == kind, max_index).otherwise(offset)
    numbered = with_row_number(ids, ["kind"], ["source_id"], "number")
    return numbered.select(
        "kind", "source_id", (offset + F.col("number")).cast("int").alias("id_index")
    )


def extend_index(df: DataFrame, path: str, run_no: int) -> DataFrame:
    """Append new ids to the stored mapping, tagged with ``run_no``, and return the full mapping."""
    spark = df.sparkSession
    reader = spark.read.schema(INDEX_SCHEMA)
    existing_index = reader.parquet(path) if files.exists(spark, path) else None
    build_index(df, existing_index).withColumn("first_run", F.lit(run_no)).write.mode(
        "append"
    ).parquet(path)
    return reader.parquet(path)


def select_by_kind(mapping: DataFrame, kind: str, column: str, alias: str) -> DataFrame:
    """Filter a mapping to "user" or "product" rows, selecting the id as ``<kind>_id`` and ``column`` as ``alias``."""
    filtered = mapping.filter(F.col("kind") == kind)
    return filtered.select(
        F.col("source_id").alias(f"{kind}_id"), F.col(column).alias(alias)
    )
