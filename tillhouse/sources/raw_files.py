"""Incremental loading from the raw zone. Files are immutable, so they are tracked by name and loaded once."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.topics import NO_AGE_LIMIT_OPTIONS
from tillhouse.streaming.runtime import StreamRun

LINE = "_line"

ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", **NO_AGE_LIMIT_OPTIONS}


def stream_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the text files under ``source_dir`` recursively, with one row per line in the ``LINE`` column."""
    return (
        spark.readStream.options(**ALL_FILES_OPTIONS)
        .text(source_dir, lineSep="\n")
        .toDF(LINE)
    )


def load_new_files(
    spark: SparkSession,
    source_dir: str,
    file_format: Literal["json", "parquet"],
    schema: StructType | str,
    target_path: str,
    checkpoint_dir: str,
    load_no: int,
) -> DataFrame:
    """Append rows from unprocessed files, tagged with ``load_no``, and return the target table.

    Processed files are tracked in ``checkpoint_dir``, so late-arriving files are loaded regardless of age.
    """
    rows = spark.readStream.load(
        source_dir, file_format, schema, **ALL_FILES_OPTIONS
    ).withColumn("load_no", F.lit(load_no))
    StreamRun(checkpoint_dir).start(
        rows, lambda writer: writer.start(target_path, "parquet")
    ).awaitTermination()
    return spark.read.schema(rows.schema).parquet(target_path)
