"""Streaming sources for topics and tables."""

import math
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import MESSAGE
from tillhouse.session import create_scratch_folder, shuffle_partitions
from tillhouse.storage import files

KAFKA_PREFIX = "kafka://"
BACKFILL_ROWS_PER_FILE = 50_000

# Max bytes per shuffle partition in a table's micro-batch. A batch always reads at least one file.
BATCH_BYTES_PER_TASK = 128 << 20

# By default, a file stream ignores files more than a week older than the newest file it has seen.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Parse ``kafka://host:port/topic`` into bootstrap servers and topic. Return None for any other location."""
    if not location.startswith(KAFKA_PREFIX):
        return None
    servers, topic = location.removeprefix(KAFKA_PREFIX).split("/", 1)
    return servers, topic


def read_topic(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream ``MESSAGE`` rows from ``kafka://host:port/topic`` or from a Parquet directory.

    Kafka requires the Spark connector on the classpath. ``options`` are passed to the source, e.g. to limit batch size.
    """
    address = parse_kafka_address(location)
    if address is None:
        reader = spark.readStream.schema(MESSAGE).options(
            **{**NO_AGE_LIMIT_OPTIONS, **(options or {})}
        )
        return reader.parquet(location, recursiveFileLookup=True)
    servers, topic = address
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**{**kafka_options, **(options or {})})
        .load()
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The high bits of ``log_offset`` encode the partition to keep it unique."""
    return records.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            "log_offset"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_table(spark: SparkSession, path: str, batches: int = 1) -> DataFrame:
    """Stream all rows of a Parquet file or directory as a backfill of about ``batches`` micro-batches.

    The table is read in place, including files added later, unless it has fewer files than batches. In that
    case it is first split into more files in a scratch directory. Very large tables use additional batches.
    """
    table = spark.read.parquet(path)
    rate_limit = {"maxBytesPerTrigger": _batch_bytes(spark)}
    if batches > 1 and files.get_size_bytes(spark, path) <= batches * _batch_bytes(
        spark
    ):
        if len(table.inputFiles()) < batches:
            path = f"{create_scratch_folder(spark)}/files"
            rows_per_file = min(
                math.ceil(table.count() / batches), BACKFILL_ROWS_PER_FILE
            )
            table.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
            table = spark.read.schema(table.schema).parquet(path)
        rate_limit = {
            "maxFilesPerTrigger": math.ceil(len(table.inputFiles()) / batches)
        }
    reader = spark.readStream.schema(table.schema).options(
        **NO_AGE_LIMIT_OPTIONS, **rate_limit
    )
    # A file stream rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def replay_topic(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """Replay a topic's stored messages as ``batches`` or more micro-batches in ascending offset order.

    File streams read in modification-time order, so offset ranges are staged sequentially with equal file counts.
    """
    messages = spark.read.schema(MESSAGE).parquet(path).select(*MESSAGE.names)
    staging_path = f"{create_scratch_folder(spark)}/files"
    batches = max(
        batches, math.ceil(files.get_size_bytes(spark, path) / _batch_bytes(spark))
    )
    quantiles = [i / batches for i in range(batches)]
    row_count, start_offsets = messages.agg(
        F.count("*"), F.percentile_approx("log_offset", quantiles, 100 * batches)
    ).first()
    file_count = max(
        1,
        min(shuffle_partitions(spark), row_count // (batches * BACKFILL_ROWS_PER_FILE)),
    )
    for start, end in pairwise([*sorted(set(start_offsets or [0])), 2**63]):
        batch = messages.filter(F.col("log_offset").between(start, end - 1))
        batch.repartition(file_count).write.mode("append").parquet(staging_path)
    return read_topic(spark, staging_path, {"maxFilesPerTrigger": str(file_count)})


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
