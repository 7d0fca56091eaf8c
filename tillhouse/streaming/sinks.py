"""Streaming sinks. File and table sinks are exactly-once; Kafka and console sinks are at-least-once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.strict_json import to_json_object
from tillhouse.operators.frames import create_empty_df
from tillhouse.session import cached
from tillhouse.sources.topics import parse_kafka_address
from tillhouse.storage import files
from tillhouse.storage.catalog import Schema
from tillhouse.storage.tables import append_batch
from tillhouse.storage.views import (
    BATCH_ID_COLUMN,
    build_latest_rows_view,
    write_view_sql,
    read_view_sql,
)
from tillhouse.streaming.runtime import BatchHandler, StreamRun

CONSOLE = "console"


def publish_json(rows: DataFrame, location: str, run: StreamRun) -> StreamingQuery:
    """Publish each row as a JSON object to the ``console``, to ``kafka://host:port/topic`` or to a directory."""
    return run.for_each_batch(rows, make_json_publisher(location))


def make_json_publisher(location: str) -> BatchHandler:
    """Return the batch handler for ``publish_json``. Jobs can share a directory, as each writes its own partition."""

    def publish_batch(rows: DataFrame, batch_id: int) -> None:
        json_lines = rows.select(to_json_object("*").alias("value"))
        if location == CONSOLE:
            for (line,) in json_lines.toLocalIterator():
                print(line, flush=True)
        elif kafka_address := parse_kafka_address(location):
            json_lines.write.save(**_build_kafka_sink_options(*kafka_address))
        else:
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            json_lines.write.mode("overwrite").text(
                f"{location}/job={query_id}/{BATCH_ID_COLUMN}={batch_id}"
            )

    return publish_batch


def publish_messages(messages: DataFrame, topic: str, run: StreamRun) -> StreamingQuery:
    """Publish ``MESSAGE`` rows to a topic that ``read_topic`` can read: ``kafka://host:port/name`` or a directory."""
    kafka_address = parse_kafka_address(topic)
    if kafka_address is None:
        return append_to_folder(messages, topic, run)
    records = messages.selectExpr("msg_key AS key", "payload AS value")
    return run.start(
        records,
        lambda writer: writer.start(**_build_kafka_sink_options(*kafka_address)),
    )


def append_to_folder(
    rows: DataFrame, path: str, run: StreamRun, partition_by: str | None = None
) -> StreamingQuery:
    """Append rows as immutable Parquet files."""
    return run.start(
        rows, lambda writer: writer.start(path, "parquet", partitionBy=partition_by)
    )


def append_to_table(
    rows: DataFrame, schema: Schema, name: str, run: StreamRun
) -> StreamingQuery:
    """Append rows in bulk to a named table, creating it if it does not exist."""
    return run.start(
        rows,
        lambda writer: writer.toTable(
            schema.qualified(name), "parquet", path=schema.folder(name)
        ),
    )


def route_to_folders(
    rows: DataFrame,
    route: Callable[[DataFrame], Mapping[str, DataFrame]],
    run: StreamRun,
) -> StreamingQuery:
    """Cache each micro-batch, split it with ``route`` and append each output to its Parquet directory."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for path, routed_df in route(batch).items():
                append_batch(routed_df, batch_id, path)

    return run.for_each_batch(rows, write_batch)


def make_batch_table_writer(
    template_df: DataFrame, path: str, view_sql: str
) -> BatchHandler:
    """Return a handler that writes to a plain Parquet table with one partition per micro-batch.

    The table has the schema of ``template_df``. Data is never read back or rewritten: ``view_sql`` derives the current
    rows from all batches. An empty initial partition makes the table readable before the first batch.
    """
    spark = template_df.sparkSession

    def batch_exists(batch_id: int) -> bool:
        return files.exists(spark, f"{path}/{BATCH_ID_COLUMN}={batch_id}")

    if read_view_sql(spark, path) is None and files.glob_exists(
        spark, f"{path}/[^_.]*"
    ):
        raise ValueError(f"{path} holds files that do not belong to a stream's table.")
    write_view_sql(spark, path, view_sql)
    if not batch_exists(-1):
        append_batch(create_empty_df(spark, template_df.schema), -1, path)

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        if not batch_exists(batch_id - 1) or batch_exists(batch_id + 1):
            raise ValueError(
                f"Batch {batch_id} is not the next one of {path}, which has another checkpoint."
            )
        append_batch(rows, batch_id, path)

    return write_batch


def materialize_aggregate(
    aggregate: DataFrame,
    path: str,
    keys: Sequence[str],
    run: StreamRun,
    view_template: str = "{}",
) -> StreamingQuery:
    """Materialize a streaming aggregate as a table by appending the groups updated in each micro-batch.

    The ``{}`` placeholder in ``view_template`` is replaced with a query for the latest row of each group.
    """
    write_batch = make_batch_table_writer(
        aggregate,
        path,
        view_template.format(build_latest_rows_view(aggregate.columns, keys)),
    )
    return run.for_each_batch(aggregate, write_batch, mode="update")


def _build_kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    return {"format": "kafka", "kafka.bootstrap.servers": servers, "topic": topic}
