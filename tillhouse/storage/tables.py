"""Read any stored table, and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import quoted
from tillhouse.storage import files
from tillhouse.storage.folders import replace_folder
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.views import BATCH_ID_COLUMN, ROWS_PLACEHOLDER, read_view_sql

NAME_PREFIX = "table:"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of ``table:<name>`` or of a Parquet path, applying the path's view if it has one.

    The name can be any relation that Spark SQL can select from, in any format: ``marts.mart_orders``, a JDBC table
    in the catalog, or a format followed by a path in backticks.
    """
    if location.startswith(NAME_PREFIX):
        return spark.table(resolve_relation(spark, location))
    keyed_table = KeyedTable.find(spark, location)
    view_sql = read_view_sql(spark, location)
    if view_sql:
        return spark.sql(
            view_sql,
            rows=keyed_table.scan if keyed_table else spark.read.parquet(location),
        )
    return keyed_table.read() if keyed_table else spark.read.parquet(location)


def resolve_relation(spark: SparkSession, location: str) -> str:
    """Return the SQL relation, for use in a FROM clause, for the current rows of ``table:<name>`` or a Parquet path."""
    if location.startswith(NAME_PREFIX):
        return location.removeprefix(NAME_PREFIX)
    relation = f"parquet.{quoted(files.qualify_path(spark, location))}"
    view_sql = read_view_sql(spark, location)
    return f"({view_sql.replace(ROWS_PLACEHOLDER, relation)})" if view_sql else relation


def publish_view(spark: SparkSession, location: str, view_name: str) -> DataFrame:
    """Create or replace a catalog view over a table's current rows. The view reflects later changes to the table."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {resolve_relation(spark, location)}"
    )
    return spark.table(view_name)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a plain Parquet table and read it back. Existing rows are preserved if the job fails."""
    replace_folder(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Idempotently append a micro-batch to a Parquet table as its own partition, which a replay overwrites."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_ID_COLUMN}={batch_id}")
