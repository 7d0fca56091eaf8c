"""Commands that print results, export them as plain Parquet or publish them as views."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.catalogue import all_queries
from tillhouse.storage.tables import publish_view, read_table, replace_table
from tillhouse.streaming.products import read_popular_products


def query(
    spark: SparkSession,
    name: Literal[*all_queries()],
    data_dir: str,
    target: str | None = None,
) -> None:
    """Run a named query end to end on a directory of raw tables."""
    _show_or_write(all_queries()[name](spark, data_dir), target)


def export(spark: SparkSession, table: str, target: str | None = None) -> None:
    """Show or export the current snapshot of a table maintained by another job."""
    _show_or_write(read_table(spark, table), target)


def popular(
    spark: SparkSession, table: str, min_share: float = 0.015, target: str | None = None
) -> None:
    """Show or export products above a minimum share of daily add-to-cart events from the live-popular table."""
    _show_or_write(read_popular_products(spark, table, min_share), target)


def view(spark: SparkSession, table: str, name: str) -> None:
    """Publish a catalog view of the current rows of a table maintained by another job."""
    publish_view(spark, table, name)


def _show_or_write(rows: DataFrame, target: str | None) -> None:
    if target is None:
        rows.show(truncate=False)
    else:
        replace_table(rows, target)
