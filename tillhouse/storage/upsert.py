"""General-purpose upsert into a stored table."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.merge import (
    AMBIGUOUS_MATCH,
    MERGE_ACTION,
    Expression,
    Match,
    find_conflicts,
    has_ambiguous_matches,
    matched_rows,
    merge_rows,
)
from tillhouse.session import materialize
from tillhouse.storage import files
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.tables import replace_table

_UPSERT_FILE = "_last_upsert"


class AmbiguousUpsertError(ValueError):
    """Raised when multiple source rows match one target row, so the result would depend on their order."""


def upsert(
    source_df: DataFrame,
    path: str,
    on: Match,
    updates: Mapping[str, Expression] | None = None,
    audit: bool = False,
) -> DataFrame:
    """Merge ``source_df`` into the table at ``path`` (see ``merge_rows``) and return the updated table.

    A missing table is created from the source as is. Any merge condition works with any table layout, and only the
    affected partitions are rewritten. With ``audit``, all partitions are rewritten to record each row's
    ``merge_action``. An ambiguous match raises ``AmbiguousUpsertError`` before any rows are written.
    """
    keys = [] if isinstance(on, Expression) else list(on)
    if set(updates or ()) & set(keys):
        raise ValueError(f"An upsert on {keys} cannot change those columns.")

    source_df = materialize(source_df)
    table = _open(source_df, path, keys)
    partitions = (
        table.all_partitions()
        if audit
        else _get_matched_partitions(table, source_df, on)
    )
    target_df = table.read(partitions).drop(MERGE_ACTION)
    ambiguous_error = AmbiguousUpsertError(
        f"Several source rows match one row of {path}."
    )
    if keys and partitions and has_ambiguous_matches(target_df, source_df, keys):
        raise ambiguous_error

    merged_df = merge_rows(target_df, source_df, on, updates)
    covers_output_partitions = audit or table.is_bucketed_by(keys)
    if not table.is_new() and not (keys and covers_output_partitions):
        observation = Observation()
        merged_df = materialize(
            merged_df.observe(
                observation,
                F.count_if(F.col(MERGE_ACTION) != "inserted").alias("existing"),
            )
        )
        if not keys and observation.get.get("existing", 0) > target_df.count():
            raise ambiguous_error
        other_partitions_df = table.read(
            table.partitions_for(merged_df) - partitions
        ).drop(MERGE_ACTION)
        merged_df = merged_df.unionByName(other_partitions_df, allowMissingColumns=True)
    if audit:
        table = table.widened(StructType([StructField(MERGE_ACTION, StringType())]))
    files.write_text(table.spark, f"{path}/{_UPSERT_FILE}", uuid.uuid4().hex)
    table.replace_partitions(partitions, merged_df)
    return table.read()


def get_last_upsert_token(spark: SparkSession, path: str) -> str | None:
    """Return a token that changes on every upsert, so downstream jobs can detect changes they would otherwise miss."""
    return files.read_text(spark, f"{path}/{_UPSERT_FILE}")


def upsert_if_unambiguous(
    source_df: DataFrame, path: str, keys: Sequence[str], report_path: str
) -> DataFrame:
    """Write and return the conflicts between ``source_df`` and the table, and upsert only if no match is ambiguous."""
    source_df = materialize(source_df)
    table = _open(source_df, path, keys)
    target_df = table.read(_get_matched_partitions(table, source_df, keys))
    conflicts_df = replace_table(
        find_conflicts(target_df, source_df, keys), report_path
    )
    if conflicts_df.filter(F.col("conflict") == AMBIGUOUS_MATCH).isEmpty():
        upsert(source_df, path, keys)
    return conflicts_df


def _open(source_df: DataFrame, path: str, keys: Sequence[str]) -> KeyedTable:
    """Open the existing table, keeping its layout and adding any new columns, or create one bucketed by ``keys``."""
    table = KeyedTable.find(source_df.sparkSession, path)
    return (
        table.widened(source_df.schema)
        if table
        else KeyedTable.open(source_df.sparkSession, path, source_df.schema, keys)
    )


def _get_matched_partitions(
    table: KeyedTable, source_df: DataFrame, on: Match
) -> set[str]:
    if table.is_new():
        return set()
    if isinstance(on, Expression):
        return table.partitions_for(matched_rows(table.read(), source_df, on))
    return table.partitions_holding(source_df.select(*on))
