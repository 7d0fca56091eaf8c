"""Compute upsert results and detect merge conflicts caused by duplicate source keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import quoted

MERGE_ACTION = "merge_action"
AMBIGUOUS_MATCH = "ambiguous_match"

Expression = Column | str
"""A Column or SQL expression using the aliases ``t`` (target) and ``s`` (source)."""

Match = Sequence[str] | Expression
"""Equi-join keys or an arbitrary join condition, such as ``"t.order_id = s.order_id"``."""


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    on: Match,
    updates: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Return the target rows after an upsert, each tagged with a ``merge_action``: updated, kept or inserted.

    Matched rows are updated in the columns listed in ``updates``, or in all shared columns if none are given.
    Unmatched source rows are inserted, and no rows are deleted.
    """
    unknown_columns = set(updates or ()) - set(target.columns)
    if unknown_columns:
        raise ValueError(f"The target has no column {sorted(unknown_columns)}.")
    shared_columns = [name for name in target.columns if name in source.columns]
    updates = updates or {name: F.col(f"s.{quoted(name)}") for name in shared_columns}
    is_matched = F.col("s._matched")

    def merge_column(name: str) -> Column:
        target_value = F.col(f"t.{quoted(name)}")
        if name not in updates:
            return target_value
        return F.when(
            is_matched, _to_column(updates[name]).cast(target.schema[name].dataType)
        ).otherwise(target_value)

    joined = target.alias("t").join(
        source.withColumn("_matched", F.lit(True)).alias("s"),
        _build_join_condition(on),
        "left",
    )
    existing = joined.select(
        *(merge_column(name).alias(name) for name in target.columns),
        F.when(is_matched, "updated").otherwise("kept").alias(MERGE_ACTION),
    )
    inserted = _unmatched_rows(source, target, on).select(
        *map(quoted, shared_columns), F.lit("inserted").alias(MERGE_ACTION)
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def matched_rows(target: DataFrame, source: DataFrame, on: Match) -> DataFrame:
    """Return the target rows that match at least one source row."""
    return target.alias("t").join(
        source.alias("s"), _build_join_condition(on), "left_semi"
    )


def find_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return duplicate source keys, labeled ``ambiguous_match`` if in the target and ``duplicate_insert`` if not."""
    duplicate_keys = (
        source.dropna(subset=list(keys))
        .groupBy(*source.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("source_rows"), F.count("*").alias("source_versions")
        )
        .filter(F.col("source_rows") > 1)
    )
    target_counts = target.groupBy(*keys).agg(F.count("*").alias("target_rows"))
    return duplicate_keys.join(target_counts, list(keys), "left").select(
        *keys,
        F.when(F.isnull("target_rows"), "duplicate_insert")
        .otherwise(AMBIGUOUS_MATCH)
        .alias("conflict"),
        "source_rows",
        "source_versions",
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    )


def has_ambiguous_matches(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether any target row matches more than one source row on ``keys``."""
    conflicts = find_conflicts(target, source.select(*keys), keys)
    return not conflicts.filter(F.col("conflict") == AMBIGUOUS_MATCH).isEmpty()


def _unmatched_rows(source: DataFrame, target: DataFrame, on: Match) -> DataFrame:
    """Return source rows with no target match. Null join keys never match, so they bypass the join to avoid skew."""
    if isinstance(on, Expression):
        return source.alias("s").join(
            target.alias("t"), _build_join_condition(on), "left_anti"
        )
    has_null_key = reduce(Column.__or__, (F.isnull(quoted(key)) for key in on))
    unmatched = source.filter(~has_null_key).join(
        target.select(*on).distinct(), list(on), "left_anti"
    )
    return unmatched.unionByName(source.filter(has_null_key))


def _build_join_condition(on: Match) -> Column:
    if isinstance(on, Expression):
        return _to_column(on)
    return reduce(
        Column.__and__,
        (F.col(f"t.{quoted(key)}") == F.col(f"s.{quoted(key)}") for key in on),
    )


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression
