"""Cumulative aggregations over ordered groups that may be too large for one task.

A window partitioned by key sends all rows for a key to one task. To avoid that skew, each group is split into
consecutive blocks. The blocks are pre-aggregated, the partial aggregates are accumulated per key, and each block is
seeded with the cumulative value of the preceding blocks. A task therefore processes one block, or one row per block.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import HOUR_MS, duration_ms
from tillhouse.operators.joins import salted_join
from tillhouse.session import materialize

Order = Sequence[Column | str]

_PREVIOUS_ROW = -1


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, *value_cols: str
) -> DataFrame:
    """Replace ``value_cols`` with their running sums per group, sorted by ``order_by``, including the current row."""
    return _cumulative_aggregate(
        _partition_by_range(df, keys, order_by),
        keys,
        order_by,
        value_cols,
        F.sum,
        until=Window.currentRow,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, sorted by ``order_by``."""
    if not keys:
        return _with_global_row_number(df, order_by, output_col)
    return running_totals(
        df.withColumn(output_col, F.lit(1)), keys, order_by, output_col
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with ``order_col`` and ``columns`` of the group's next row; null for the last."""
    return with_following_min(
        df, keys, order_col, F.struct(order_col, *columns), output_col
    )


def with_following_min(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``value`` of the group's rows with a higher ``order_col``; null for the last."""
    descending_order = [F.desc(order_col)]
    blocks = _partition_by_range(df, keys, descending_order).withColumn(
        output_col, value
    )
    return _cumulative_aggregate(
        blocks, keys, descending_order, [output_col], F.min, until=_PREVIOUS_ROW
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``: the latest ``history`` row with the same keys, at most ``tolerance`` earlier.

    ``time_col`` holds epoch milliseconds on both sides, and both bounds are inclusive. Timestamp ties are broken
    by the greatest values in the remaining columns. To avoid a range join, both sides are unioned into one
    timeline with at most two rows per key and millisecond, which bounds the size of each hourly block.
    """
    df = materialize(df)
    join_keys = [*keys, time_col]
    value_cols = [column for column in history.columns if column not in join_keys]
    deduped_history = (
        history.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(F.struct(time_col, *value_cols)).alias(output_col))
    )
    lookups = (
        df.select(*join_keys).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    timeline = deduped_history.unionByName(lookups, allowMissingColumns=True)
    blocks = timeline.withColumn("_block", F.floor(F.col(time_col) / HOUR_MS))

    latest = _cumulative_aggregate(
        blocks,
        keys,
        [time_col, F.asc_nulls_first("_asked")],
        [output_col],
        F.max,
        until=_PREVIOUS_ROW,
    )
    matches = latest.filter(
        F.col("_asked")
        & (F.col(output_col)[time_col] >= F.col(time_col) - duration_ms(tolerance))
    )
    return salted_join(df, matches.select(*join_keys, output_col), join_keys, "left")


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into blocks of similar size, materialized so that all consumers see the same boundaries."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )


def _with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Number ungrouped rows with one shuffle: a row's position in its block plus the row count of preceding blocks."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    blocks = materialize(
        sorted_df.withColumns(
            {
                "_block": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = sorted(
        blocks.groupBy("_block").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (block_stats[-1]["_block"] + 1 if block_stats else 1)
    preceding_count = 0
    for block, min_id, row_count in block_stats:
        offsets[block], preceding_count = (
            preceding_count + 1 - min_id,
            preceding_count + row_count,
        )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_block]")
    return blocks.withColumn(output_col, F.col(output_col) + offset).drop("_block")


def _cumulative_aggregate(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    until: int,
) -> DataFrame:
    """Replace ``columns`` with their running sum, minimum or maximum per group, up to the row offset ``until``."""
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, _PREVIOUS_ROW)
    )
    seed_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .select(
            *keys,
            "_block",
            *(agg_func(name).over(preceding_blocks).alias(name) for name in columns),
            (F.count("*").over(preceding_blocks) > 0).alias("_carried"),
        )
        .filter("_carried")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_last("_carried"), *order_by
    )
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, until)
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(cumulative_window) for name in columns})
        .filter(F.isnull("_carried"))
        .drop("_block", "_carried")
    )
