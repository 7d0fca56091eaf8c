"""Joins that handle null or skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import cached, shuffle_partitions

ROWS_PER_SLICE = 50_000

# Rows sampled per salt bucket to estimate key frequencies. Estimates affect partitioning, never the join result.
SAMPLES_PER_SALT = 100

# Caps the broadcast table of skewed keys. Any key beyond the cap has less than 0.01% of the rows.
MAX_SKEWED_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    crowded: Literal["left", "right"] = "left",
) -> DataFrame:
    """Run ``left.join(right, keys, how)``, salting the skewed keys on the side named by ``crowded``.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, and never on
    the right side of a left join. This handles those cases at the cost of one extra scan of the skewed side's keys.
    Rows with a skewed key are spread across salt buckets, and matching rows on the other side are replicated to each.
    """
    skewed_df, other_df = (
        (left, right) if crowded == "left" else (right.dropna(subset=list(keys)), left)
    )
    salt_counts_df = _estimate_salt_counts(skewed_df, keys)
    if salt_counts_df is None:
        return left.join(right, list(keys), how)

    skewed_df = _add_salt(skewed_df, salt_counts_df, keys).withColumn(
        "_dealt", F.lit(True)
    )
    other_df = _replicate_per_salt(other_df, salt_counts_df, keys)
    if crowded == "left":
        joined_df = skewed_df.join(other_df, [*keys, "_slice"], how)
    else:
        # A skewed key always matches in at least one salt bucket, so drop replicas that found no match.
        joined_df = other_df.join(skewed_df, [*keys, "_slice"], how).filter(
            F.col("_dealt") | F.isnull("_slices")
        )
    return joined_df.drop("_slice", "_slices", "_dealt")


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` with another DataFrame, shuffling only the other side.

    ``rows`` is repartitioned and sorted once, then cached on the executors, with skewed keys salted as in
    ``salted_join``. Lost partitions are recomputed.
    """
    salt_counts_df = _estimate_salt_counts(rows, keys)
    salted_df, join_keys = (
        (rows, list(keys))
        if salt_counts_df is None
        else (_add_salt(rows, salt_counts_df, keys), [*keys, "_slice"])
    )
    with cached(
        salted_df.repartition(
            shuffle_partitions(rows.sparkSession), *join_keys
        ).sortWithinPartitions(*join_keys)
    ) as partitioned_df:

        def join(other_df: DataFrame) -> DataFrame:
            replicated_df = (
                other_df
                if salt_counts_df is None
                else _replicate_per_salt(other_df, salt_counts_df, keys)
            )
            return partitioned_df.join(replicated_df.hint("merge"), join_keys).drop(
                "_slice", "_slices"
            )

        yield join


def _add_salt(
    rows: DataFrame, salt_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a salt column, ``_slice``, assigning each row to one of its key's salt buckets."""
    # The partition id spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salt = F.xxhash64(*rows.columns, F.spark_partition_id())
    with_counts_df = null_safe_join(rows, F.broadcast(salt_counts_df), keys, "left")
    return with_counts_df.withColumn(
        "_slice", F.pmod(salt, F.coalesce("_slices", F.lit(1)))
    ).drop("_slices")


def _replicate_per_salt(
    rows: DataFrame, salt_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value (``_slice``) of its key. ``_slices`` is null unless the key is skewed."""
    with_counts_df = null_safe_join(rows, F.broadcast(salt_counts_df), keys, "left")
    return with_counts_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    )


def _estimate_salt_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need multiple salt buckets, with the count in ``_slices``, or None if no key is skewed."""
    spark = rows.sparkSession
    sample_fraction = min(1.0, SAMPLES_PER_SALT / ROWS_PER_SLICE)
    max_salt_count = 4 * shuffle_partitions(spark)
    salt_counts_df = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(
            F.least(
                F.ceil(F.count("*") / (sample_fraction * ROWS_PER_SLICE)),
                F.lit(max_salt_count),
            ).alias("_slices")
        )
        .filter(F.col("_slices") > 1)
    )
    skewed_keys = (
        salt_counts_df.orderBy(F.desc("_slices")).limit(MAX_SKEWED_KEYS).toArrow()
    )
    return (
        spark.createDataFrame(skewed_keys, salt_counts_df.schema)
        if len(skewed_keys)
        else None
    )
