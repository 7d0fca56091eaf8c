"""Key-based deduplication for batch and streaming DataFrames."""

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.operators.frames import quoted
from tillhouse.session import ship_library, shuffle_partitions

# Each task reduces its share of a micro-batch in this many separate buckets.
BUCKETS_PER_TASK = 8


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the maximum row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    The result is independent of row order. Partial aggregation shuffles only one row per key and input
    partition, however many duplicates a key has. Use update output mode when streaming.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*map(quoted, keys)).agg(
        F.max(F.struct(*map(quoted, (*order_by, *other_columns)))).alias("_greatest")
    )
    return max_df.select(*map(quoted, keys), "_greatest.*").select(
        *map(quoted, df.columns)
    )


def deduplicate_locally(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or any state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _keep_first_per_key(pa.table(batch), keys, order_by).to_batches()

    ship_library(df.sparkSession)
    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row seen. State never expires.

    Within a micro-batch, the row with the lowest ``order_by`` is kept; without it, rows with equal keys must be identical.
    ``dropDuplicates`` has no map-side combine, so rows are deduplicated locally first to reduce the shuffle.
    """
    df = deduplicate_locally(df, keys, order_by)
    if order_by:
        df = reduce_by_bucket(
            df, keys, lambda bucket: _keep_first_per_key(bucket, keys, order_by)
        )
    return df.dropDuplicates(list(keys))


def deduplicate_stream_bucketed(
    df: DataFrame, id_column: str, num_buckets: int, order_by: str | None = None
) -> DataFrame:
    """Deduplicate like ``deduplicate_stream``, for large micro-batches with string and numeric columns.

    Inserting a key into the state store dominates the per-row cost, so each state entry stores the full list of
    ids for one hash bucket. A micro-batch reads and rewrites only the buckets it has rows for.
    """
    # Cast to string because pandas converts integer columns with nulls to float, losing precision.
    string_df = df.select(
        *(
            name if name == order_by else F.col(name).cast("string")
            for name in df.columns
        )
    )

    def deduplicate_bucket(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bucket_pdf = pd.concat(batches)
        seen_ids = json.loads(state.get[0]) if state.exists else []
        reversed_indices = (
            bucket_pdf[order_by].to_numpy().argsort()
            if order_by
            else np.arange(len(bucket_pdf))
        )[::-1]
        first_index_by_id = dict(
            zip(
                bucket_pdf[id_column].to_numpy()[reversed_indices],
                reversed_indices.tolist(),
            )
        )
        for duplicate_id in first_index_by_id.keys() & seen_ids:
            del first_index_by_id[duplicate_id]
        if first_index_by_id:
            state.update(
                (json.dumps([*seen_ids, *first_index_by_id], separators=(",", ":")),)
            )
            yield bucket_pdf.take([*first_index_by_id.values()]).drop(columns="_bucket")

    bucketed_df = deduplicate_locally(string_df, [id_column], order_by).withColumn(
        "_bucket", F.pmod(F.xxhash64(id_column), num_buckets)
    )
    deduplicated_df = bucketed_df.groupBy("_bucket").applyInPandasWithState(
        deduplicate_bucket,
        string_df.schema.toNullable(),
        "ids string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.select(
        *(F.col(field.name).cast(field.dataType) for field in df.schema)
    )


def reduce_by_bucket(
    df: DataFrame, keys: Sequence[str], reducer: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Hash a micro-batch into buckets by ``keys`` and apply ``reducer`` to each. It must preserve the schema."""
    num_buckets = BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn("_lane", F.pmod(F.xxhash64(*keys), num_buckets))
    return bucketed_df.groupBy("_lane").applyInArrow(
        lambda bucket: reducer(bucket.drop_columns("_lane")), df.schema
    )


def _keep_first_per_key(
    table: pa.Table, keys: Sequence[str], order_by: str | None
) -> pa.Table:
    table = table.sort_by(order_by) if order_by else table
    indexed_keys = table.select(keys).append_column("_row", [np.arange(len(table))])
    return table.take(
        indexed_keys.group_by(keys, use_threads=False).aggregate([("_row", "min")])[
            "_row_min"
        ]
    )
