"""Keyed streaming state that emits its value before and after each update.

The state is a streaming aggregate that collects each key's rows with their micro-batch timestamp. Each Python call
processes thousands of keys, whereas ``applyInPandasWithState`` would build several pandas DataFrames per key.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.strict_json import to_json_object
from tillhouse.operators.dedup import reduce_by_bucket
from tillhouse.session import ship_library

Fold = Callable[[list[dict]], list[dict]]
"""Reduces one key's rows to a few rows with the same schema. Must be commutative and associative."""

TableFold = Callable[[pa.Table], pa.Table]
"""A vectorized ``Fold`` over all keys in an Arrow table. Preserves the schema."""

Step = Callable[[str, str], Iterable[str]]
"""Takes a key's previous rows (initially empty) and new rows, each as comma-separated JSON. Returns JSON outputs."""

# Keys with more rows than this in one Arrow batch (thousands of rows) are pre-aggregated before the shuffle.
HOT_KEY_ROW_THRESHOLD = 32


def fold_by_key(
    df: DataFrame, keys: Sequence[str], fold: Fold, fold_table: TableFold | None = None
) -> DataFrame:
    """Return ``before`` and ``after`` arrays of folded rows for each key a micro-batch changes. Requires update mode.

    Spark's state store holds one folded entry per key for each micro-batch that contained the key. A batch therefore
    touches only its own keys, regardless of history size, and a spike in input grows the state only by its folded
    result. With ``fold_table``, rows are folded in columnar form and only the result is serialized to JSON.
    """
    state_type = ArrayType(
        StructType(
            [field for field in df.schema.toNullable() if field.name not in keys]
        )
    )
    encoder = json.JSONEncoder(
        sort_keys=True, check_circular=False, separators=(",", ":")
    )

    def fold_json(rows_json: str) -> str:
        return encoder.encode(fold(json.loads(f"[{rows_json}]")))[1:-1]

    def fold_keys(table: pa.Table) -> pa.Table:
        groups = table.group_by("key", use_threads=False).aggregate([("row", "list")])
        json_per_key = pc.binary_join(
            groups["row_list"], pa.scalar(",", table["row"].type)
        ).to_numpy()
        return pa.table([groups["key"], [*map(fold_json, json_per_key)]], table.schema)

    def fold_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys, counts = batch["key"].value_counts().flatten()
            is_hot_key = pc.is_in(
                batch["key"],
                distinct_keys.filter(pc.greater(counts, HOT_KEY_ROW_THRESHOLD)),
            )
            yield batch.filter(pc.invert(is_hot_key))
            yield from fold_keys(pa.table(batch.filter(is_hot_key))).to_batches()

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fold_table(pa.table(batch)).to_batches()

    def compute_state_change(previous_json: str, new_json: str) -> list[str]:
        # Folding the same rows in the same order makes ``before`` match the previous ``after``, including rounding.
        before, after = (
            (fold_json(previous_json), fold_json(f"{previous_json},{new_json}"))
            if previous_json
            else ("", new_json)
        )
        return [] if after == before else [f'{{"before":[{before}],"after":[{after}]}}']

    ship_library(df.sparkSession)
    if fold_table:
        pre_aggregated = to_keyed_json(
            reduce_by_bucket(df.mapInArrow(fold_batches, df.schema), keys, fold_table),
            keys,
        )
    else:
        keyed_json = to_keyed_json(df, keys)
        pre_aggregated = reduce_by_bucket(
            keyed_json.mapInArrow(fold_hot_keys, keyed_json.schema), ["key"], fold_keys
        )
    output_schema = StructType().add("before", state_type).add("after", state_type)
    return step_by_key(
        pre_aggregated, df.select(*keys).schema, compute_state_change, output_schema
    )


def to_keyed_json(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each row as two JSON objects, ``key`` and ``row``, preserving nulls and 64-bit integers."""
    value_columns = [name for name in df.columns if name not in keys]
    return df.select(
        to_json_object(*keys).alias("key"), to_json_object(*value_columns).alias("row")
    )


def step_by_key(
    keyed_json: DataFrame, key: StructType, step: Step, output_schema: StructType
) -> DataFrame:
    """Run ``step`` once per key and micro-batch on ``to_keyed_json`` rows, and return the key and output fields."""

    def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                f'{{"key":{key_json},"output":{output_json}}}'
                for key_json, previous_json, new_json in zip(
                    *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
                )
                for output_json in step(previous_json, new_json)
            ]
            yield pa.record_batch({"result": pa.array(results, batch["key"].type)})

    ship_library(keyed_json.sparkSession)
    # In a streaming query, this is the micro-batch start time. It is checkpointed, so a replay gets the same value.
    batch_time = F.current_timestamp()
    entries = F.sort_array(F.collect_list(F.struct("added_at", "row"))).alias("entries")
    state_df = (
        keyed_json.withColumn("added_at", batch_time)
        .groupBy("key")
        .agg(entries)
        .withColumn("now", batch_time)
    )
    results_df = state_df.select(
        "key",
        F.array_join(
            F.filter("entries", lambda entry: entry["added_at"] != F.col("now"))["row"],
            ",",
        ).alias("earlier"),
        F.array_join(
            F.filter("entries", lambda entry: entry["added_at"] == F.col("now"))["row"],
            ",",
        ).alias("news"),
    ).mapInArrow(apply_step, "result string")
    # Wrap from_json in a generator so the JSON is parsed once per row rather than once per field.
    parsed = F.inline(
        F.array(
            F.from_json(
                "result", StructType().add("key", key).add("output", output_schema)
            )
        )
    )
    return results_df.select(parsed).select("key.*", "output.*")
