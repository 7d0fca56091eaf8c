"""Parquet tables that batch jobs update by key.

A keyed table is an ordinary Parquet folder, partitioned by date or by a hash of its key. An update scans the key
columns to find the affected partitions, and rewrites only those with changed rows. New files replace old ones
after every task has succeeded, so a failed job or a lost executor leaves the table unchanged.

There is no transaction log. A table supports one writer at a time, and a read that overlaps a commit must be
retried.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from tillhouse.functions.times import partition_date_sql
from tillhouse.operators.dedup import keep_max_per_key
from tillhouse.operators.frames import fits_one_task, create_empty_df, quoted
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize
from tillhouse.storage import files
from tillhouse.storage.folders import (
    repartition_for_write,
    overwrite_partitions,
    write_empty_partitions,
)

BUCKET = "key_bucket"
BUCKETS_SETTING = "spark.tillhouse.table.buckets"

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LAYOUT_FILE = "_layout.json"


class Partitioning(NamedTuple):
    """The partition ``column`` of a table, and the SQL ``expression`` that derives it from a row."""

    column: str
    expression: str

    @classmethod
    def by_day(cls, column: str, millis_expr: str) -> "Partitioning":
        """Partition by the UTC date of the SQL expression ``millis_expr``. Most updates touch only recent dates."""
        return cls(column, partition_date_sql(millis_expr))

    @classmethod
    def by_hash(cls, spark: SparkSession, columns: Sequence[str]) -> "Partitioning":
        """Hash-partition into ``spark.tillhouse.table.buckets`` buckets, by default one per core."""
        num_buckets = int(
            spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
        )
        return cls(
            BUCKET, f"pmod(hash({', '.join(map(quoted, columns))}), {num_buckets})"
        )


@dataclass(frozen=True)
class PendingChange:
    """A change set that has been prepared but not yet written.

    ``changes`` holds the ``before`` (null for a new key) and ``after`` structs of every changed row. ``rows``
    holds the full new contents of the affected ``partitions``.
    """

    table: "KeyedTable"
    changes: DataFrame
    rows: DataFrame
    partitions: set[str]

    def store(self) -> None:
        """Write the change set to the table."""
        if self.partitions or self.table.is_new():
            self.table.replace_partitions(self.partitions, self.rows)


@dataclass(frozen=True)
class KeyedTable:
    """A stored table and its layout. Partitions are identified by their string value, as in their folder names."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    partitioning: Partitioning

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Return the keyed table at ``path``, or None if it does not exist."""
        layout = files.read_json(spark, f"{path}/{_LAYOUT_FILE}")
        if not layout:
            return None
        schema = StructType.fromJson(layout["schema"])
        return cls(
            spark, path, schema, layout["keys"], Partitioning(*layout["partitioning"])
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> "KeyedTable":
        """Open the table at ``path``, evolving its schema with any new columns in ``schema``.

        A missing table is created empty, by default bucketed by its keys or, without keys, by all hashable columns.
        """
        existing_table = cls.find(spark, path)
        if existing_table is None:
            if files.glob_exists(spark, f"{path}/[^_.]*"):
                raise ValueError(
                    f"{path} holds files that do not belong to a keyed table."
                )
            hashable_columns = [
                field.name
                for field in schema
                if "map<" not in field.dataType.simpleString()
            ]
            partitioning = partitioning or Partitioning.by_hash(
                spark, keys or hashable_columns
            )
            return cls(
                spark, path, schema.toNullable(), list(keys), partitioning
            )._save_layout()
        if existing_table.keys != list(keys):
            raise ValueError(
                f"{path} is keyed by {existing_table.keys}, not by {list(keys)}."
            )
        return existing_table.widened(schema)

    def widened(self, schema: StructType) -> "KeyedTable":
        """Add any new columns in ``schema`` and return the updated table. They are null for existing rows."""
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name not in self.schema.names
        ]
        return (
            replace(self, schema=StructType([*self.schema, *new_fields]))._save_layout()
            if new_fields
            else self
        )

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return not files.glob_exists(self.spark, self._folder("*"))

    @cached_property
    def scan(self) -> DataFrame:
        """All rows, including the partition column. The file listing is cached until this instance writes."""
        partition_field = StructField(
            self.partitioning.column,
            IntegerType() if self._is_bucketed() else DateType(),
        )
        return self.spark.read.schema(
            StructType([*self.schema, partition_field])
        ).parquet(self.path)

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` using partition pruning."""
        predicate = (
            F.lit(True)
            if partitions is None
            else _to_partition_name(F.col(self.partitioning.column)).isin(partitions)
        )
        return self.scan.filter(predicate).drop(self.partitioning.column)

    def all_partitions(self) -> set[str]:
        """Return the names of all existing partitions."""
        return {
            name.partition("=")[2]
            for name in files.glob_names(self.spark, self._folder("*"))
        }

    def partitions_for(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` would be written to."""
        return _collect_partition_names(self._typed(df), self._partition_name())

    def partitions_holding(self, lookup_df: DataFrame) -> set[str]:
        """Return the partitions that may contain rows matching ``lookup_df`` on all of its columns."""
        if self.is_bucketed_by(lookup_df.columns):
            return self.partitions_for(lookup_df)
        matched_df = null_safe_join(
            self.scan, lookup_df.distinct(), lookup_df.columns, "left_semi"
        )
        return _collect_partition_names(
            matched_df, _to_partition_name(F.col(self.partitioning.column))
        )

    def is_bucketed_by(self, columns: Sequence[str]) -> bool:
        """Return True if the table is bucketed and ``columns`` determine a row's bucket."""
        return (
            self._is_bucketed() and bool(self.keys) and set(self.keys) <= set(columns)
        )

    def revise(
        self, source_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> PendingChange:
        """Compute changes for the keys in ``source_df``. ``merge_fn`` maps their existing rows to one row per key."""
        null_before = F.lit(None).cast(self.schema).alias("before")
        if self.is_new():
            new_df = self._typed(merge_fn(create_empty_df(self.spark, self.schema)))
            return PendingChange(
                self,
                new_df.select(null_before, F.struct("*").alias("after")),
                new_df,
                set(),
            )

        def to_row_images(df: DataFrame, name: str) -> DataFrame:
            return df.select(
                F.struct(*self.keys).alias("key"),
                F.struct("*").alias(name),
                self._partition_name(),
            )

        keys_df = self._typed(source_df).select(*self.keys)
        candidates_df = self.read(
            None if fits_one_task(self.scan) else self.partitions_holding(keys_df)
        )
        existing_df = null_safe_join(
            candidates_df, keys_df.distinct(), self.keys, "left_semi"
        )
        observation = Observation()
        # A key appears in two partitions if its row is changing partition, or if a job failed between the two writes.
        changes_df = materialize(
            to_row_images(existing_df, "before")
            .unionByName(
                to_row_images(self._typed(merge_fn(existing_df)), "after"),
                allowMissingColumns=True,
            )
            .groupBy("key")
            .agg(
                *(F.max(name).alias(name) for name in ("before", "after")),
                F.collect_set("name").alias("names"),
            )
            .filter("before IS DISTINCT FROM after OR size(names) > 1")
            .observe(observation, F.flatten(F.collect_set("names")).alias("names"))
        )
        partitions = set(observation.get.get("names") or ())
        unchanged_df = null_safe_join(
            self.read(partitions), changes_df.select("key.*"), self.keys, "left_anti"
        )
        return PendingChange(
            self,
            changes_df.select("before", "after"),
            unchanged_df.union(changes_df.select("after.*")),
            partitions,
        )

    def put(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key."""
        self.revise(df, lambda existing_df: df).store()

    def keep_greatest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert ``df``, keeping the greatest row per key by ``order_by``, regardless of arrival order."""
        self.revise(
            df,
            lambda existing_df: keep_max_per_key(
                existing_df.union(self._typed(df)), self.keys, order_by
            ),
        ).store()

    def replace_partitions(self, partitions: set[str], df: DataFrame) -> None:
        """Overwrite every partition present in ``df``, and truncate any of ``partitions`` it has no rows for."""
        column = self.partitioning.column
        observation = Observation()
        output_df = repartition_for_write(
            self._typed(df).withColumn(column, F.expr(self.partitioning.expression)),
            column,
        )
        written_partitions = F.collect_set(_to_partition_name(F.col(column))).alias(
            "names"
        )
        overwrite_partitions(
            output_df.observe(observation, written_partitions), self.path, column
        )
        # Other Parquet readers need at least one file to infer the schema of an empty table.
        placeholder = (
            {"0" if self._is_bucketed() else "1970-01-01"} if self.is_new() else set()
        )
        to_truncate = (
            (partitions - set(observation.get.get("names") or ()))
            & self.all_partitions()
            if partitions
            else set()
        )
        write_empty_partitions(
            self.spark, map(self._folder, to_truncate | placeholder), self.schema
        )
        vars(self).pop("scan", None)

    def _is_bucketed(self) -> bool:
        return self.partitioning.column == BUCKET

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partitioning.column}={partition}"

    def _partition_name(self) -> Column:
        return _to_partition_name(F.expr(self.partitioning.expression)).alias("name")

    def _typed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with null."""
        source_types = dict(df.dtypes)

        def cast_field(field: StructField) -> Column | str:
            if source_types.get(field.name) == field.dataType.simpleString():
                return quoted(field.name)
            value = (
                F.col(quoted(field.name)) if field.name in source_types else F.lit(None)
            )
            return value.cast(field.dataType).alias(field.name)

        return df.select(*map(cast_field, self.schema))

    def _save_layout(self) -> "KeyedTable":
        layout = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "partitioning": self.partitioning,
        }
        files.write_json(self.spark, f"{self.path}/{_LAYOUT_FILE}", layout)
        return self


def _to_partition_name(partition_col: Column) -> Column:
    return F.coalesce(partition_col.cast("string"), F.lit(NULL_PARTITION))


def _collect_partition_names(df: DataFrame, name_col: Column) -> set[str]:
    """Collect distinct partition names. The result is bounded by the number of dates or buckets, not the row count."""
    return {value for (value,) in df.select(name_col).distinct().collect()}
