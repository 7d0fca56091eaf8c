"""Orders lake pipeline: raw JSON orders to bronze, bronze to silver, silver to user features.

Bronze and silver are partitioned by order date, and each nightly run rewrites only partitions with changed orders.
Each step is idempotent and reads only the stored output of the previous layer, so an interrupted run can be
resumed by rerunning it.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import money
from tillhouse.functions.times import from_millis, utc_day
from tillhouse.operators.dedup import keep_max_per_key
from tillhouse.operators.frames import quoted
from tillhouse.plans.change_capture import reconcile_copy, row_versions
from tillhouse.plans.features import rebuild_features
from tillhouse.schemas import ORDER
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.inference import extend_schema, other_fields
from tillhouse.sources.messages import READABLE, parse_messages, unreadable_cause
from tillhouse.sources.raw_files import LINE, stream_lines
from tillhouse.storage import files
from tillhouse.storage.keyed import KeyedTable, Partitioning, PendingChange
from tillhouse.storage.tables import NAME_PREFIX, append_batch, read_table
from tillhouse.storage.upsert import get_last_upsert_token
from tillhouse.streaming.runtime import StreamRun

# Bronze tags each row with the load that last changed it, and stores inferred fields that have no column as JSON.
LOAD = "load_no"
OTHER_FIELDS = "other_fields"
ORDER_DATE = "order_date"

DAILY_CHANGES_SCHEMA = (
    f"{LOAD} int, {ORDER_DATE} date, added bigint, updated bigint, removed bigint, "
    "order_count bigint, amount_sum double"
)

_TIME_COLUMNS = ("created_at", "updated_at")
_RESERVED_NAMES = (
    LOAD,
    OTHER_FIELDS,
    ORDER_DATE,
    LINE,
    READABLE,
    "_greatest",
    "_age",
    "_right_order_id",
)

# High-water mark: the last completed load in bronze, and the last processed load in silver.
_PROGRESS_FILE = "_last_load.json"


@dataclass(frozen=True)
class LakePaths:
    """Storage paths for the lake layers."""

    raw: str
    bronze: str
    silver: str
    features: str
    quarantine: str

    @classmethod
    def under(cls, root: str, raw_path: str | None = None) -> "LakePaths":
        """Build the default directory layout under ``root``."""
        return cls(
            raw=raw_path or f"{root}/raw/orders",
            bronze=f"{root}/bronze/orders",
            silver=f"{root}/silver/orders",
            features=f"{root}/features/user_features",
            quarantine=f"{root}/quarantine",
        )


def ingest_bronze(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    quarantine_path: str,
    infer_schema: bool = False,
) -> DataFrame:
    """Upsert raw JSON Lines orders into bronze, keeping the latest version of each, and return the bronze table.

    Ingested files are checkpointed, so each run parses only new files. Lines that are malformed or have no
    order ID go to ``quarantine_path``. With ``infer_schema``, fields outside the order schema are added as new
    columns where possible and stored in ``other_fields`` otherwise. A column keeps its first inferred type, and
    values of another type become null.
    """
    is_rejected = F.isnull("order_id")
    rejection_reason = F.when(F.col(READABLE), "no_order_id").otherwise(
        unreadable_cause(LINE)
    )

    def open_table(schema: StructType = ORDER) -> KeyedTable:
        return KeyedTable.open(
            spark,
            bronze_path,
            schema,
            ["order_id"],
            Partitioning.by_day(ORDER_DATE, "created_at"),
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        schema = StructType(
            [
                field
                for field in open_table().schema
                if field.name not in (LOAD, OTHER_FIELDS)
            ]
        )
        extra_columns = [F.lit(batch_id + 1).alias(LOAD)]
        if infer_schema:
            schema = extend_schema(schema, lines, LINE, _RESERVED_NAMES)
            extra_columns.append(other_fields(schema, LINE).alias(OTHER_FIELDS))
        parsed = parse_messages(lines, schema, text=LINE).select(
            *map(quoted, schema.names),
            *extra_columns,
            READABLE,
            F.when(is_rejected, F.col(LINE)).alias(LINE),
        )
        with cached(parsed):
            quarantined = parsed.filter(is_rejected).select(
                F.col(LINE).alias("line"), rejection_reason.alias("cause")
            )
            append_batch(quarantined, batch_id, f"{quarantine_path}/raw_orders")
            orders = parsed.filter(~is_rejected).drop(READABLE, LINE)
            open_table(orders.schema).revise(
                orders, partial(_get_latest_versions, orders)
            ).store()
        files.write_json(spark, f"{bronze_path}/{_PROGRESS_FILE}", {LOAD: batch_id + 1})

    StreamRun(f"{bronze_path}/_loads").for_each_batch(
        stream_lines(spark, raw_path), process_batch
    ).awaitTermination()
    return open_table().read().drop(LOAD)


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Drop rows with a null order ID, trim the IDs and cast the amount to double."""
    return orders.filter(F.isnotnull("order_id")).withColumns(
        {
            "order_id": F.trim("order_id"),
            "user_id": F.trim("user_id"),
            "total_amount": F.col("total_amount").try_cast("double"),
        }
    )


def with_timestamps(orders: DataFrame) -> DataFrame:
    """Convert epoch milliseconds to timestamps. Compare versions first, as not every long is a valid timestamp."""
    return orders.withColumns({name: from_millis(name) for name in _TIME_COLUMNS})


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Return the latest normalized record for each order ID."""
    return with_timestamps(
        keep_max_per_key(normalize_orders(bronze), ["order_id"], ["updated_at"])
    )


def upsert_silver(
    spark: SparkSession,
    bronze_location: str,
    silver_path: str,
    quarantine_path: str,
    report_path: str | None = None,
) -> DataFrame:
    """Upsert the latest bronze orders into silver and return the silver table.

    A bronze table written by this pipeline is processed incrementally; any other table is read in full. Rows without
    an ID are quarantined. Rows with an out-of-range timestamp are copied to quarantine and kept in silver with that
    value set to null. If ``report_path`` is given, the load's daily changes (``DAILY_CHANGES_SCHEMA``) go there.
    """
    bronze_progress = (
        None
        if bronze_location.startswith(NAME_PREFIX)
        else files.read_json(spark, f"{bronze_location}/{_PROGRESS_FILE}")
    )
    # A different bronze table, or one modified outside of a load, is treated as a new source.
    source_id = (
        f"{files.qualify_path(spark, bronze_location)} {get_last_upsert_token(spark, bronze_location)}"
        if bronze_progress
        else bronze_location
    )
    last_processed_load = (
        files.read_json(spark, f"{silver_path}/{_PROGRESS_FILE}") or {}
    ).get(source_id, 0)
    latest_load, incoming = bronze_progress[LOAD] if bronze_progress else 0, read_table(
        spark, bronze_location
    )
    partitioning = Partitioning.by_day(ORDER_DATE, "unix_millis(created_at)")
    table = KeyedTable.open(
        spark,
        silver_path,
        clean_orders(incoming.drop(LOAD)).schema,
        ["order_id"],
        partitioning,
    )
    if bronze_progress and latest_load == last_processed_load:
        return table.read()

    versions = incoming
    if 0 < last_processed_load < latest_load:
        incoming = incoming.filter(F.col(LOAD) > last_processed_load)
        versions = _find_rows_by_trimmed_id(
            incoming, KeyedTable.find(spark, bronze_location)
        )

    def upsert() -> None:
        pending_change = table.revise(
            normalize_orders(incoming).select("order_id"),
            lambda _: clean_orders(versions.drop(LOAD)),
        )
        # Keep the first report for a load: a rerun would miss changes that have already been applied.
        if report_path and not (
            bronze_progress
            and files.exists(spark, f"{report_path}/{LOAD}={latest_load}/_SUCCESS")
        ):
            _summarize_daily_changes(pending_change).write.parquet(
                f"{report_path}/{LOAD}={latest_load}", "overwrite"
            )
        pending_change.store()

    quarantined = (
        incoming.drop(LOAD)
        .withColumn("quarantine_cause", _quarantine_reason())
        .filter(F.isnotnull("quarantine_cause"))
    )
    run_concurrently(
        spark,
        [
            upsert,
            partial(
                append_batch,
                quarantined,
                latest_load,
                f"{quarantine_path}/bronze_orders",
            ),
        ],
    )
    files.write_json(spark, f"{silver_path}/{_PROGRESS_FILE}", {source_id: latest_load})
    return table.read()


def run_lake(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Run the nightly bronze, silver and feature steps and return the user features."""
    ingest_bronze(spark, paths.raw, paths.bronze, paths.quarantine)
    upsert_silver(spark, paths.bronze, paths.silver, paths.quarantine)
    return rebuild_features(spark, paths.silver, paths.features)


def reconcile_silver(silver: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Return mismatches in any field between silver and the latest CDC order state, normalized in the same way."""
    latest_versions = keep_max_per_key(
        row_versions(order_changes, "order_id"), ["order_id"], ["lsn"]
    )
    return reconcile_copy(
        silver, with_timestamps(normalize_orders(latest_versions)), *ORDER.names
    )


def _get_latest_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest version of each order.

    An exact duplicate of a stored row keeps the stored load number, so its partition is not rewritten.
    """
    versions = (
        stored.unionByName(incoming, allowMissingColumns=True)
        .withColumn("_age", -F.col(LOAD))
        .drop(LOAD)
    )
    return keep_max_per_key(versions, ["order_id"], ["updated_at"]).withColumn(
        LOAD, -F.col("_age")
    )


def _find_rows_by_trimmed_id(incoming: DataFrame, bronze: KeyedTable) -> DataFrame:
    """Return all bronze rows matching ``incoming`` on trimmed order ID. Only IDs are read to find their partitions."""
    order_ids = incoming.select(F.trim("order_id").alias("_right_order_id"))

    def filter_by_order_id(df: DataFrame) -> DataFrame:
        return df.join(
            order_ids, F.trim("order_id") == F.col("_right_order_id"), "left_semi"
        )

    return filter_by_order_id(
        bronze.read(bronze.partitions_for(filter_by_order_id(bronze.read())))
    )


def _quarantine_reason() -> Column:
    out_of_range = [
        F.isnotnull(name) & from_millis(name).isNull() for name in _TIME_COLUMNS
    ]
    return F.when(F.isnull("order_id"), "no_order_id").when(
        out_of_range[0] | out_of_range[1], "time_out_of_range"
    )


def _summarize_daily_changes(pending_change: PendingChange) -> DataFrame:
    """Count added, updated and removed orders for each changed date, along with its totals after the upsert."""
    old_date = utc_day("before.created_at")
    new_date = utc_day("after.created_at")
    is_same_date = F.isnotnull("before") & old_date.eqNullSafe(new_date)
    upserts = pending_change.changes.select(
        new_date, F.when(is_same_date, "updated").otherwise("added"), F.lit(None)
    )
    removals = pending_change.changes.filter(
        F.isnotnull("before") & ~is_same_date
    ).select(old_date, F.lit("removed"), F.lit(None))
    final_rows = pending_change.rows.select(
        utc_day("created_at"), F.lit("present"), "total_amount"
    )
    return (
        final_rows.union(upserts)
        .union(removals)
        .toDF(ORDER_DATE, "fate", "amount")
        .groupBy(ORDER_DATE)
        .agg(
            *(
                F.count_if(F.col("fate") == change_type).alias(change_type)
                for change_type in ("added", "updated", "removed")
            ),
            F.count_if(F.col("fate") == "present").alias("order_count"),
            money.sum_amounts("amount").alias("amount_sum"),
        )
        .filter("added + updated + removed > 0")
    )
