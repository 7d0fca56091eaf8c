"""Test upserts, table replacement, topic storage and reading tables by name."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    DAY,
    HOUR,
    T0,
    assert_rows_equal,
    list_data_files,
    make_df,
    utc_from_millis,
    get_query_plan,
)
from tillhouse.operators.merge import merge_rows
from tillhouse.schemas import MESSAGE
from tillhouse.sources.topics import read_topic
from tillhouse.storage import topic_policies
from tillhouse.storage.catalog import Schema
from tillhouse.storage.folders import repartition_for_write
from tillhouse.storage.keyed import KeyedTable, Partitioning
from tillhouse.storage.tables import read_table, replace_table
from tillhouse.storage.upsert import AmbiguousUpsertError, upsert, upsert_if_unambiguous
from tillhouse.streaming.runtime import StreamRun
from tillhouse.streaming.sinks import append_to_folder

ORDER_SCHEMA = "id string, status string, amount double"
EXISTING_ROWS = [
    ("a", "new", 1.0),
    ("a", "old", 2.0),
    ("b", "new", 3.0),
    (None, "new", 4.0),
]

parametrize_merge_conditions = pytest.mark.parametrize(
    "on", [["id"], "t.id = s.id"], ids=["keys", "condition"]
)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def orders(spark):
    return lambda *rows: make_df(spark, rows, ORDER_SCHEMA)


@parametrize_merge_conditions
def test_upsert_creates_replaces_inserts_and_never_deletes(orders, path, on):
    assert_rows_equal(upsert(orders(*EXISTING_ROWS), path, on), EXISTING_ROWS)
    assert_rows_equal(upsert(orders(), path, on), EXISTING_ROWS)
    source_rows = [("a", "paid", None), ("c", "new", 5.0), (None, "new", 4.0)]
    assert_rows_equal(
        upsert(orders(*source_rows), path, on),
        [source_rows[0], *source_rows, *EXISTING_ROWS[2:]],
    )


@parametrize_merge_conditions
def test_upsert_updates_only_listed_columns(orders, path, on):
    upsert(orders(*EXISTING_ROWS), path, on)
    merged = upsert(
        orders(("b", "paid", 10.0), ("c", "paid", 5.0)),
        path,
        on,
        {"amount": "t.amount + s.amount"},
    )
    assert_rows_equal(
        merged,
        [*EXISTING_ROWS[:2], ("b", "new", 13.0), EXISTING_ROWS[3], ("c", "paid", 5.0)],
    )


@parametrize_merge_conditions
def test_ambiguous_upsert_is_rejected(spark, orders, path, on):
    upsert(orders(*EXISTING_ROWS), path, on)
    with pytest.raises(AmbiguousUpsertError):
        upsert(
            orders(("b", "paid", 1.0), ("b", "paid", 1.0), ("c", "new", 1.0)), path, on
        )
    assert_rows_equal(read_table(spark, path), EXISTING_ROWS)


def test_upsert_reports_conflicts_and_aborts_only_on_ambiguous_matches(
    spark, orders, path
):
    upsert(orders(*EXISTING_ROWS), path, ["id"])
    ambiguous_matches = [("a", "x", 1.0), ("a", "y", 1.0)]
    duplicate_inserts = [("c", None, 1.0)] * 2

    report = upsert_if_unambiguous(
        orders(*ambiguous_matches, *duplicate_inserts), path, ["id"], f"{path}_report"
    )
    assert_rows_equal(
        report, [("a", "ambiguous_match", 2, 2, 2), ("c", "duplicate_insert", 2, 1, 0)]
    )
    assert_rows_equal(read_table(spark, path), EXISTING_ROWS)
    upsert_if_unambiguous(orders(*duplicate_inserts), path, ["id"], f"{path}_report")
    assert_rows_equal(read_table(spark, path), EXISTING_ROWS + duplicate_inserts)


def test_failed_upsert_leaves_table_unchanged(spark, orders, path):
    upsert(orders(*EXISTING_ROWS), path, ["id"])
    with pytest.raises(Exception, match="out of luck"):
        upsert(
            orders(("b", "paid", 1.0)),
            path,
            ["id"],
            {"status": "raise_error('out of luck')"},
        )
    assert_rows_equal(read_table(spark, path), EXISTING_ROWS)


@pytest.mark.parametrize(
    ("updates", "message"),
    [({"id": "s.status"}, "cannot change"), ({"x": "1"}, "no column")],
)
def test_upsert_validates_update_columns(orders, path, updates, message):
    with pytest.raises(ValueError, match=message):
        upsert(orders(*EXISTING_ROWS), path, ["id"], updates)


def test_upsert_rewrites_only_affected_bucket(orders, path):
    upsert(orders(*((str(i), "new", 1.0) for i in range(100))), path, ["id"])
    files_before = list_data_files(path)
    upsert(orders(("7", "paid", 1.0)), path, ["id"])
    assert (
        len({file.parent for file in files_before})
        > 1
        == len({file.parent for file in files_before ^ list_data_files(path)})
    )


def test_keyed_table_is_plain_parquet_and_supports_schema_evolution(
    spark, orders, path
):
    upsert(orders(), path, ["id"])
    assert spark.read.parquet(path).isEmpty()
    upsert(orders(EXISTING_ROWS[0]), path, ["id"])
    evolved_df = upsert(
        orders(EXISTING_ROWS[2]).withColumn("gift", F.lit(True)), path, ["id"]
    )
    assert_rows_equal(
        evolved_df, [(*EXISTING_ROWS[0], None), (*EXISTING_ROWS[2], True)]
    )


def test_keyed_table_rejects_unmanaged_files_and_mismatched_keys(spark, orders, path):
    schema = StructType.fromDDL(ORDER_SCHEMA)
    orders(*EXISTING_ROWS).write.parquet(f"{path}_plain")
    with pytest.raises(ValueError, match="do not belong"):
        KeyedTable.open(spark, f"{path}_plain", schema, ["id"])
    KeyedTable.open(spark, path, schema, ["id"])
    with pytest.raises(ValueError, match="key"):
        KeyedTable.open(spark, path, schema, ["status"])


@parametrize_merge_conditions
def test_upsert_moves_row_between_day_partitions(spark, path, on):
    def make_source_df(*rows):
        return make_df(spark, rows, "id string, at bigint")

    initial_rows = [("a", T0), ("b", T0 + DAY), ("c", T0 + 2 * DAY)]
    KeyedTable.open(
        spark, path, make_source_df().schema, ["id"], Partitioning.by_day("day", "at")
    ).put(make_source_df(*initial_rows))
    unaffected_file = max(list_data_files(path))
    assert_rows_equal(
        upsert(make_source_df(("a", T0 + DAY), ("d", None)), path, on),
        [("a", T0 + DAY), *initial_rows[1:], ("d", None)],
    )
    assert unaffected_file in list_data_files(path)


def test_table_created_with_merge_condition_is_bucketed_and_accepts_upsert_by_key(
    orders, path
):
    initial_rows = [(str(i), "new", 1.0) for i in range(100)]
    upsert(orders(*initial_rows), path, "t.id = s.id")
    assert len({file.parent for file in list_data_files(path)}) > 1
    assert_rows_equal(
        upsert(orders(("0", "paid", 2.0)), path, ["id"]),
        [("0", "paid", 2.0), *initial_rows[1:]],
    )


@pytest.mark.usefixtures("as_if_large")
def test_null_keys_do_not_cause_partition_skew(spark):
    source = spark.range(3_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id"
    )
    merged = merge_rows(spark.range(100), source, ["id"])
    assert (
        merged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400
    )


def test_failed_rebuild_preserves_published_rows(spark, orders, path):
    schema = Schema.open(spark, "rebuilt", f"{path}_warehouse")
    for publish in (
        partial(replace_table, path=path),
        partial(schema.replace_table, "orders"),
    ):
        publish(orders(*EXISTING_ROWS[:2]))
        assert_rows_equal(publish(orders(*EXISTING_ROWS[2:])), EXISTING_ROWS[2:])
        with pytest.raises(Exception, match="out of luck"):
            publish(
                spark.range(1).select(
                    F.raise_error(F.lit("out of luck")).cast("string").alias("id")
                )
            )
    for location in (path, "table:rebuilt.orders"):
        assert_rows_equal(read_table(spark, location), EXISTING_ROWS[2:])


def test_compaction_keeps_latest_message_per_key_and_applies_tombstones(spark, path):
    messages = [
        (1, "a", "old"),
        (2, "a", "{"),
        (3, "b", "x"),
        (4, "b", None),
        (5, "c", None),
        (6, "c", ""),
        (7, None, "y"),
    ]
    topic = make_df(
        spark,
        [
            (offset, utc_from_millis(T0), key, payload)
            for offset, key, payload in messages
        ],
        MESSAGE,
    )
    compacted = topic_policies.compact_topic(topic, path, f"{path}_keyless")
    assert_rows_equal(compacted.select("log_offset"), [(2,), (6,)])
    assert_rows_equal(topic_policies.compact(compacted), compacted)
    assert_rows_equal(read_table(spark, f"{path}_keyless").select("log_offset"), [(7,)])


def test_retention_purges_payloads_before_exact_cutoff_and_preserves_later_partitions(
    spark, path
):
    cutoff = utc_from_millis(T0 + 2 * HOUR)
    as_of = utc_from_millis(T0 + 2 * HOUR + 3 * DAY)
    arrival_times = [
        utc_from_millis(T0 - DAY),
        cutoff - timedelta(microseconds=1),
        cutoff,
        utc_from_millis(T0 + 9 * DAY),
    ]
    messages = [
        (offset, arrival_time, None, str(offset))
        for offset, arrival_time in enumerate(arrival_times)
    ]
    topic_policies.append_to_topic(make_df(spark, messages, MESSAGE), path)
    latest_file = max(list_data_files(path))

    assert (
        topic_policies.enforce_retention(
            spark, path, topic_policies.KEEP_FOREVER, as_of
        ).count()
        == 4
    )
    for _ in range(2):
        assert_rows_equal(
            topic_policies.enforce_retention(spark, path, 3, as_of).select(
                "log_offset"
            ),
            [(2,), (3,)],
        )
    assert_rows_equal(spark.read.parquet(path).select("payload"), [("2",), ("3",)])
    assert latest_file in list_data_files(path)


@pytest.mark.parametrize("by_day", [True, False], ids=["by_day", "flat"])
def test_retention_prunes_any_layout_without_redelivering_messages(spark, path, by_day):
    topic = f"{path} with 100% odd name"

    def publish(*messages):
        df = make_df(
            spark,
            [
                (offset, utc_from_millis(timestamp_ms), None, "")
                for offset, timestamp_ms in messages
            ],
            MESSAGE,
        ).coalesce(1)
        (
            topic_policies.append_to_topic(df, topic)
            if by_day
            else df.write.parquet(topic, "append")
        )

    def consume(name):
        append_to_folder(
            read_topic(spark, topic), f"{path}_{name}", StreamRun(f"{path}_{name}_run")
        ).awaitTermination()
        return read_table(spark, f"{path}_{name}").select("log_offset")

    publish((0, T0 - DAY))
    publish((1, T0 + HOUR), (2, T0 + 3 * HOUR))
    consume("resumed")
    topic_policies.enforce_retention(
        spark, topic, 1, utc_from_millis(T0 + DAY + 2 * HOUR)
    )
    publish((3, T0 + 4 * HOUR))
    assert_rows_equal(spark.read.parquet(topic).select("log_offset"), [(2,), (3,)])
    assert_rows_equal(consume("new"), [(2,), (3,)])
    assert_rows_equal(consume("resumed"), zip(range(4)))


def test_tables_of_any_format_are_read_by_name(spark, orders, path):
    orders(*EXISTING_ROWS).write.saveAsTable("orc_orders", "orc", path=path)
    assert_rows_equal(read_table(spark, "table:orc_orders"), EXISTING_ROWS)
    assert_rows_equal(read_table(spark, f"table:orc.`{path}`"), EXISTING_ROWS)


def test_repartition_parallelizes_small_writes_and_rebalances_large_writes(spark):
    def make_repartitioned_df(row_count):
        return repartition_for_write(
            spark.range(row_count).selectExpr("id % 40 AS day"), "day"
        )

    assignments = (
        make_repartitioned_df(400)
        .select("day", F.spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert (
        len(assignments) == 40
        and len({assignment.task for assignment in assignments}) > 1
    )
    assert "REBALANCE" in get_query_plan(make_repartitioned_df(10**10))
