"""Tests for the data lake layers and database table replicas. The malformed lines are synthetic test data."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    DAY,
    T0,
    assert_rows_equal,
    list_data_files,
    delete_last_commit,
    make_df,
    utc_from_millis,
    make_messages_df,
    collect_rows,
)
from tillhouse.operators import frames
from tillhouse.plans import features
from tillhouse.plans.click_lake import run_click_lake
from tillhouse.plans.lake import (
    LakePaths,
    clean_orders,
    ingest_bronze,
    reconcile_silver,
    upsert_silver,
    run_lake,
)
from tillhouse.queries import ingestion, lake
from tillhouse.schemas import ORDER
from tillhouse.sources import inference
from tillhouse.storage import files
from tillhouse.storage.tables import read_table
from tillhouse.storage.upsert import upsert

CHANGE_SCHEMA = "lsn bigint, order_id string, op string, ts_ms bigint, row_after struct<user_id:string,total_amount:double>"


@pytest.fixture
def paths(tmp_path):
    lake_paths = LakePaths.under(str(tmp_path))
    Path(lake_paths.raw).mkdir(parents=True)
    return lake_paths


def write_raw_file(paths, filename, *records):
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    Path(paths.raw, filename).write_text("".join(f"{line}\n" for line in lines))


def make_order(order_id, amount, updated_at=T0, **extra_fields):
    return {
        "order_id": order_id,
        "user_id": "ann",
        "total_amount": amount,
        "updated_at": updated_at,
        **extra_fields,
    }


def test_bronze_quarantines_invalid_lines_and_ignores_stale_versions(spark, paths):
    write_raw_file(
        paths,
        "1.json",
        make_order("a", 2, T0 + 1),
        "{cut",
        "[]",
        "",
        {"user_id": "ann"},
    )
    ingest_bronze(spark, paths.raw, paths.bronze, paths.quarantine)
    delete_last_commit(f"{paths.bronze}/_loads")
    write_raw_file(paths, "0.json", make_order("a", 1), make_order("b", "3.50"))
    for _ in range(2):
        bronze_df = ingest_bronze(spark, paths.raw, paths.bronze, paths.quarantine)
        assert_rows_equal(
            bronze_df.select("order_id", "total_amount"), [("a", 2.0), ("b", 3.5)]
        )

    quarantined_df = read_table(spark, f"{paths.quarantine}/raw_orders").select(
        "line", "cause"
    )
    expected = [
        ("{cut", "not_json"),
        ("[]", "not_object"),
        ("", "empty"),
        ('{"user_id": "ann"}', "no_order_id"),
    ]
    assert_rows_equal(quarantined_df, expected)


def test_bronze_ingestion_writes_nothing_without_new_files(spark, paths):
    write_raw_file(paths, "1.json", make_order("a", 2))
    ingest_bronze(spark, paths.raw, paths.bronze, paths.quarantine)
    files_before = list_data_files(paths.bronze)
    ingest_bronze(spark, paths.raw, paths.bronze, paths.quarantine)
    assert list_data_files(paths.bronze) == files_before


def test_initial_run_handles_empty_input(spark, paths):
    assert run_lake(spark, paths).isEmpty()
    write_raw_file(paths, "1.json", make_order("a", 2))
    assert_rows_equal(
        run_lake(spark, paths).drop("features_updated_at"), [("ann", 1, 2.0, 2.0)]
    )


def test_schema_evolution_adds_columns_to_bronze_and_silver_with_stable_types(
    spark, paths
):
    for order in (
        make_order("a", 1),
        make_order("b", 1, gift=True),
        make_order("c", 1, gift="perhaps", key_bucket=1),
    ):
        write_raw_file(paths, f"{order['order_id']}.json", order)
        ingest_bronze(
            spark, paths.raw, paths.bronze, paths.quarantine, infer_schema=True
        )
        silver_df = upsert_silver(spark, paths.bronze, paths.silver, paths.quarantine)
    assert_rows_equal(
        silver_df.select("order_id", "gift"), [("a", None), ("b", True), ("c", None)]
    )


def test_schema_inference_preserves_fields_with_special_names_or_over_column_limit(
    spark, paths, monkeypatch
):
    monkeypatch.setattr(inference, "WIDEST_TABLE", len(ORDER) + 5)
    column_fields = {
        "gift-wrap": True,
        "_source": "app",
        "prénom": "Zoé",
        "a.b": 1,
        "`tick`": 2.5,
    }
    other_fields = {"": 1, "STATUS": "x", "load_no": 7, "zzz": [1, {"deep": None}]}
    for order_id in "ab":
        write_raw_file(
            paths,
            f"{order_id}.json",
            make_order(order_id, 1, **column_fields, **other_fields),
        )
        ingest_bronze(
            spark, paths.raw, paths.bronze, paths.quarantine, infer_schema=True
        )
        silver_df = upsert_silver(spark, paths.bronze, paths.silver, paths.quarantine)
    rows = silver_df.collect()
    assert [{name: row[name] for name in column_fields} for row in rows] == [
        column_fields
    ] * 2
    assert [json.loads(row.other_fields) for row in rows] == [other_fields] * 2


@pytest.mark.parametrize("task_bytes", [frames.TASK_BYTES, -1], ids=["small", "large"])
def test_incremental_run_rewrites_only_changed_date_partitions(
    spark, paths, monkeypatch, task_bytes
):
    monkeypatch.setattr(frames, "TASK_BYTES", task_bytes)
    unchanged_order = make_order("a", 1, created_at=T0)
    order_to_update = make_order("b", 2, created_at=T0 + DAY)
    write_raw_file(paths, "1.json", unchanged_order, order_to_update)
    run_lake(spark, paths)
    first_day_files = [
        file
        for file in list_data_files(paths.bronze) | list_data_files(paths.silver)
        if "2026-01-10" in str(file)
    ]

    new_orders = (
        make_order(f"new{i}", 1, created_at=T0 + 2 * DAY) for i in range(1_000)
    )
    write_raw_file(
        paths,
        "2.json",
        unchanged_order,
        make_order("b", 5, T0 + 1, created_at=T0 + 2 * DAY),
        *new_orders,
    )
    assert_rows_equal(
        run_lake(spark, paths).select("total_purchases", "lifetime_value"),
        [(1_002, 1_006.0)],
    )
    assert len(first_day_files) == 2 and all(file.exists() for file in first_day_files)
    assert_rows_equal(
        spark.read.parquet(paths.silver).filter("order_id = 'b'").select("order_date"),
        [(date(2026, 1, 12),)],
    )


def test_bronze_upsert_propagates_to_silver(spark, paths):
    write_raw_file(paths, "1.json", make_order("a", 1))
    run_lake(spark, paths)
    correction_df = make_df(spark, [("a", 7.0)], "order_id string, total_amount double")
    upsert(correction_df, paths.bronze, "t.order_id = s.order_id")
    assert_rows_equal(
        run_lake(spark, paths).select("user_id", "lifetime_value"), [("ann", 7.0)]
    )


def test_silver_matches_bronze_when_trimming_reverses_tie_break(spark, paths):
    for user_id in (" bo", "ann"):
        write_raw_file(
            paths, f"{user_id.strip()}.json", make_order("a", 1, user_id=user_id)
        )
        features_df = run_lake(spark, paths)
    assert_rows_equal(features_df.select("user_id"), [("ann",)])


def test_silver_keeps_latest_version_despite_wrong_timestamp_unit(spark, paths):
    versions = [("a", T0), ("a", T0 * 10**3), ("b", T0), ("b", T0 * 10**6)]
    rows = [
        (order_id, "ann", float(ts > T0), None, None, None, ts, ts)
        for order_id, ts in versions
    ]
    make_df(spark, rows, ORDER).write.parquet(paths.bronze)
    silver_df = upsert_silver(spark, paths.bronze, paths.silver, paths.quarantine)
    assert_rows_equal(
        silver_df.selectExpr("total_amount", "unix_millis(updated_at)"),
        [(1.0, T0 * 10**3), (1.0, None)],
    )
    quarantined_df = read_table(spark, f"{paths.quarantine}/bronze_orders")
    assert_rows_equal(
        quarantined_df.select("order_id", "quarantine_cause"),
        [("b", "time_out_of_range")],
    )


def test_click_lake_replay_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path
):
    def run_load(first_offset, *events):
        fields = dict.fromkeys(
            ("session_id", "event_type", "ip_address", "device_type"), "x"
        )
        payloads = [
            {"event_id": event_id, "timestamp": ts, **fields} for event_id, ts in events
        ]
        make_messages_df(spark, [*payloads, "{"], first_offset).write.parquet(
            f"{tmp_path}/raw", "append"
        )
        return run_click_lake(spark, f"{tmp_path}/raw", str(tmp_path)).select(
            "event_id", "log_offset", "deliveries"
        )

    run_load(10, ("a", T0), ("b", T0 + DAY))
    first_day_file = min(list_data_files(tmp_path / "silver"))
    checkpoint_path = tmp_path / "silver/web_events/_last_load.json"
    checkpoint_before_crash = checkpoint_path.read_text()
    run_load(0, (" b", T0 + 2 * DAY))
    files.write_text(spark, str(checkpoint_path), checkpoint_before_crash)
    assert_rows_equal(run_load(20, ("b", T0 + 3 * DAY)), [("a", 10, 1), ("b", 0, 3)])
    assert (
        first_day_file.exists()
        and read_table(spark, f"{tmp_path}/quarantine/web_events").count() == 3
    )


def test_evolved_bronze_schema_includes_every_log_field(spark, data_dir):
    column_stats = {
        row.column_name: row
        for row in lake.bronze_schema_evolution(spark, data_dir).collect()
    }
    inferred_fields = (
        ingestion.raw_schema_inference(spark, data_dir)
        .filter("topic = 'orders'")
        .collect()
    )
    assert (
        set(column_stats) - {"other_fields"}
        == {field.field_name.lower() for field in inferred_fields}
        > set(ORDER.names)
    )

    fixed_schema_df = lake.bronze_ingestion(spark, data_dir)
    for (name, dtype), values in zip(
        fixed_schema_df.dtypes, zip(*collect_rows(fixed_schema_df))
    ):
        assert column_stats[name] == (name, dtype, len(values) - values.count(None))


def test_rerun_recovers_from_interruption_after_bronze(spark, paths):
    write_raw_file(paths, "1.json", make_order("a", 10), make_order("b", 20))
    run_lake(spark, paths)
    write_raw_file(paths, "2.json", make_order(" a ", 40, T0 + 1, user_id=" bo"))
    ingest_bronze(spark, paths.raw, paths.bronze, paths.quarantine)

    features_df = run_lake(spark, paths)
    assert_rows_equal(
        features_df.drop("features_updated_at"),
        [("ann", 1, 20.0, 20.0), ("bo", 1, 40.0, 40.0)],
    )
    assert features_df.select("features_updated_at").distinct().count() == 1


def test_silver_removes_duplicates_and_casts_invalid_amount_to_null(spark):
    bronze_df = make_df(
        spark,
        [
            ("a", "ann", "100.0", T0, T0),
            ("a", "ann", "100.0", T0, T0),
            ("b", " bo\t ", "n/a", T0 + 123, None),
        ],
        "order_id string, user_id string, total_amount string, created_at bigint, updated_at bigint",
    )
    expected = [
        ("a", "ann", 100.0, utc_from_millis(T0), utc_from_millis(T0)),
        ("b", "bo\t", None, utc_from_millis(T0 + 123), None),
    ]
    assert_rows_equal(clean_orders(bronze_df), expected)


def test_silver_quarantines_rows_with_null_order_id(spark, paths):
    null_id_row = (None, "ann", 1.0, None, None, None, T0, T0)
    make_df(spark, [null_id_row, ("  ", *null_id_row[1:])], ORDER).write.parquet(
        paths.bronze
    )
    assert_rows_equal(
        upsert_silver(spark, paths.bronze, paths.silver, paths.quarantine).select(
            "order_id"
        ),
        [("",)],
    )
    assert_rows_equal(
        read_table(spark, f"{paths.quarantine}/bronze_orders").drop("batch_id"),
        [(*null_id_row, "no_order_id")],
    )


def test_recency_counts_calendar_days(spark):
    rows = [
        ("ann", 5.0, utc_from_millis(T0 - 1)),
        ("ann", 7.0, utc_from_millis(T0)),
        ("bo", None, None),
    ]
    orders_df = make_df(
        spark, rows, "user_id string, total_amount double, created_at timestamp"
    )
    profiles_df = features.rfm_profile(orders_df, date(2026, 1, 10))
    assert_rows_equal(
        profiles_df,
        [("ann", utc_from_millis(T0 - 1), 1, 1, 5.0), ("bo", None, None, 1, None)],
    )


def test_reconciliation_ignores_padding_and_detects_timestamp_mismatch(spark):
    row = (" ann", 1.0, "created", "card", "here", T0, T0)
    raw_rows = [
        (" same", *row),
        ("late", *row[:-1], T0 + 9 * DAY),
        ("gone", *row),
        ("stray", *row),
    ]
    cdc_rows = [
        (" same", "c", row),
        ("late", "c", row),
        ("gone", "d", None),
        ("lost", "c", row),
    ]
    changes_df = make_df(
        spark,
        cdc_rows,
        f"order_id string, op string, row_after {ORDER[1:].simpleString()}",
    )
    issues_df = reconcile_silver(
        clean_orders(make_df(spark, raw_rows, ORDER)),
        changes_df.selectExpr("*", "1L AS lsn"),
    )
    expected = [
        ("late", "differs", "updated_at"),
        ("gone", "deleted", None),
        ("stray", "unknown", None),
    ]
    assert_rows_equal(issues_df.drop("lsn"), [*expected, ("lost", "missing", None)])
