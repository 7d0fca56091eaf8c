"""Tests for warehouse publishing behavior beyond each model's row contents."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, assert_rows_equal, utc_from_millis, collect_rows
from tillhouse.plans import models
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.suites import load_suite, validate
from tillhouse.queries import warehouse
from tillhouse.queries.shop import Shop


def test_run_publishes_three_views_and_three_tables_idempotently(
    spark, odd_dir, tmp_path
):
    target = Warehouse.open(
        spark, str(tmp_path), staging=" team_staging ", marts="team_marts"
    )
    source_paths = [
        f"{odd_dir}/raw_{name}.parquet" for name in ("orders", "payments", "web_events")
    ]
    report = collect_rows(target.run(*source_paths))
    assert_rows_equal(target.run(*source_paths), report)
    assert not all(passed for *_, passed in report)

    def get_table_types(schema):
        return {
            table.name: table.tableType
            for table in spark.catalog.listTables(schema)
            if not table.isTemporary
        }

    assert get_table_types("team_staging") == dict.fromkeys(
        ["stg_orders", "stg_payments", "stg_web_events"], "VIEW"
    )
    assert get_table_types("team_marts") == dict.fromkeys(
        ["mart_orders", "mart_revenue", "mart_campaigns"], "EXTERNAL"
    )


def test_relative_root_resolves_against_working_directory(spark, tmp_path):
    marts = Warehouse.open(
        spark, os.path.relpath(tmp_path), "near_staging", "near_marts"
    ).marts
    marts.replace_table("numbers", spark.range(3))
    assert spark.read.parquet(f"{tmp_path}/near_marts/numbers").count() == 3


def test_revenue_is_sorted_by_date_desc_nulls_last(spark, odd_dir):
    *dates, last_date = [
        row.revenue_date for row in warehouse.mart_revenue(spark, odd_dir).collect()
    ]
    assert dates == sorted(dates, reverse=True) and last_date is None


def test_weighted_mart_matches_full_mart_totals_and_validation_results(spark, odd_dir):
    staged_dfs = [
        Shop(spark, odd_dir).staged(name) for name in ("raw_orders", "raw_payments")
    ]
    full_df = models.orders_mart(*staged_dfs)
    weighted_df = models.weighted_orders_mart(*staged_dfs)
    assert_rows_equal(models.revenue_mart(weighted_df), models.revenue_mart(full_df))
    assert_rows_equal(
        validate(weighted_df, load_suite("orders")),
        validate(full_df, load_suite("orders")),
    )


@pytest.mark.usefixtures("as_if_large")
def test_revenue_avoids_join_explosion_for_hot_key_in_both_tables(spark):
    row_count = 200_000
    keys_df = spark.range(row_count).select(F.lit("a").alias("order_id"))
    order = {
        "user_id": "ann",
        "total_amount": 2.0,
        "order_status": "completed",
        "created_at": utc_from_millis(T0),
    }
    orders_df = keys_df.withColumns(
        {name: F.lit(value) for name, value in order.items()}
    )
    payments_df = keys_df.withColumns(
        {"amount_paid": F.lit(1.0), "payment_status": F.lit("succeeded")}
    )
    revenue_df = models.revenue_mart(
        models.weighted_orders_mart(orders_df, payments_df)
    )
    assert_rows_equal(
        revenue_df, [(date(2026, 1, 10), 1, 1.0 * row_count**2, 2.0 * row_count**2)]
    )
