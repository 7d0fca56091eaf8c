"""Test that sketch-based queries match the exact results within their error bounds."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import DAY, T0, connect_duckdb
from tillhouse.queries import analytics, load_sql, quality, streams


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write synthetic tables whose daily cardinality is too high for any of the sketches to be exact."""
    data_dir = tmp_path_factory.mktemp("crowded")
    row_id = F.col("id")
    base_df = spark.range(300_000).withColumn("time", T0 + row_id % 3 * DAY)
    bucket = F.pmod(F.hash(row_id), F.lit(1000))
    product_id = (
        F.when(bucket < 21, "often")
        .when(bucket < 30, "seldom")
        .otherwise((row_id % 50_021).cast("string"))
    )
    base_df.select(
        row_id.cast("string").alias("session_id"),
        (row_id % 70_001).cast("string").alias("user_id"),
        F.lit("add_to_cart").alias("event_type"),
        product_id.alias("product_id"),
        F.lit("toys").alias("category"),
        F.col("time").alias("timestamp_ms"),
        F.lit("mobile").alias("device_type"),
    ).write.parquet(f"{data_dir}/raw_web_events.parquet")
    base_df.select(
        row_id.cast("string").alias("order_id"),
        F.lit("ann").alias("user_id"),
        (F.pmod(F.hash(row_id), F.lit(1_000_000)) / 100).alias("total_amount"),
        *(
            F.lit("any").alias(name)
            for name in ("status", "payment_method", "shipping_address")
        ),
        F.col("time").alias("created_at"),
        F.col("time").alias("updated_at"),
    ).write.parquet(f"{data_dir}/raw_orders.parquet")
    return str(data_dir)


@pytest.fixture(params=["odd", "sample", "crowded"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_dir")


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_sessions(spark, tables):
    exact = connect_duckdb(tables).sql(
        """SELECT epoch_ms(timestamp_ms)::DATE, device_type, count(*), count(DISTINCT session_id),
               count(DISTINCT user_id)
           FROM raw_web_events GROUP BY ALL"""
    )
    approx_rows = sorted(streams.approx_active_sessions(spark, tables).collect())
    for row, exact_row in zip(approx_rows, sorted(exact.fetchall()), strict=True):
        assert row[:3] == exact_row[:3]
        assert close(row.approx_sessions, exact_row[3]) and close(
            row.approx_users, exact_row[4]
        )


def test_audience_reach(spark, tables):
    exact = connect_duckdb(tables).sql("""WITH seen AS (
               SELECT DISTINCT category, epoch_ms(timestamp_ms)::DATE AS day, user_id FROM raw_web_events
               WHERE user_id IS NOT NULL
           )
           SELECT d.category, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT user_id)
           FROM (SELECT DISTINCT category, day FROM seen) d
           JOIN seen s ON s.category = d.category AND s.day BETWEEN d.day - 6 AND d.day
           GROUP BY ALL""")
    approx_rows = sorted(analytics.approx_audience_reach(spark, tables).collect())
    for row, exact_row in zip(approx_rows, sorted(exact.fetchall()), strict=True):
        assert row[:2] == exact_row[:2]
        assert close(row.approx_daily_users, exact_row[2]) and close(
            row.approx_weekly_users, exact_row[3]
        )


def test_popular_products(spark, tables):
    exact = connect_duckdb(tables).sql(
        """SELECT epoch_ms(timestamp_ms)::DATE AS day, product_id, count(*), sum(count(*)) OVER (PARTITION BY day)
           FROM raw_web_events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY 1, 2"""
    )
    approx_rows = streams.approx_popular_products(spark, tables).collect()
    rows_by_key = {row[:2]: row for row in approx_rows}
    assert len(rows_by_key) == len(approx_rows) > 0
    for day, product_id, count, total in exact.fetchall():
        row = rows_by_key.pop((day, product_id), None)
        if row is None:
            assert count < 0.02 * total
        else:
            assert count >= 0.01 * total and row.day_total == total
            assert abs(row.approx_cart_adds - count) <= 0.005 * total
    assert not rows_by_key


def test_amount_quantiles(spark, tables):
    exact = connect_duckdb(tables).sql(
        f"""WITH {load_sql("shared/current_orders")}
            SELECT order_date, list(total_amount) FROM current_orders
            WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL ORDER BY 1"""
    )
    approx_rows = sorted(quality.approx_amount_quantiles(spark, tables).collect())
    for row, (day, amounts) in zip(approx_rows, exact.fetchall(), strict=True):
        assert (row.order_date, row.order_count) == (day, len(amounts))
        assert (
            min(amounts)
            == row.min_amount
            <= row.p50
            <= row.p90
            <= row.p99
            <= row.max_amount
            == max(amounts)
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / len(amounts)
                <= quantile + 0.005
            )
            assert (
                sum(amount <= estimate for amount in amounts) / len(amounts)
                >= quantile - 0.005
            )
