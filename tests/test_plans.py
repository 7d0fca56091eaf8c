"""Tests for query plan and Spark session properties that matter on a cluster."""

import re

import pytest
from pyspark.sql import SparkSession

from tests.helpers import assert_rows_equal, get_query_plan
from tillhouse import session
from tillhouse.queries import analytics, ingestion, lake, quality, recommendations
from tillhouse.queries.shop import Shop
from tillhouse.streaming import rules


@pytest.mark.parametrize(
    ("rule", "topic"),
    [
        (rules.high_value_alerts, "order_log"),
        (rules.stock_deductions, "web_event_log"),
        (rules.session_signals, "web_event_log"),
    ],
)
def test_message_rules_parse_once_in_the_jvm_and_do_not_shuffle(
    spark, odd_dir, rule, topic
):
    plan = get_query_plan(rule(Shop(spark, odd_dir).table(topic)))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json(StructField(flaw") == 1
    assert "ReadSchema: struct<payload:string>" in plan


def test_interaction_matrix_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_query_plan(recommendations.interaction_matrix(spark, odd_dir))
    assert re.search(r"PushedFilters: .*In\(event_type", plan)
    assert "ip_address" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        analytics.conversion_funnel,
        analytics.session_conversion_attribution,
        analytics.rolling_zscore,
        analytics.net_revenue_after_refunds,
        ingestion.order_items_reconciliation,
        lake.point_in_time_features,
        quality.validate_contracts,
        recommendations.recommend_fallback,
    ],
)
def test_large_inputs_avoid_broadcast_and_cartesian_joins(spark, odd_dir, query):
    assert not re.search("Broadcast|Cartesian", get_query_plan(query(spark, odd_dir)))


def test_materialized_df_survives_source_overwrite_and_cache_clear(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/source")
    materialized_df = session.materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(0).write.mode("overwrite").parquet(f"{tmp_path}/source")
    spark.catalog.clearCache()
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert (
        session.shared_folder(spark)
        in session.create_scratch_folder(spark)
        != session.create_scratch_folder(spark)
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(
    spark: SparkSession, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)
