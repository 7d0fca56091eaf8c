"""Compare each query expressible in plain SQL with its reference SQL on sample, edge-case and skewed data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, connect_duckdb
from tests.skewed_shop import write_skewed_shop
from tillhouse.operators import joins
from tillhouse.queries import list_sql_queries, load_sql, warehouse
from tillhouse.queries.catalogue import all_queries

# Processing timestamps and free-form text that the reference SQL cannot reproduce.
NONDETERMINISTIC_COLUMNS = ("features_updated_at", "rejected_at", "error_message")

SKEW_AWARE_QUERIES = (
    "conversion_funnel",
    "mart_orders",
    "mart_revenue",
    "order_version_history",
    "oversold_cart_adds",
    "point_in_time_features",
    "rolling_zscore",
    "session_conversion_attribution",
)


def compare(spark, data_dir, name):
    result_df = all_queries()[name](spark, data_dir)
    assert_matches_sql(
        result_df.drop(*NONDETERMINISTIC_COLUMNS),
        connect_duckdb(data_dir),
        load_sql(name),
    )
    for column in set(NONDETERMINISTIC_COLUMNS) & set(result_df.columns):
        assert result_df.filter(result_df[column].isNull()).isEmpty()


@pytest.fixture(scope="class")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently. Queries that publish the same marts run serially."""
    selected_names = sorted(
        {
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is request.cls
        }
    )
    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        pools = {
            name: serial_pool if hasattr(warehouse, name) else parallel_pool
            for name in selected_names
        }
        yield {
            name: pool.submit(compare, spark.newSession(), data_dir, name)
            for name, pool in pools.items()
        }


class TestEveryQuery:
    @pytest.mark.parametrize("name", list_sql_queries())
    def test_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.fixture(scope="module")
def skewed_dir(sample_dir, tmp_path_factory):
    return write_skewed_shop(sample_dir, str(tmp_path_factory.mktemp("skewed_shop")))


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_splitting_hot_keys_preserves_results(
    spark, skewed_dir, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 120)
    compare(spark, skewed_dir, name)
