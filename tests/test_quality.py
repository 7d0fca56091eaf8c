"""Test passing and failing cases for validation suites, contracts, record schemas, drift and the quality gate."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    DAY,
    HOUR,
    T0,
    assert_rows_equal,
    make_df,
    utc_from_millis,
    make_messages_df,
)
from tillhouse.quality.contracts import check_contract, check_freshness, load_contracts
from tillhouse.quality.drift import monitor_drift
from tillhouse.quality.gate import promote_batches
from tillhouse.quality.records import enforce_schemas
from tillhouse.quality.suites import (
    Rule,
    Suite,
    count_failures_by,
    load_suite,
    run_suite,
    validate,
)
from tillhouse.storage.tables import read_table

ORDER_SCHEMA = "order_id string, user_id string, total_amount double"
DIRTY_ORDERS = [
    ("a", "ann", 0.0),
    ("a", "", 100000.0),
    ("b", None, -0.01),
    (None, "bo", 100000.01),
    (None, "bo", None),
]


def test_orders_suite_counts_failing_rows_and_duplicate_values(spark):
    results_df = validate(
        make_df(spark, DIRTY_ORDERS, ORDER_SCHEMA), load_suite("orders")
    )
    assert_rows_equal(
        results_df.select(
            "rule_name",
            "row_count",
            "failing_rows",
            "repeated_values",
            "observed_min",
            "suite_passed",
        ),
        [
            ("order_id_not_null", 5, 2, None, None, False),
            ("order_id_unique", 5, 2, 1, None, False),
            ("user_id_not_null", 5, 1, None, None, False),
            ("total_amount_between", 5, 2, None, -0.01, False),
        ],
    )


def test_empty_dataset_passes_every_rule(spark):
    results_df = validate(make_df(spark, [], ORDER_SCHEMA), load_suite("orders"))
    assert_rows_equal(
        results_df.select("row_count", "failing_rows", "suite_passed"),
        [(0, 0, True)] * 4,
    )


def test_custom_suite_loads_from_file_and_persists_every_run(spark, tmp_path):
    (tmp_path / "own.toml").write_text(
        'cheap.rules = [{ column = "total_amount", check = "between", high = 5 }]'
    )
    suite = load_suite("cheap", f"{tmp_path}/own.toml")
    results_path = f"{tmp_path}/results"
    for rows, expected_failures in ((DIRTY_ORDERS, 2), (DIRTY_ORDERS[:1], 0)):
        results_df = run_suite(
            {"orders": make_df(spark, rows, ORDER_SCHEMA)}, suite, results_path
        )
        assert_rows_equal(
            results_df.select("suite_name", "failing_rows"),
            [("cheap", expected_failures)],
        )
    assert read_table(spark, results_path).select("run_at").distinct().count() == 2


def test_rule_rejects_unknown_check():
    with pytest.raises(ValueError, match="Unknown check"):
        Rule("order_id", "pretty")


def test_failure_counts_are_grouped_by_given_column(spark):
    failures_df = count_failures_by(
        make_df(spark, DIRTY_ORDERS, ORDER_SCHEMA),
        Suite("ids", (Rule("order_id", "unique"),)),
        "user_id",
    )
    assert_rows_equal(
        failures_df, [("order_id_unique", "ann", 1), ("order_id_unique", "", 1)]
    )


@pytest.mark.parametrize(
    ("domain", "schema", "failed"),
    [
        ("marketing", "user_id string, total_purchases smallint", []),
        ("marketing", "user_id bigint, total_purchases bigint", ["type"]),
        ("finance", "net_revenue double", ["present", "type", "not_null"]),
    ],
)
def test_contracts_validate_actual_schema(spark, domain, schema, failed):
    checks_df = check_contract(make_df(spark, [], schema), load_contracts()[domain])
    assert_rows_equal(
        checks_df.filter(~F.col("passed")).select("check_name"), zip(failed)
    )


def test_freshness_check_has_inclusive_limit_and_ignores_future_timestamps(spark):
    timestamps_by_domain = {
        "orders": make_df(
            spark, [(utc_from_millis(T0 - 26 * HOUR),), (None,)], "at timestamp"
        ),
        "finance": make_df(spark, [(T0 - 31 * HOUR,), (T0 + 1,)], "at bigint"),
        "marketing": make_df(spark, [], "at bigint"),
    }
    results_df = check_freshness(
        timestamps_by_domain, load_contracts(), utc_from_millis(T0)
    ).drop("newest_at")
    expected = [
        ("orders", 26.0, 26, True),
        ("finance", 31.0, 30, False),
        ("marketing", None, None, True),
    ]
    assert_rows_equal(results_df, [(*row, 0.5) for row in expected])


def test_drifted_and_out_of_range_days_get_one_alert_each(spark, tmp_path):
    daily_amounts = [[9.0, 11.0], [9.0, 11.0, -1.0], [20.0, 20.0]]
    rows = [
        (utc_from_millis(T0 + day * DAY), amount)
        for day, amounts in enumerate(daily_amounts)
        for amount in amounts
    ]
    for _ in range(2):
        results_df = monitor_drift(
            make_df(spark, rows, "created_at timestamp, total_amount double"),
            str(tmp_path),
        )
    assert_rows_equal(
        results_df.select("drift_score", "drifted"),
        [(None, False), (0.0, False), (10 * math.sqrt(2), True)],
    )

    alert_titles_df = read_table(spark, str(tmp_path)).select(
        "order_date", F.split("alert_text", r"\*")[1]
    )
    assert_rows_equal(
        alert_titles_df,
        [
            (date(2026, 1, 11), "ORDER_AMOUNT_OUT_OF_RANGE"),
            (date(2026, 1, 12), "ORDER_AMOUNT_DRIFT"),
        ],
    )


def test_quality_gate_publishes_idempotently_and_retracts_failing_batches(
    spark, tmp_path
):
    def run_gate(user):
        rows = [("a", "ann", 1.0, None), ("b", "bo", 1.0, 1), ("c", user, 1.0, 1)]
        batches_df = make_df(spark, rows, f"{ORDER_SCHEMA}, day int")
        results_df = promote_batches(
            batches_df,
            "day",
            load_suite("orders"),
            f"{tmp_path}/gold",
            f"{tmp_path}/verdicts",
        )
        return results_df.select("day", "promoted", "published_rows")

    assert_rows_equal(run_gate(user=None), [(None, True, 1), (1, False, 0)])
    assert_rows_equal(run_gate(user="cy"), [(None, True, 1), (1, True, 2)])
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/verdicts").select("day", "promoted"),
        [(None, True), (1, True)],
    )
    assert_rows_equal(run_gate(user=None), [(None, True, 1), (1, False, 0)])
    assert spark.read.parquet(f"{tmp_path}/gold").count() == 1


def test_schema_enforcement_parses_valid_messages_and_dead_letters_invalid_payloads(
    spark, tmp_path
):
    # The last three payloads are synthetic schema violations.
    payloads = [
        '{"id": "", "price": 3, "more": 1}',
        '{"id": "b"}',
        '{"id": 7, "price": "3"}',
        '{"id": null}',
        "{",
    ]
    schemas = {"prices": StructType.fromDDL("id string not null, price double")}
    rejected_df = enforce_schemas(
        {"prices": make_messages_df(spark, payloads)},
        f"{tmp_path}/ok",
        f"{tmp_path}/bad",
        schemas,
    )

    assert_rows_equal(
        read_table(spark, f"{tmp_path}/ok/prices"), [(0, "", 3.0), (1, "b", None)]
    )
    expected_errors = [
        (payloads[2], "wrong_type", "id"),
        (payloads[3], "missing", "id"),
        ("{", "unreadable", None),
    ]
    assert_rows_equal(
        rejected_df.select("payload", "problem", "field_name"), expected_errors
    )
