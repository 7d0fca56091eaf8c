"""Test the CLI commands end to end, as a scheduler would invoke them."""

import shlex
from pathlib import Path

import pytest

from tests.helpers import assert_matches_sql, assert_rows_equal, connect_duckdb
from tillhouse import commands
from tillhouse.queries import load_sql
from tillhouse.queries.catalogue import all_queries
from tillhouse.recommend.registry import ModelRegistry
from tillhouse.storage import topic_policies
from tillhouse.storage.tables import read_table


@pytest.fixture
def call(spark, odd_dir, tmp_path, monkeypatch):
    """Return a function that runs a CLI command on the test Spark session.

    ``IN/name`` expands to the path of an edge-case table, and ``OUT`` to the test's temporary directory.
    """
    monkeypatch.setattr(commands, "build_session", lambda name: spark)

    def expand_placeholders(arg):
        return (
            arg.replace("IN/", f"{odd_dir}/") + ".parquet"
            if "IN/" in arg
            else arg.replace("OUT", str(tmp_path))
        )

    return lambda line: commands.main(list(map(expand_placeholders, shlex.split(line))))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_table(spark, f"{tmp_path}/{name}")


@pytest.fixture
def assert_result(odd_dir):
    return lambda df, query_name: assert_matches_sql(
        df, connect_duckdb(odd_dir), load_sql(query_name)
    )


def test_help_lists_jobs_and_missing_option_is_rejected(call, capsys):
    with pytest.raises(SystemExit, match="0"):
        call("--help")
    assert "fraud-alerts" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        call("silver --bronze somewhere")


def test_lake_layers_run_individually_or_as_pipeline(
    spark, call, stored, assert_result, odd_dir, tmp_path
):
    spark.read.parquet(f"{odd_dir}/order_log.parquet").select("payload").write.text(
        f"{tmp_path}/raw"
    )
    assert call("bronze --raw OUT/raw --bronze OUT/bronze --quarantine OUT/bad") == 0
    assert (
        call("silver --bronze OUT/bronze --silver OUT/silver --quarantine OUT/bad") == 0
    )
    assert call("features --silver OUT/silver --features OUT/features") == 0
    assert call("lake --root OUT/lake --raw OUT/raw") == 0
    for table in ("features", "lake/features/user_features"):
        assert_result(stored(table).drop("features_updated_at"), "lake_nightly_run")


@pytest.mark.parametrize(
    ("line", "status"),
    [
        (
            "warehouse --root OUT --orders IN/raw_orders --payments IN/raw_payments --web-events IN/raw_web_events",
            1,
        ),
        ("suite --name orders --tables IN/raw_orders --results OUT/results", 1),
        ("contract --domain orders --table IN/order_events", 1),
        (
            "freshness --domain finance --table IN/raw_payments --column created_at --as-of 2026-02-16",
            0,
        ),
        (
            "freshness --domain finance --table IN/raw_payments --column created_at --as-of 2026-03-01",
            1,
        ),
        (
            "enforce-schema --topic orders --messages IN/order_log --records OUT/good --dead-letters OUT/bad",
            1,
        ),
        (
            "screen --topic orders --messages IN/order_log --target OUT/good --dead-letters OUT/bad",
            1,
        ),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_quality_checks_report_result_via_exit_status(call, capsys, line, status):
    assert call(line) == status
    assert ("FAILED" in capsys.readouterr().out) == bool(status)


def test_silver_orders_are_checked_for_drift_and_promoted(call, stored):
    call("silver --bronze IN/raw_orders --silver OUT/silver --quarantine OUT/bad")
    assert call("drift --silver OUT/silver --alerts OUT/alerts --since 2030-01-01") == 0
    assert (
        call("promote --silver OUT/silver --target OUT/gold --verdicts OUT/verdicts")
        == 1
    )
    assert 0 < stored("gold").count() < stored("silver").count()


def test_sync_accepts_streams_cursors_and_target_prefix(call, stored, assert_result):
    streams = "charges:created_at:IN/raw_payments refunds:created_at:IN/raw_refunds"
    for _ in range(2):
        call(f"sync --streams {streams} --target-prefix OUT/provider_")
    assert_result(stored("provider_charges").drop("sync_no"), "payments_full_refresh")


def test_mirrored_tables_are_exported_as_plain_parquet_and_published_as_views(
    spark, call, stored, assert_result
):
    call("mirror --changes IN/order_changes --key order_id --target OUT/nightly")
    call(
        "live-mirror --changes IN/order_changes --key order_id --target OUT/live --checkpoint OUT/checkpoint"
    )
    for table in ("nightly", "live"):
        call(f"export --table OUT/{table} --target OUT/orders")
        call(f"view --table OUT/{table} --name mirrored_orders")
        for orders_df in (stored("orders"), spark.table("mirrored_orders")):
            assert_result(orders_df.drop("lsn"), "orders_cdc_apply")


def test_named_query_result_is_printed(call, capsys, odd_dir):
    assert call(f"query --name user_rfm --data-dir {odd_dir}") == 0
    assert "recency_days" in capsys.readouterr().out


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []


def test_raw_files_are_loaded_flattened_and_merged(call, stored, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/1.json").write_text(
        '{"event_id": "v1", "items": [{"quantity": 2}]}'
    )
    call(
        "load-files --raw OUT/raw --schema 'event_id string' --target OUT/ids --checkpoint OUT/loads --load-no 1"
    )
    assert_rows_equal(stored("ids"), [("v1", 1)])

    call("order-items --documents OUT/raw --target OUT/items")
    for _ in range(2):
        call(
            "merge --source OUT/items --target OUT/sums --keys event_id --updates 'quantity=t.quantity + s.quantity'"
        )
    assert_rows_equal(stored("sums").select("event_id", "quantity"), [("v1", 4)])


def test_topics_are_compacted_and_pruned(spark, call, stored, assert_result, tmp_path):
    call("compact --topic IN/order_log --target OUT/compacted --keyless OUT/keyless")
    assert_result(
        stored("compacted").select("msg_key", "log_offset", "received_at", "payload"),
        "compact_latest",
    )
    topic_policies.append_to_topic(stored("compacted"), f"{tmp_path}/topic")
    call("prune --topic OUT/topic --retention-days 1 --as-of 2030-01-01")
    assert topic_policies.read_stored_topic(spark, f"{tmp_path}/topic").isEmpty()


@pytest.mark.parametrize(
    "training", ["train-interest", "train-purchases --max-sweeps 2"]
)
def test_model_training_fold_in_and_serving(
    spark, call, stored, odd_dir, tmp_path, training
):
    events_df = spark.read.parquet(f"{odd_dir}/raw_web_events.parquet")
    events_df.filter("user_id <> 'ann'").write.parquet(f"{tmp_path}/earlier")
    call(f"{training} --events OUT/earlier --registry OUT/registry")
    call("fold-in --events IN/raw_web_events --registry OUT/registry")
    call("precompute --registry OUT/registry --target OUT/best --count 2")
    assert stored("best").filter("user_id = 'ann'").count() == 2

    call("activate --registry OUT/registry --version 1")
    output_args = "--responses OUT/responses --refused OUT/refused"
    call(
        f"serve --requests IN/rec_requests --events OUT/earlier --registry OUT/registry {output_args}"
    )
    assert_rows_equal(
        stored("responses").filter("user_id = 'ann'").select("serving_mode").distinct(),
        [("fallback",)],
    )


def test_rating_model_is_trained_tuned_and_not_retrained_without_drift(
    spark, call, tmp_path
):
    common_args = "--order-events IN/order_events --registry OUT/registry"
    call(f"train-ratings {common_args}")
    call(f"tune {common_args} --holdout-from 2026-02-01")
    call("silver --bronze IN/raw_orders --silver OUT/silver --quarantine OUT/bad")
    call(
        f"retrain {common_args} --silver OUT/silver --alerts OUT/alerts --watch-from 2030-01-01 --holdout-from 2026-02-01"
    )
    assert ModelRegistry(spark, f"{tmp_path}/registry").active_version() == 2
