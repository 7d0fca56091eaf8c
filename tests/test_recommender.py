"""Test recommender components against dense linear algebra on small synthetic models."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    DAY,
    T0,
    make_arrow_table,
    assert_rows_equal,
    delete_last_commit,
    make_df,
    utc_from_millis,
    collect_rows,
    get_state_rows_updated,
)
from tillhouse.recommend import kernels, top_k, weighted
from tillhouse.recommend.indexing import extend_index
from tillhouse.recommend.interactions import interaction_pairs
from tillhouse.recommend.live import maintain_live_lists
from tillhouse.recommend.model import FACTORS_SCHEMA, AlsSettings, FactorModel
from tillhouse.recommend.registry import ModelRegistry
from tillhouse.recommend.retraining import retrain_on_drift
from tillhouse.recommend.serving import serve
from tillhouse.recommend.training import TrainingSet, fit_on_interactions
from tillhouse.schemas import ORDER_EVENT
from tillhouse.storage.tables import read_table
from tillhouse.streaming.runtime import StreamRun, await_all

EVENT_SCHEMA = "event_id string, user_id string, session_id string, product_id string, timestamp_ms bigint, event_type string"
REQUEST_SCHEMA = "request_id bigint, user_id string, num_recommendations int, session_id string, requested_at timestamp"


def make_factor_model(spark, users, products):
    factors_by_kind = {"user": users, "product": products}
    rows = [
        (kind, source_id, None, list(map(float, factors[source_id])))
        for kind, factors in factors_by_kind.items()
        for source_id in factors
    ]
    return FactorModel(
        make_df(spark, rows, FACTORS_SCHEMA), AlsSettings(rank=len(rows[0][-1]))
    )


def make_view_events(*views):
    return [
        (f"e{offset_ms}", user, session, product, T0 + offset_ms, "view_item")
        for user, session, product, offset_ms in views
    ]


@pytest.fixture
def alphabetical(spark):
    """Return a single-user model that ranks products a to f in alphabetical order."""
    return make_factor_model(
        spark,
        {"ann": [1]},
        {product: [0.6 - i / 10] for i, product in enumerate("abcdef")},
    )


@pytest.mark.parametrize("shelf_size", [6, 15, 40])
def test_top_k_is_exact_and_breaks_ties_by_lowest_id(spark, monkeypatch, shelf_size):
    monkeypatch.setattr(top_k, "PRODUCTS_PER_SHELF", shelf_size)
    monkeypatch.setattr(top_k, "RESULTS_PER_TASK", (300, 300))
    rng = np.random.default_rng(1)
    users = {f"u{i}": rng.integers(-1, 2, 3) for i in range(30)}
    products = {
        product: rng.integers(-2, 3, 3)
        for product in ["", "😀", "\N{FULLWIDTH TILDE}", *map(str, range(37))]
    }
    k_by_user = {user: int(rng.choice([0, 1, 5, 99])) for user in users}

    expected = []
    for user, vector in users.items():
        ranking = sorted(
            (-float(vector @ factors), product) for product, factors in products.items()
        )
        expected += [
            (user, rank, product, -score)
            for rank, (score, product) in enumerate(ranking[: k_by_user[user]], 1)
        ]
    counts = make_df(
        spark, [*k_by_user.items(), ("stranger", 5)], "user_id string, wanted int"
    )
    assert_rows_equal(
        top_k.recommend_top_products(make_factor_model(spark, users, products), counts),
        expected,
    )


def test_top_k_prunes_low_norm_blocks_per_user(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PRODUCTS_PER_SHELF", 2)
    model = make_factor_model(
        spark, {"fan": [1], "critic": [-1]}, {str(norm): [norm] for norm in range(1, 7)}
    )
    with mock.patch.object(
        top_k, "_best_per_shelf", wraps=top_k._best_per_shelf
    ) as scoring_spy:
        assert_rows_equal(
            top_k.recommend_top_products(model, 1),
            [("fan", 1, "6", 6.0), ("critic", 1, "1", -1.0)],
        )
    remaining_user_blocks, _ = scoring_spy.call_args.args
    assert_rows_equal(
        remaining_user_blocks.select("user_id", "shelf"), [("critic", 1), ("critic", 2)]
    )


@pytest.mark.parametrize(
    "broadcast_limit",
    [weighted.MAX_BROADCAST_NUMBERS, 0],
    ids=["broadcast", "shuffled"],
)
def test_reported_loss_matches_dense_objective(
    spark, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(weighted, "MAX_BROADCAST_NUMBERS", broadcast_limit)
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 4, (12, 9)) * (rng.random((12, 9)) < 0.3)
    counts[0, :] = counts[:, 0] = 1
    preference = (counts > 0) & (rng.random(counts.shape) < 0.5)
    confidence = 1.0 + 40 * counts
    rows = [
        (str(u), str(p), int(preference[u, p]), confidence[u, p])
        for u, p in zip(*np.nonzero(counts))
    ]
    pairs = make_df(
        spark,
        rows,
        "user_id string, product_id string, preference int, confidence double",
    )

    model, iterations = weighted.fit_weighted(
        pairs, AlsSettings(rank=3, max_iter=3, implicit=True)
    )
    vectors = sorted(model.vectors.collect(), key=lambda row: int(row.source_id))
    users, products = (
        np.array([row.factors for row in vectors if row.kind == kind])
        for kind in ("user", "product")
    )
    errors = preference - users @ products.T
    expected_loss = (confidence * errors**2).sum() + 0.01 * (
        (users**2).sum() + (products**2).sum()
    )
    assert (
        iterations[0].loss
        > iterations[1].loss
        > iterations[2].loss
        == pytest.approx(expected_loss)
    )
    assert (confidence * errors).T @ users == pytest.approx(0.01 * products, abs=1e-8)


def test_model_recommends_held_out_products(spark):
    product_groups = [[f"{category}{i}" for i in range(6)] for category in "abcdefghij"]
    holdout = {
        f"u{user}": product_groups[user % 10][user // 10 % 6] for user in range(240)
    }
    interactions = [
        (f"u{user}", product, 1)
        for user in range(240)
        for product in product_groups[user % 10]
    ]
    training_rows = [pair for pair in interactions if holdout[pair[0]] != pair[1]]

    model = fit_on_interactions(
        make_df(
            spark,
            training_rows,
            "user_id string, product_id string, interactions bigint",
        )
    )
    recommended = set(
        collect_rows(
            top_k.recommend_top_products(model, 6).select("user_id", "product_id")
        )
    )
    assert len(recommended & set(holdout.items())) > 0.9 * len(holdout)


def test_skewed_product_triggers_aggregate_fit_recorded_in_settings(spark):
    def fit(*hot_products):
        pairs = [
            (user, product)
            for user in range(60)
            for product in (user % 20, *hot_products)
        ]
        rows = [(str(user), str(product), 1.0 + user % 3) for user, product in pairs]
        ratings = make_df(
            spark, rows, "user_id string, product_id string, rating double"
        )
        model = TrainingSet.of(ratings).fit(AlsSettings(rank=4, max_iter=3))
        assert model.rmse(ratings)[0] < 0.1
        return model.settings.blocks

    assert (fit(), fit("best seller")) == (AlsSettings.blocks, 0)


def test_extend_index_preserves_existing_indices(spark, tmp_path):
    def extend(run_no, *pairs):
        df = make_df(spark, pairs, "user_id string, product_id string")
        return collect_rows(extend_index(df, f"{tmp_path}/index", run_no))

    initial_index = extend(1, ("m", "m"), ("", None))
    assert_rows_equal(extend(2, ("m", "m")), initial_index)
    assert_rows_equal(extend(3, ("a", "m")), [*initial_index, ("user", "a", 2, 3)])


def test_registry_keeps_versions_and_rolls_back(spark, tmp_path, alphabetical):
    registry = ModelRegistry(spark, str(tmp_path))
    other_model = make_factor_model(spark, {"bo": [1, 2]}, {"a": [3, 4]})
    with pytest.raises(FileNotFoundError):
        registry.load()
    assert [
        registry.register(model, "trial", {"loss": None})
        for model in (alphabetical, other_model)
    ] == [1, 2]
    assert registry.load().settings == other_model.settings

    registry.activate(1)
    assert registry.register(other_model, "trial", {}, activate=False) == 3
    with pytest.raises(FileNotFoundError):
        registry.activate(4)
    assert_rows_equal(
        registry.load().vectors.select(alphabetical.vectors.columns),
        alphabetical.vectors,
    )
    assert_rows_equal(
        registry.runs().select("model_version", "is_active"),
        [(1, True), (2, False), (3, False)],
    )


@pytest.mark.parametrize(("earlier_guess", "active_version"), [(2.0, 1), (50.0, 2)])
def test_drift_retrains_and_only_a_better_model_is_activated(
    spark, tmp_path, earlier_guess, active_version
):
    amounts = [
        (utc_from_millis(T0), 9.0),
        (utc_from_millis(T0), 11.0),
        (utc_from_millis(T0 + DAY), 90.0),
    ]
    orders = make_df(spark, amounts, "created_at timestamp, total_amount double")
    purchases = [
        ("ann", "lamp", 10),
        ("bo", "lamp", 10),
        ("bo", "rug", 10),
        ("ann", "rug", 20),
    ]
    events = [
        (
            f"v{i}",
            "order.created",
            f"2026-01-{day}T00:00:00Z",
            user,
            None,
            None,
            [(product, 2, 1.0)],
            None,
        )
        for i, (user, product, day) in enumerate(purchases)
    ]
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    since = utc_from_millis(T0 + DAY)
    registry.register(
        make_factor_model(spark, {"ann": [1]}, {"rug": [earlier_guess]}), "trial", {}
    )

    drift_report = retrain_on_drift(
        orders,
        make_df(spark, events, ORDER_EVENT),
        registry,
        f"{tmp_path}/alerts",
        since,
        since,
    )
    assert_rows_equal(
        drift_report.select("drifted", "candidate_version", "holdout_count"),
        [(True, 2, 1)],
    )
    assert registry.active_version() == active_version
    assert read_table(spark, f"{tmp_path}/alerts").count() == 1


def test_serving_interleaves_session_and_model_items_with_cold_start_fallback(
    spark, as_if_large, tmp_path, alphabetical
):
    views = [
        ("ann", "s", "f", 1),
        ("ann", "s", "b", 2),
        ("ann", "s", "e", 3),
        ("ann", "s", "f", 4),
    ]
    events = make_df(
        spark,
        make_view_events(
            *views, *(("bo", "t", product, 10 + i) for i, product in enumerate("acde"))
        ),
        EVENT_SCHEMA,
    )
    expected_by_request = {
        ("ann", 3, None, 9): ("batch_only", "abc"),
        ("ann", None, "t", 99): ("batch_only", "abcde"),
        ("ann", 2, "s", 0): ("batch_only", "ab"),
        ("ann", 3, "s", 1): ("hybrid", "fab"),
        ("ann", 99, "s", 9): ("hybrid", "eabfcd"),
        ("ann", 0, "s", 9): ("hybrid", ""),
        ("cy", 2, "s", 9): ("fallback", "ea"),
    }
    request_rows = [
        (request_id, *fields, utc_from_millis(T0 + offset_ms))
        for request_id, (*fields, offset_ms) in enumerate(expected_by_request)
    ]
    requests = make_df(
        spark,
        [*request_rows, (99, "ann", -1, None, utc_from_millis(T0))],
        REQUEST_SCHEMA,
    )

    outputs = f"{tmp_path}/responses", f"{tmp_path}/refused"
    responses = sorted(
        serve(
            requests, alphabetical, interaction_pairs(events), events, *outputs
        ).collect()
    )
    for response, expected in zip(responses, expected_by_request.values(), strict=True):
        assert (
            response.serving_mode,
            "".join(item.product_id for item in response.recommendations),
        ) == expected
        scores = [item.confidence_score for item in response.recommendations]
        assert scores == sorted(scores, reverse=True) and all(
            0 < score <= 1 for score in scores
        )
    assert_rows_equal(read_table(spark, outputs[1]).select("request_id"), [(99,)])


def test_live_list_tracks_latest_session_across_restarts_and_crash(
    spark, tmp_path, alphabetical
):
    input_dir = tmp_path / "events"
    run = StreamRun(f"{tmp_path}/checkpoint")
    input_dir.mkdir()

    def process_batch(name, *views):
        pq.write_table(
            make_arrow_table(make_view_events(*views), EVENT_SCHEMA),
            input_dir / f"{name}.parquet",
        )
        events = spark.readStream.schema(EVENT_SCHEMA).parquet(str(input_dir))
        await_all(
            maintain_live_lists(events, alphabetical, f"{tmp_path}/lists", run, count=2)
        )
        return read_table(spark, f"{tmp_path}/lists").drop(
            "user_id", "batch_score", "score"
        )

    assert_rows_equal(
        process_batch("1", ("ann", "s", "c", 5), ("cy", "t", "c", 6)),
        [(1, "s", "c", 1), (2, "s", "a", 0)],
    )
    assert_rows_equal(
        process_batch("2", ("ann", "next", "b", 8), ("ann", "s", "c", 5)),
        [(1, "next", "b", 1), (2, "next", "a", 0)],
    )
    delete_last_commit(run.checkpoint)
    resumed = process_batch(
        "3",
        ("ann", "s", "c", 1),
        *(("ann", "s", "novel", offset_ms) for offset_ms in (9, 10, 11)),
    )
    assert_rows_equal(resumed, [(1, "s", "c", 2), (2, "s", "novel", 3)])


def test_live_lists_avoid_per_session_python_calls(spark, tmp_path, alphabetical):
    input_dir = tmp_path / "events"
    run = StreamRun(f"{tmp_path}/checkpoint")
    users = [f"u{n}" for n in range(300)]
    input_dir.mkdir()
    for batch, products in enumerate(("ef", "f")):
        views = [(user, "s", product) for user in users for product in products]
        timestamped_views = [
            (*view, offset_ms) for offset_ms, view in enumerate(views, 1_000 * batch)
        ]
        pq.write_table(
            make_arrow_table(make_view_events(*timestamped_views), EVENT_SCHEMA),
            input_dir / f"{batch}.parquet",
        )
        events = spark.readStream.schema(EVENT_SCHEMA).parquet(str(input_dir))
        query = maintain_live_lists(
            events, alphabetical, f"{tmp_path}/lists", run, count=2, with_strangers=True
        )
        await_all(query)
        assert get_state_rows_updated(query) == {
            "dedupe": len(views),
            "stateStoreSave": len(users),
        }
    recommendations = read_table(spark, f"{tmp_path}/lists").select(
        "user_id", "item_rank", "product_id", "session_events"
    )
    assert_rows_equal(
        recommendations,
        [(user, *item) for user in users for item in ((1, "f", 2), (2, "e", 1))],
    )


@pytest.mark.parametrize("levels", [2, 1_000])
def test_large_block_top_k_is_exact_without_ranking_all_scores(levels):
    rng = np.random.default_rng(3)
    user_vectors, product_vectors = (
        rng.integers(-levels, levels, (size, 3)).astype(float) for size in (40, 5_001)
    )
    user_vectors[0], product_vectors[-1] = 0, 2 * levels
    users = pa.table(
        {
            "user_id": range(40),
            "wanted": [5] * 40,
            "user_vector": kernels.as_lists(user_vectors),
        }
    )
    products = pa.table(
        {
            "product_id": range(5_001),
            "product_vector": kernels.as_lists(product_vectors),
        }
    )
    with mock.patch.object(np, "partition", wraps=np.partition) as partition_spy:
        top_products = kernels.best_in_block(users, products)

    scores = user_vectors @ product_vectors.T
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (user, 5, product, float(scores[user, product]))
        for user in range(40)
        for product in top_indices[user]
    ]
    assert_rows_equal(zip(*top_products.to_pydict().values()), expected)
    assert (
        sum(call.args[0].size for call in partition_spy.call_args_list)
        < scores.size / 10
    )
