"""Test the recommendation queries against DuckDB and NumPy reference results computed from the same tables."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import connect_duckdb
from tests.odd_shop import FEBRUARY
from tillhouse.queries import list_sql_queries, load_sql, recommendations
from tillhouse.queries.catalogue import all_queries


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Look up result rows by query name. Queries run concurrently because each mostly waits on small Spark jobs."""

    def run_query(name):
        return all_queries()[name](spark.newSession(), data_dir).collect()

    query_names = [
        name
        for name in all_queries()
        if hasattr(recommendations, name) and name not in list_sql_queries()
    ]
    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in query_names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


def load_interactions(data_dir):
    """Return distinct (user, product, type, session, timestamp, event ID) tuples for views, cart adds and checkouts."""
    return (
        connect_duckdb(data_dir)
        .execute(
            """SELECT DISTINCT user_id, product_id, event_type, session_id, timestamp_ms, event_id FROM raw_web_events
           WHERE event_type IN ('view_item', 'add_to_cart', 'checkout') AND user_id || product_id IS NOT NULL"""
        )
        .fetchall()
    )


def count_user_product_pairs(data_dir, time_filter=lambda ts: True):
    return Counter(
        event[:2] for event in load_interactions(data_dir) if time_filter(event[4])
    )


def split_pairs_by_time(data_dir):
    return count_user_product_pairs(
        data_dir, lambda ts: ts < FEBRUARY
    ), count_user_product_pairs(data_dir, lambda ts: ts >= FEBRUARY)


def rank_by_popularity(pairs):
    user_counts = Counter(product for _, product in pairs)
    return sorted(user_counts, key=lambda product: (-user_counts[product], product))


def ratings(data_dir, condition="true"):
    """Return a mapping from (user, product) to (rating, is_holdout)."""
    cursor = connect_duckdb(data_dir).execute(
        f"""SELECT customer_id, product_id, sum(quantity)::DOUBLE,
                coalesce(epoch_ms(min(event_time)) >= {FEBRUARY}, false)
            FROM ({load_sql("order_event_items")})
            WHERE event_type = 'order.created' AND quantity > 0 AND customer_id || product_id IS NOT NULL
                AND {condition}
            GROUP BY ALL"""
    )
    return {row[:2]: row[2:] for row in cursor.fetchall()}


def split_train_test_ratings(data_dir):
    all_ratings = ratings(data_dir)
    train_ratings = {
        pair: rating
        for pair, (rating, is_holdout) in all_ratings.items()
        if not is_holdout
    }
    users, products = map(set, zip(*train_ratings))
    warm_start_ratings = {
        pair: rating
        for pair, (rating, _) in all_ratings.items()
        if pair[0] in users and pair[1] in products
    }
    return train_ratings, {
        pair: rating
        for pair, rating in warm_start_ratings.items()
        if pair not in train_ratings
    }


def group_recommendations_by_user(rows):
    recs_by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.item_rank):
        recs_by_user[row.user_id].append(row)
    for items in recs_by_user.values():
        assert [item.item_rank for item in items] == [1, 2, 3, 4, 5]
        assert len({item.product_id for item in items}) == 5
        assert all(prev.score >= curr.score for prev, curr in pairwise(items))
    return recs_by_user


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_id_index_is_contiguous_and_ordered_by_first_run(result, data_dir):
    rows = result("stable_id_index")
    for kind in ("user", "product"):
        first_runs = connect_duckdb(data_dir).execute(
            f"""SELECT {kind}_id, if(min(timestamp_ms) < {FEBRUARY}, 1, 2) FROM raw_web_events
                WHERE {kind}_id IS NOT NULL GROUP BY ALL"""
        )
        entries = sorted(
            (row for row in rows if row.kind == kind), key=lambda row: row.id_index
        )
        assert sorted((row.source_id, row.first_run) for row in entries) == sorted(
            first_runs.fetchall()
        )
        assert [row.id_index for row in entries] == list(range(len(entries)))
        assert all(prev.first_run <= curr.first_run for prev, curr in pairwise(entries))


def test_model_fits_training_ratings(result, data_dir):
    rows = result("recommender_training")
    assert sorted(row[:3] for row in rows) == sorted(
        (*pair, entry[0]) for pair, entry in ratings(data_dir).items()
    )
    assert (
        rmse(row.rating - row.prediction for row in rows)
        <= np.std([row.rating for row in rows]) / 2
    )


def test_holdout_rmse_is_measured_on_unseen_ratings(result, data_dir):
    train_ratings, test_ratings = split_train_test_ratings(data_dir)
    rows = result("als_holdout_rmse")
    assert sorted(row[:3] for row in rows) == sorted(
        (*pair, rating) for pair, rating in test_ratings.items()
    )
    mean_rating = np.mean(list(train_ratings.values()))
    expected_rmses = rmse(row.rating - row.prediction for row in rows), rmse(
        row.rating - mean_rating for row in rows
    )
    assert all(
        (row.rmse, row.baseline_rmse) == pytest.approx(expected_rmses) for row in rows
    )


def test_grid_search_selects_lowest_rmse(result, data_dir):
    train_ratings, test_ratings = split_train_test_ratings(data_dir)
    rows = sorted(result("als_parameter_search"))
    expected_grid = [
        (rank, reg_param, len(train_ratings), len(test_ratings))
        for rank in (5, 10)
        for reg_param in (0.01, 0.1, 1.0)
    ]
    assert [row[:4] for row in rows] == expected_grid
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.rmse)]


def test_model_registry_round_trips_each_version(result, data_dir):
    rows = sorted(result("model_registry_roundtrip"))
    training_sets = ratings(data_dir, f"epoch_ms(event_time) < {FEBRUARY}"), ratings(
        data_dir
    )
    for version, (row, train_ratings) in enumerate(
        zip(rows, training_sets, strict=True), 1
    ):
        users, products = map(set, zip(*train_ratings))
        assert row[:7] == (
            version,
            version == 2,
            5,
            0.01,
            len(train_ratings),
            len(users),
            len(products),
        )
        assert row.reloaded_rmse == pytest.approx(row.train_rmse, abs=1e-9)


def test_implicit_als_halves_weighted_loss_on_observed_pairs(result, data_dir):
    purchased_pairs = {
        event[:2] for event in load_interactions(data_dir) if event[2] == "checkout"
    }
    rows = result("als_implicit")
    expected = [
        (*pair, pair in purchased_pairs, 1 + 40 * count)
        for pair, count in count_user_product_pairs(data_dir).items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    loss = sum(row.confidence * (row.preference - row.score) ** 2 for row in rows)
    assert loss <= sum(row.confidence * row.preference for row in rows) / 2


def test_training_stops_when_loss_improvement_falls_below_tolerance(result, data_dir):
    pair_counts = count_user_product_pairs(data_dir)
    purchased_pairs = {
        event[:2] for event in load_interactions(data_dir) if event[2] == "checkout"
    }
    iterations = sorted(result("als_until_converged"))
    assert [row.sweep for row in iterations] == list(range(1, len(iterations) + 1))
    assert {row.zero_loss for row in iterations} == {
        sum(1 + 40 * pair_counts[pair] for pair in purchased_pairs)
    }
    assert [row.converged for row in iterations] == [
        False,
        *(curr.loss > 0.99 * prev.loss for prev, curr in pairwise(iterations)),
    ]
    assert not any(row.converged for row in iterations[:-1]) and (
        iterations[-1].converged or len(iterations) == 15
    )
    assert 0 < iterations[-1].loss <= iterations[-1].zero_loss / 2


def test_new_user_fold_in_matches_least_squares_solution(result, data_dir):
    train_pairs, new_pairs = split_pairs_by_time(data_dir)
    rows = result("als_user_fold_in")
    user_factors, product_factors = (
        {row.source_id: row.factors for row in rows if row.kind == kind}
        for kind in ("user", "product")
    )
    assert set(product_factors) == {product for _, product in train_pairs}
    assert set(user_factors) == {
        user for user, product in new_pairs if product in product_factors
    } - {user for user, _ in train_pairs}

    product_matrix = np.array(list(product_factors.values()))
    assert product_matrix.any() and user_factors
    for user, factors in user_factors.items():
        counts = np.array([new_pairs[user, product] for product in product_factors])
        weighted_matrix = product_matrix.T * (1 + 40 * counts)
        expected_factors = np.linalg.solve(
            weighted_matrix @ product_matrix + 0.01 * np.eye(10),
            weighted_matrix @ (counts > 0),
        )
        assert factors == pytest.approx(expected_factors, abs=1e-8)


def test_top_k_beats_popularity_baseline_on_training_data(result, data_dir):
    pair_counts = count_user_product_pairs(data_dir)
    rows = result("recommend_top_k")
    recs_by_user = group_recommendations_by_user(rows)
    assert set(recs_by_user) == {user for user, _ in pair_counts}
    assert all(row.score == round(row.score, 3) for row in rows)
    if len(recs_by_user) >= 100:
        popular_products = rank_by_popularity(pair_counts)[:5]
        hits = sum((row.user_id, row.product_id) in pair_counts for row in rows)
        assert hits > sum(product in popular_products for _, product in pair_counts)


def test_top_k_beats_popularity_baseline_on_temporal_holdout(result, data_dir):
    train_pairs, test_pairs = split_pairs_by_time(data_dir)
    rows = result("recommender_ranking_eval")
    assert sorted(row.user_id for row in rows) == sorted(
        {user for user, _ in train_pairs} & {user for user, _ in test_pairs}
    )
    popular_products = set(rank_by_popularity(train_pairs)[:5])
    for row in rows:
        relevant_products = {
            product for user, product in test_pairs if user == row.user_id
        }
        assert len(set(row.recommended)) == 5
        assert row[2:] == (
            len(relevant_products),
            len(relevant_products & set(row.recommended)),
            len(relevant_products & popular_products),
        )
    if len(rows) >= 100:
        assert sum(row.model_hits for row in rows) > sum(
            row.popular_hits for row in rows
        )


def test_every_valid_request_uses_expected_serving_mode(result, data_dir):
    events = load_interactions(data_dir)
    pair_counts = count_user_product_pairs(data_dir)
    ranked_products = rank_by_popularity(pair_counts)
    known_users = {user for user, _ in pair_counts}
    requests = connect_duckdb(data_dir).execute(
        """SELECT request_id, user_id, coalesce(num_recommendations, 5) AS asked, session_id, epoch_us(requested_at)
           FROM rec_requests WHERE asked >= 0 ORDER BY 1"""
    )
    responses = sorted(result("recommendation_serving"))
    for response, (request_id, user, requested_count, session, requested_at_us) in zip(
        responses, requests.fetchall(), strict=True
    ):
        has_session_events = any(
            event[0] == user
            and event[3] == session
            and event[4] * 1000 <= requested_at_us
            for event in events
        )
        expected_mode = (
            "hybrid"
            if has_session_events
            else "batch_only" if user in known_users else "fallback"
        )
        expected_count = min(requested_count, len(ranked_products))
        assert response[:4] == (request_id, user, expected_mode, expected_count)

        products = [item.product_id for item in response.recommendations]
        scores = [item.confidence_score for item in response.recommendations]
        assert (
            len(set(products) & set(ranked_products)) == len(products) == expected_count
        )
        assert scores == sorted(
            (round(score, 3) for score in scores if 0 <= score <= 1), reverse=True
        )
        assert (
            expected_mode != "fallback" or products == ranked_products[:expected_count]
        )
    assert {response.serving_mode for response in responses} == {
        "hybrid",
        "batch_only",
        "fallback",
    }


def test_streaming_recommendations_use_latest_session(result, data_dir):
    train_pairs, streamed_pairs = split_pairs_by_time(data_dir)
    streamed_events = [
        event for event in load_interactions(data_dir) if event[4] >= FEBRUARY
    ]
    train_products = {product for _, product in train_pairs}
    recs_by_user = group_recommendations_by_user(result("recommend_hybrid_stream"))
    assert set(recs_by_user) == {user for user, _ in train_pairs} & {
        user for user, _ in streamed_pairs
    }
    for user, items in recs_by_user.items():
        user_events = [event for event in streamed_events if event[0] == user]
        latest_session = max(user_events, key=lambda event: event[4:])[3]
        event_counts = Counter(
            event[1] for event in user_events if event[3] == latest_session
        )
        for item in items:
            assert (item.session_id, item.session_events) == (
                latest_session,
                event_counts[item.product_id],
            )
            assert item.product_id in train_products or (
                item.session_events > 0 and item.batch_score == 0
            )


def test_every_clickstream_user_gets_recommendations_for_latest_session(
    result, data_dir
):
    events = connect_duckdb(data_dir).execute(f"""WITH {load_sql("shared/topic_events")}
            SELECT user_id, session_id, product_id FROM topic_events
            WHERE event_type IN ('view_item', 'add_to_cart', 'checkout') AND user_id || product_id IS NOT NULL
            ORDER BY timestamp_ms, event_id""").fetchall()
    latest_sessions = {user: session for user, session, _ in events}
    event_counts = Counter(events)
    buyers, rated_products = map(set, zip(*ratings(data_dir)))
    recs_by_user = group_recommendations_by_user(
        result("clickstream_to_recommendations")
    )
    assert set(recs_by_user) == set(latest_sessions) and set(recs_by_user) - buyers
    for user, items in recs_by_user.items():
        for item in items:
            assert (item.session_id, item.session_events) == (
                latest_sessions[user],
                event_counts[user, latest_sessions[user], item.product_id],
            )
            assert item.product_id in rated_products or item.session_events > 0
            assert item.batch_score == 0 or (
                user in buyers and item.product_id in rated_products
            )


def test_retraining_runs_only_when_drift_is_detected(result, data_dir):
    daily_results = result("drift_triggered_retrain")
    (decision,) = {row[4:] for row in daily_results}
    (
        retrained,
        previous_version,
        candidate_version,
        holdout_count,
        previous_rmse,
        candidate_rmse,
        active_version,
    ) = decision
    assert retrained == any(row.drifted for row in daily_results)
    assert (previous_version, candidate_version) == (1, 2 if retrained else None)
    assert active_version == (
        2 if holdout_count and candidate_rmse < previous_rmse else 1
    )
