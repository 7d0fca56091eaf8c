"""Queries for training, evaluating and serving the recommender."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import from_records, union_all
from tillhouse.queries.shop import (
    FIRST_RUN,
    SECOND_RUN,
    REPLAY_BATCHES,
    Shop,
    is_before,
)
from tillhouse.recommend import evaluation, serving, training, weighted
from tillhouse.recommend.indexing import extend_index
from tillhouse.recommend.interactions import (
    split_holdout,
    interaction_pairs,
    purchase_ratings,
)
from tillhouse.recommend.live import maintain_live_lists
from tillhouse.recommend.model import FactorModel
from tillhouse.recommend.registry import ModelRegistry
from tillhouse.recommend.retraining import retrain_on_drift
from tillhouse.recommend.top_k import publish_top_products
from tillhouse.session import materialize
from tillhouse.storage.tables import read_table, replace_table


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-product matrix of interaction counts, preferences and confidence weights."""
    return interaction_pairs(Shop(spark, data_dir).table("raw_web_events"))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-product matrix of units ordered, used to train the rating model."""
    return purchase_ratings(Shop(spark, data_dir).table("order_events"))


def stable_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored integer indexes for user and product IDs after two training runs."""
    shop = Shop(spark, data_dir)
    extend_index(_earlier_events(shop), shop.output("id_index"), run_no=1)
    return extend_index(shop.table("raw_web_events"), shop.output("id_index"), run_no=2)


def recommender_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the weekly model, then return each purchase rating with its prediction."""
    shop = Shop(spark, data_dir)
    ratings = _materialize_ratings(shop)
    registry = _create_registry(shop)
    version = training.train_on_ratings(ratings, registry)
    return registry.load(version).score(
        ratings.select("user_id", "product_id", "rating"), "prediction"
    )


def model_registry_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after two weekly training runs, with each version's size and RMSE after reloading."""
    shop = Shop(spark, data_dir)
    registry = _create_registry(shop)
    reloaded_metrics = []
    for cutoff in (FIRST_RUN, None):
        ratings = materialize(
            purchase_ratings(shop.table("order_events"), before=cutoff)
        )
        version = training.train_on_ratings(ratings, registry)
        model = registry.load(version)
        reloaded_metrics.append(
            model.vectors.agg(
                F.lit(version).alias("model_version"),
                F.count_if(F.col("kind") == "user").alias("user_count"),
                F.count_if(F.col("kind") == "product").alias("product_count"),
                F.lit(model.rmse(ratings)[0]).cast("double").alias("reloaded_rmse"),
            )
        )
    versions = registry.runs().join(union_all(reloaded_metrics), "model_version")
    return versions.select(
        "model_version",
        "is_active",
        "settings.max_iter",
        "settings.reg_param",
        F.col("metrics.rating_count").cast("bigint").alias("rating_count"),
        "user_count",
        "product_count",
        "metrics.train_rmse",
        "reloaded_rmse",
    )


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating predictions on a time-based holdout, with the RMSE of the model and a mean-rating baseline."""
    return evaluation.holdout_errors(
        *split_holdout(_materialize_ratings(Shop(spark, data_dir)), FIRST_RUN)
    )


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating model's holdout RMSE for each rank and regularization value, flagging the best."""
    shop = Shop(spark, data_dir)
    runs = evaluation.search_parameters(
        *split_holdout(_materialize_ratings(shop), FIRST_RUN), _create_registry(shop)
    )
    return runs.select(
        F.col("settings.rank").alias("factor_rank"),
        "settings.reg_param",
        *(
            F.col("metrics")[name].cast("bigint").alias(name)
            for name in ("train_count", "test_count")
        ),
        "metrics.rmse",
        F.isnotnull("model_version").alias("is_best"),
    )


def drift_triggered_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift status and retraining outcome for each day since the last training run."""
    shop = Shop(spark, data_dir)
    events = shop.table("order_events")
    registry = _create_registry(shop)
    training.train_on_ratings(
        materialize(purchase_ratings(events, before=FIRST_RUN)), registry
    )
    alerts_path = shop.output("quality_alerts")
    return retrain_on_drift(
        shop.current_orders(),
        events,
        registry,
        alerts_path,
        FIRST_RUN,
        holdout_from=SECOND_RUN,
    )


def als_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each interaction pair with the confidence-weighted purchase model."""
    shop = Shop(spark, data_dir)
    pairs = _pairs(shop.table("raw_web_events"))
    registry = _create_registry(shop)
    weighted.train_on_purchases(pairs, registry)
    return registry.load().score(
        pairs.select("user_id", "product_id", "preference", "confidence"), "score"
    )


def als_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence-weighted model's loss per ALS iteration, until it improves by less than 1%."""
    shop = Shop(spark, data_dir)
    pairs = interaction_pairs(shop.table("raw_web_events"))
    history = weighted.train_on_purchases(
        pairs, _create_registry(shop), max_sweeps=15, tolerance=0.01
    )
    return replace_table(
        from_records(spark, list(map(asdict, history)), weighted.ITERATION_SCHEMA),
        shop.output("sweeps"),
    )


def als_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's product factors and the folded-in factors of users not seen during training."""
    shop = Shop(spark, data_dir)
    model = _train_and_load_implicit_model(shop, _pairs(_earlier_events(shop)))
    extended_model = weighted.fold_in_users(
        model, interaction_pairs(_later_events(shop))
    )
    existing_users = model.vectors.filter(F.col("kind") == "user")
    return extended_model.vectors.join(
        existing_users, ["kind", "source_id"], "left_anti"
    ).drop("id_index")


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top five products for each known user."""
    shop = Shop(spark, data_dir)
    model = training.fit_on_interactions(_pairs(shop.table("raw_web_events")))
    return publish_top_products(model, shop.output("recommendations"))


def recommender_ranking_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-five model and popularity rankings against each returning user's later interactions."""
    shop = Shop(spark, data_dir)
    return evaluation.evaluate_ranking(
        _pairs(_earlier_events(shop)),
        _pairs(_later_events(shop)),
        _create_registry(shop),
    )


def recommend_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular products for each request from a cold-start user."""
    shop = Shop(spark, data_dir)
    return serving.fallback_items(
        shop.table("rec_requests"), _pairs(shop.table("raw_web_events"))
    )


def recommendation_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each logged request from the model, live session or popularity, and return the stored responses."""
    shop = Shop(spark, data_dir)
    requests = shop.table("rec_requests")
    events = shop.table("raw_web_events")
    pairs = _pairs(events)
    model = _train_and_load_implicit_model(shop, pairs)
    return serving.serve(
        requests, model, pairs, events, shop.output("responses"), shop.output("refused")
    )


def recommend_hybrid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per returning user from the previously trained model and their latest session."""
    shop = Shop(spark, data_dir)
    model = _train_and_load_implicit_model(shop, _pairs(_earlier_events(shop)))
    events = shop.stream("raw_web_events", REPLAY_BATCHES).filter(
        ~is_before("timestamp_ms", FIRST_RUN)
    )
    maintain_live_lists(
        events, model, shop.output("lists"), shop.backfill("raw_web_events")
    ).awaitTermination()
    return read_table(spark, shop.output("lists"))


def clickstream_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per user in the web events topic from the purchase model and their latest session."""
    shop = Shop(spark, data_dir)
    registry = _create_registry(shop)
    output_path = shop.output("lists")
    training.train_on_ratings(_materialize_ratings(shop), registry)
    shop.follow_web_events(
        partial(
            maintain_live_lists,
            model=registry.load(),
            path=output_path,
            with_strangers=True,
        )
    )
    return read_table(spark, output_path)


def _create_registry(shop: Shop) -> ModelRegistry:
    return ModelRegistry(shop.spark, shop.output("registry"))


def _materialize_ratings(shop: Shop) -> DataFrame:
    return materialize(purchase_ratings(shop.table("order_events")))


def _pairs(events: DataFrame) -> DataFrame:
    return materialize(interaction_pairs(events))


def _earlier_events(shop: Shop) -> DataFrame:
    return shop.table("raw_web_events").filter(is_before("timestamp_ms", FIRST_RUN))


def _later_events(shop: Shop) -> DataFrame:
    return shop.table("raw_web_events").filter(~is_before("timestamp_ms", FIRST_RUN))


def _train_and_load_implicit_model(shop: Shop, pairs: DataFrame) -> FactorModel:
    registry = _create_registry(shop)
    return registry.load(training.train_on_interactions(pairs, registry))
