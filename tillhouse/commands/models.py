"""Commands for training and serving the recommender. Use a separate registry for each model type."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.recommend import evaluation, serving, training, weighted
from tillhouse.recommend.interactions import (
    split_holdout,
    interaction_pairs,
    purchase_ratings,
)
from tillhouse.recommend.live import maintain_live_lists
from tillhouse.recommend.model import AlsSettings
from tillhouse.recommend.registry import ModelRegistry
from tillhouse.recommend.retraining import retrain_on_drift
from tillhouse.recommend.top_k import DEFAULT_COUNT, publish_top_products
from tillhouse.session import materialize
from tillhouse.sources.topics import read_topic, stream_table
from tillhouse.storage.tables import read_table
from tillhouse.streaming.landing import follow_web_events
from tillhouse.streaming.runtime import StreamRun, await_all


def train_ratings(
    spark: SparkSession,
    order_events: str,
    registry: str,
    blocks: int = AlsSettings.blocks,
) -> None:
    """Train, register and activate the purchase rating model."""
    ratings_df = materialize(purchase_ratings(read_table(spark, order_events)))
    settings = replace(training.RATING_SETTINGS, blocks=blocks)
    print(
        "Registered version",
        training.train_on_ratings(ratings_df, ModelRegistry(spark, registry), settings),
    )


def train_interest(
    spark: SparkSession, events: str, registry: str, blocks: int = AlsSettings.blocks
) -> None:
    """Train, register and activate the implicit-feedback ranking model."""
    pairs_df = materialize(interaction_pairs(read_table(spark, events)))
    settings = replace(training.IMPLICIT_SETTINGS, blocks=blocks)
    print(
        "Registered version",
        training.train_on_interactions(
            pairs_df, ModelRegistry(spark, registry), settings
        ),
    )


def train_purchases(
    spark: SparkSession,
    events: str,
    registry: str,
    max_sweeps: int = 15,
    tolerance: float = 0.01,
) -> None:
    """Train the confidence-weighted purchase model until its loss converges, then activate it."""
    pairs_df = interaction_pairs(read_table(spark, events))
    print(
        *weighted.train_on_purchases(
            pairs_df, ModelRegistry(spark, registry), max_sweeps, tolerance
        ),
        sep="\n"
    )


def fold_in(spark: SparkSession, events: str, registry: str) -> None:
    """Fold new users into the ranking model without retraining, and activate the new version."""
    model_registry = ModelRegistry(spark, registry)
    updated_model = weighted.fold_in_users(
        model_registry.load(), interaction_pairs(read_table(spark, events))
    )
    print(
        "Registered version",
        model_registry.register(updated_model, "fold_in_users", {}),
    )


def tune(
    spark: SparkSession, order_events: str, registry: str, holdout_from: datetime
) -> None:
    """Tune the rating model's hyperparameters on held-out purchases and activate the best model."""
    ratings_df = materialize(purchase_ratings(read_table(spark, order_events)))
    evaluation.search_parameters(
        *split_holdout(ratings_df, holdout_from), ModelRegistry(spark, registry)
    ).show(truncate=False)


def retrain(
    spark: SparkSession,
    silver: str,
    order_events: str,
    registry: str,
    alerts: str,
    watch_from: datetime,
    holdout_from: datetime,
) -> None:
    """Retrain the rating model if order amounts have drifted, and activate it if it performs better."""
    input_dfs = read_table(spark, silver), read_table(spark, order_events)
    retrain_on_drift(
        *input_dfs, ModelRegistry(spark, registry), alerts, watch_from, holdout_from
    ).show()


def activate(spark: SparkSession, registry: str, version: int) -> None:
    """Activate a registered model version for serving, for example to roll back."""
    ModelRegistry(spark, registry).activate(version)


def precompute(
    spark: SparkSession, registry: str, target: str, count: int = DEFAULT_COUNT
) -> None:
    """Overwrite the table of top-k products per user using the active model."""
    publish_top_products(ModelRegistry(spark, registry).load(), target, count)


def serve(
    spark: SparkSession,
    requests: str,
    events: str,
    registry: str,
    responses: str,
    refused: str,
) -> None:
    """Serve a table of recommendation requests using the active model, live sessions and popularity."""
    events_df = read_table(spark, events)
    model = ModelRegistry(spark, registry).load()
    pairs_df = materialize(interaction_pairs(events_df))
    serving.serve(
        read_table(spark, requests), model, pairs_df, events_df, responses, refused
    )


def live_recommendations(
    spark: SparkSession, events: str, registry: str, target: str, run: StreamRun
) -> None:
    """Maintain recommendations for each active user from the active model and the user's session."""
    await_all(
        maintain_live_lists(
            stream_table(spark, events),
            ModelRegistry(spark, registry).load(),
            target,
            run,
        )
    )


def topic_recommendations(
    spark: SparkSession,
    topic: str,
    registry: str,
    target: str,
    dead_letters: str,
    run: StreamRun,
) -> None:
    """Maintain recommendations for every user in the web events topic, including cold-start users."""
    job = partial(
        maintain_live_lists,
        model=ModelRegistry(spark, registry).load(),
        path=target,
        with_strangers=True,
    )
    await_all(*follow_web_events(read_topic(spark, topic), job, dead_letters, run))
