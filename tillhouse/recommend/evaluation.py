"""Model evaluation and hyperparameter search on holdout data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.recommend.model import AlsSettings, FactorModel
from tillhouse.recommend.registry import ModelRegistry, Run
from tillhouse.recommend.top_k import DEFAULT_COUNT, recommend_top_products
from tillhouse.recommend.training import (
    RATING_SETTINGS,
    TrainingSet,
    fit_on_interactions,
)
from tillhouse.session import run_concurrently, materialize


def holdout_errors(
    train_df: DataFrame, holdout_df: DataFrame, settings: AlsSettings = RATING_SETTINGS
) -> DataFrame:
    """Predict holdout ratings for known users and products, adding the model and mean-rating baseline RMSE."""
    model = TrainingSet.of(train_df).fit(settings)
    predictions = materialize(
        model.score(holdout_df.select("user_id", "product_id", "rating"), "prediction")
    )
    (mean_rating,) = train_df.agg(F.avg("rating")).first()

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))

    metrics = predictions.agg(
        rmse(F.col("prediction")).alias("rmse"),
        rmse(F.lit(mean_rating)).alias("baseline_rmse"),
    )
    return predictions.withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in metrics.first().asDict().items()
        }
    )


def search_parameters(
    train_df: DataFrame,
    holdout_df: DataFrame,
    registry: ModelRegistry,
    ranks: Sequence[int] = (5, 10),
    reg_params: Sequence[float] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Run a parallel grid search, log each run, and save and activate the best model.

    Selects the lowest holdout RMSE, breaking ties by lowest rank, then lowest regularization.
    Returns the new run records.
    """
    training_set = TrainingSet.of(train_df)
    grid = [
        replace(RATING_SETTINGS, rank=rank, reg_param=reg)
        for rank, reg in sorted(product(ranks, reg_params))
    ]

    def run_trial(settings: AlsSettings) -> tuple[FactorModel, dict]:
        model = training_set.fit(settings)
        rmse, test_count = model.rmse(holdout_df)
        return model, {
            "train_count": training_set.size,
            "test_count": test_count,
            "rmse": rmse,
        }

    trials = run_concurrently(
        registry.spark, [partial(run_trial, settings) for settings in grid]
    )
    best_model, _ = min(trials, key=lambda trial: trial[1]["rmse"] or 0.0)
    version = registry.save(best_model)
    records = registry.log(
        *(
            Run(
                "search_parameters",
                model.settings,
                metrics,
                version if model is best_model else None,
            )
            for model, metrics in trials
        )
    )
    registry.activate(version)
    return records


def evaluate_ranking(
    train_df: DataFrame,
    holdout_df: DataFrame,
    registry: ModelRegistry,
    count: int = DEFAULT_COUNT,
) -> DataFrame:
    """Count holdout hits for the model and a popularity baseline, for each user present in both splits.

    Logs precision at ``count`` for both to the registry.
    """
    model = fit_on_interactions(train_df)
    popularity = (
        train_df.groupBy("product_id").count().orderBy(F.desc("count"), "product_id")
    )
    popular_ids = [row.product_id for row in popularity.take(count)]

    holdout_users = holdout_df.select(
        "user_id", F.lit(count).alias("wanted")
    ).distinct()
    recommendations = materialize(
        recommend_top_products(model, holdout_users)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_rank", "product_id")))[
                "product_id"
            ].alias("recommended")
        )
    )
    hits = materialize(
        holdout_df.join(recommendations, "user_id")
        .groupBy("user_id", "recommended")
        .agg(
            F.count("*").alias("test_products"),
            F.count_if(F.array_contains("recommended", F.col("product_id"))).alias(
                "model_hits"
            ),
            F.count_if(F.col("product_id").isin(popular_ids)).alias("popular_hits"),
        )
    )
    precisions = hits.agg(
        *(
            (F.avg(f"{name}_hits") / count).alias(f"{name}_precision_at_{count}")
            for name in ("model", "popular")
        )
    )
    registry.log(Run("evaluate_ranking", model.settings, precisions.first().asDict()))
    return hits
