"""Retrain the rating model when data drift is detected in orders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_day
from tillhouse.quality.drift import monitor_drift
from tillhouse.recommend.indexing import extend_index
from tillhouse.recommend.interactions import split_holdout, purchase_ratings
from tillhouse.recommend.registry import ModelRegistry
from tillhouse.recommend.training import TrainingSet
from tillhouse.session import materialize

DECISION_COLUMN_TYPES = {
    "retrained": "boolean",
    "previous_version": "int",
    "candidate_version": "int",
    "holdout_count": "bigint",
    "previous_rmse": "double",
    "candidate_rmse": "double",
    "active_version": "int",
}


def retrain_on_drift(
    orders: DataFrame,
    order_events: DataFrame,
    registry: ModelRegistry,
    alerts_path: str,
    monitor_from: datetime,
    holdout_from: datetime,
) -> DataFrame:
    """Check silver orders for drift, and train a candidate model if any day since ``monitor_from`` drifted.

    The candidate is trained on orders before ``holdout_from`` and compared with the active model on the same
    holdout ratings. It is always registered, but activated only if its RMSE is lower.
    Returns one row per monitored day, with its drift result and the columns in ``DECISION_COLUMN_TYPES``.
    """
    daily_drift = monitor_drift(orders, alerts_path).filter(
        F.col("order_date") >= utc_day(F.lit(monitor_from))
    )
    decision = {
        "previous_version": registry.active_version(),
        "retrained": not daily_drift.filter("drifted").isEmpty(),
    }
    if decision["retrained"]:
        decision |= _train_and_evaluate_candidate(order_events, registry, holdout_from)
    decision["active_version"] = registry.active_version()
    return daily_drift.select(
        "order_date",
        "order_count",
        "drift_score",
        "drifted",
        *(
            F.lit(decision.get(name)).cast(data_type).alias(name)
            for name, data_type in DECISION_COLUMN_TYPES.items()
        ),
    )


def _train_and_evaluate_candidate(
    order_events: DataFrame, registry: ModelRegistry, holdout_from: datetime
) -> dict:
    previous_model = registry.load()
    ratings = materialize(purchase_ratings(order_events, before=holdout_from))
    index = extend_index(ratings, registry.index_path, registry.next_version())
    candidate_model = TrainingSet.of(ratings, index).fit(previous_model.settings)

    _, holdout_df = split_holdout(purchase_ratings(order_events), holdout_from)
    predictions = candidate_model.score(
        previous_model.score(holdout_df, "previous"), "candidate"
    )
    rmse_exprs = [
        F.sqrt(F.avg((F.col(name) - F.col("rating")) ** 2)).alias(f"{name}_rmse")
        for name in ("previous", "candidate")
    ]
    metrics = (
        predictions.agg(F.count("*").alias("holdout_count"), *rmse_exprs)
        .first()
        .asDict()
    )
    improved = (
        metrics["holdout_count"] > 0
        and metrics["candidate_rmse"] < metrics["previous_rmse"]
    )
    return {
        **metrics,
        "candidate_version": registry.register(
            candidate_model, "retrain_on_drift", metrics, activate=improved
        ),
    }
