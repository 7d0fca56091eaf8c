"""Batch serving for a table of recommendation requests.

Each request is exploded into one row per rank, and each row is joined to the product at that rank.
The work therefore scales with the output size, regardless of how many requests and products a user or session has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import from_millis
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordered import running_totals
from tillhouse.recommend.interactions import interest_events
from tillhouse.recommend.model import FactorModel
from tillhouse.recommend.top_k import (
    DEFAULT_COUNT,
    recommend_top_products,
    popular_products,
)
from tillhouse.session import run_concurrently, materialize
from tillhouse.storage.tables import replace_table

_SESSION_KEYS = ["user_id", "session_id"]


def fallback_items(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the most popular products, one per row, for each request whose user is not in the stored ``pairs``."""
    known_users = materialize(pairs.select("user_id").distinct())
    cold_start_requests = requests.join(known_users, "user_id", "left_anti").withColumn(
        "item_count", _requested_count()
    )
    return _popular_items(cold_start_requests, pairs).select(
        "request_id",
        "item_rank",
        "user_id",
        "product_id",
        "user_count",
        "confidence_score",
        F.lit("fallback").alias("serving_mode"),
    )


def build_responses(
    requests: DataFrame, model: FactorModel, pairs: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one response per request with a non-negative count, labelled with its ``serving_mode``.

    ``fallback`` serves the most popular products to cold-start users, and ``batch_only`` uses the model's ranking.
    ``hybrid`` interleaves session products with the model's ranking, starting with a session product. Session
    products are those seen as of the request time, ordered by first interaction time descending.
    """
    valid_requests = requests.filter(_requested_count() >= 0).withColumn(
        "item_count", F.least(_requested_count(), F.lit(model.products.count()))
    )
    valid_requests = valid_requests.join(
        model.users.select("user_id", F.lit(True).alias("known")), "user_id", "left"
    )
    valid_requests, session_products = _track_session_products(valid_requests, events)
    known_user_requests = valid_requests.filter("known")
    cold_start_requests = valid_requests.filter(F.isnull("known"))

    def to_candidates(items: DataFrame, position: Column) -> DataFrame:
        return items.select(
            "request_id", position.alias("turn"), "product_id", "confidence_score"
        )

    base_position = 2 * F.col("item_rank")
    sources = [
        lambda: to_candidates(
            _popular_items(cold_start_requests, pairs), base_position
        ),
        lambda: to_candidates(_model_items(known_user_requests, model), base_position),
        lambda: to_candidates(
            _session_items(known_user_requests, session_products), base_position - 1
        ),
    ]
    recommendations = _interleave_candidates(
        union_all(run_concurrently(requests.sparkSession, sources))
    )
    mode = (
        F.when(F.isnull("known"), "fallback")
        .when(F.col("discovered") > 0, "hybrid")
        .otherwise("batch_only")
    )
    return valid_requests.join(recommendations, "request_id", "left").select(
        "request_id",
        "user_id",
        mode.alias("serving_mode"),
        "item_count",
        F.coalesce(F.slice("items", 1, "item_count"), F.array()).alias(
            "recommendations"
        ),
    )


def serve(
    requests: DataFrame,
    model: FactorModel,
    pairs: DataFrame,
    events: DataFrame,
    responses_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write and return the result of ``build_responses``, quarantining requests with a negative count."""
    replace_table(requests.filter(_requested_count() < 0), quarantine_path)
    return replace_table(
        build_responses(requests, model, pairs, events), responses_path
    )


def _requested_count() -> Column:
    return F.coalesce("num_recommendations", F.lit(DEFAULT_COUNT))


def _explode_ranks(requests: DataFrame, count: Column) -> DataFrame:
    """Explode each request into one row per ``item_rank`` from 1 to ``count``."""
    return requests.filter(count > 0).withColumn(
        "item_rank", F.explode(F.sequence(F.lit(1), count.cast("int")))
    )


def _track_session_products(
    requests: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests and the first interaction with each product in their sessions.

    Both include ``discovered``, the session's running count of distinct products as of that row's time.
    """
    first_interactions = (
        interest_events(events)
        .groupBy(*_SESSION_KEYS, "product_id")
        .agg(
            F.min(from_millis("timestamp_ms")).alias("time"),
            F.lit(1).alias("discovered"),
        )
        .join(requests.select(*_SESSION_KEYS).distinct(), _SESSION_KEYS, "left_semi")
    )
    request_events = requests.withColumnRenamed("requested_at", "time").withColumn(
        "discovered", F.lit(0)
    )
    order_by = ["time", F.asc_nulls_last("product_id"), "request_id"]
    timeline = first_interactions.unionByName(request_events, allowMissingColumns=True)
    totals = materialize(
        running_totals(timeline, _SESSION_KEYS, order_by, "discovered")
    )
    is_interaction = F.isnull("request_id")
    return totals.filter(~is_interaction).drop("product_id"), totals.filter(
        is_interaction
    ).select(*first_interactions.columns).drop("time")


def _popular_items(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join requests to popular products by rank. The join is salted because it is skewed to the first few ranks."""
    max_item_count = requests.agg(F.max("item_count")).first()[0] or 0
    ranking = materialize(popular_products(pairs, max_item_count))
    return salted_join(
        _explode_ranks(requests, F.least("item_count", F.lit(ranking.count()))),
        ranking,
        ["item_rank"],
    )


def _model_items(requests: DataFrame, model: FactorModel) -> DataFrame:
    recommendations = recommend_top_products(
        model, requests.groupBy("user_id").agg(F.max("item_count").alias("wanted"))
    )
    request_ranks = _explode_ranks(requests, F.col("item_count")).select(
        "request_id", "user_id", "item_rank"
    )
    # Map scores to [0, 1]. Values near 0.5, where scores estimate a preference, are almost unchanged.
    confidence = F.round(0.5 + F.tanh(2 * F.col("score") - 1) / 2, 3)
    return salted_join(
        request_ranks, recommendations, ["user_id", "item_rank"]
    ).withColumn("confidence_score", confidence)


def _session_items(requests: DataFrame, session_products: DataFrame) -> DataFrame:
    reverse_index = F.col("discovered") - F.col("item_rank") + 1
    request_ranks = _explode_ranks(
        requests, F.least("item_count", "discovered")
    ).withColumn("discovered", reverse_index)
    return request_ranks.join(
        session_products, [*_SESSION_KEYS, "discovered"]
    ).withColumn("confidence_score", F.lit(0.0))


def _interleave_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate each request's products and order them by earliest ``turn``.

    Confidence scores are raised where needed so that they are non-increasing down the list.
    """
    reverse_window = Window.partitionBy("request_id").orderBy(F.desc("turn"))
    entry = F.struct("turn", F.struct("product_id", "confidence_score").alias("item"))
    return (
        candidates.withColumn(
            "confidence_score", F.max("confidence_score").over(reverse_window)
        )
        .groupBy("request_id", "product_id")
        .agg(
            F.min("turn").alias("turn"),
            F.max("confidence_score").alias("confidence_score"),
        )
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list(entry))["item"].alias("items"))
    )
