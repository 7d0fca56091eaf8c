"""Confidence-weighted ALS (Hu, Koren and Volinsky, 2008) implemented with joins and aggregations.

The loss is the confidence-weighted squared preference error summed over all user-product pairs, plus an L2
penalty of ``reg_param`` times the squared norms of all factor vectors. Unobserved pairs have preference 0
and confidence 1.

MLlib's ALS is not a substitute: it scales regularization by each vector's interaction count, does not report
the loss per iteration, and cannot fold in new users against fixed product factors.

To update one factor matrix, each pair is joined to the fixed factors and the normal equations are summed
per id. This is a regular aggregation, so partial aggregation absorbs the skew from popular products. All
unobserved pairs are accounted for by a single rank-by-rank Gram matrix.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import repeated_join
from tillhouse.recommend import kernels
from tillhouse.recommend.interactions import ALPHA
from tillhouse.recommend.model import AlsSettings, FactorModel
from tillhouse.recommend.registry import ModelRegistry
from tillhouse.session import materialize

ITERATION_SCHEMA = "sweep int, loss double, zero_loss double, converged boolean"

# Factor matrices with fewer values than this (32 MB) are broadcast; larger ones are shuffled.
MAX_BROADCAST_NUMBERS = 4_000_000


@dataclass(frozen=True)
class IterationResult:
    """The loss after one ALS iteration, along with the baseline loss for all-zero factors."""

    sweep: int
    loss: float
    zero_loss: float
    converged: bool


@dataclass(frozen=True)
class _FactorMatrix:
    """Checkpointed user or product factors, with the aggregates needed by the next step.

    ``gram`` is the upper triangle of the Gram matrix, and ``gain`` is the loss reduction relative to
    all-zero factors.
    """

    kind: str
    vectors: DataFrame
    count: int
    gram: np.ndarray
    gain: float


@dataclass(frozen=True)
class _LossConfig:
    """Whether the loss includes unobserved pairs, and whether regularization scales with interaction count."""

    absent_pairs: bool = True
    penalty_per_pair: bool = False


_FactorJoin = Callable[[_FactorMatrix], DataFrame]
"""Joins each user-product pair to its ``factors`` from the given factor matrix."""


def fit_weighted(
    pairs: DataFrame, settings: AlsSettings, tolerance: float | None = None
) -> tuple[FactorModel, list[IterationResult]]:
    """Fit ALS on pairs with ``preference`` and ``confidence`` columns. Return the model and iteration history.

    If ``tolerance`` is set, training stops early once the relative loss improvement falls below it.
    """
    # Partition by user so that each iteration aggregates a user's pairs map-side, before the shuffle.
    pairs = materialize(
        pairs.select("user_id", "product_id", "preference", "confidence").hint(
            "rebalance", "user_id"
        )
    )
    zero_loss = (
        pairs.agg(F.sum(F.col("confidence") * F.col("preference") ** 2)).first()[0]
        or 0.0
    )
    products = _init_factors("product", pairs, settings)
    history = []
    with _prepare_factor_join(pairs, settings.rank) as join_factors:
        for iteration in range(1, settings.max_iter + 1):
            users = _solve_factors("user", join_factors, products, settings)
            products = _solve_factors("product", join_factors, users, settings)
            # With optimal product factors, the error plus product regularization equals zero_loss minus their gain.
            loss = (
                zero_loss
                - products.gain
                + settings.reg_param
                * float(users.gram @ _packed_identity(settings.rank))
            )
            converged = bool(
                history
                and tolerance
                and history[-1].loss - loss < tolerance * history[-1].loss
            )
            history.append(IterationResult(iteration, loss, zero_loss, converged))
            if converged:
                break
    return (
        FactorModel(
            _to_factors_df(users, products),
            replace(settings, max_iter=len(history), blocks=0),
        ),
        history,
    )


def fit_ratings(ratings: DataFrame, settings: AlsSettings) -> DataFrame:
    """Minimize MLlib's ALS loss on (user, product, rating) rows, without its limit of one task per user or product.

    Returns the kind, id and factors of every vector.
    """
    pairs = ratings.toDF("user_id", "product_id", "rating")
    rating = F.col("rating")
    preference, confidence = (
        (F.lit(1.0), 1 + ALPHA * rating) if settings.implicit else (rating, F.lit(1.0))
    )
    pairs = materialize(pairs.hint("rebalance", "user_id")).withColumns(
        {"preference": preference, "confidence": confidence}
    )
    loss_config = _LossConfig(absent_pairs=settings.implicit, penalty_per_pair=True)
    users = _init_factors("user", pairs, settings, length=1.0)
    with _prepare_factor_join(pairs, settings.rank) as join_factors:
        for _ in range(settings.max_iter):
            products = _solve_factors(
                "product", join_factors, users, settings, loss_config
            )
            users = _solve_factors(
                "user", join_factors, products, settings, loss_config
            )
    return _to_factors_df(users, products).drop("id_index")


def train_on_purchases(
    pairs: DataFrame,
    registry: ModelRegistry,
    max_sweeps: int = 5,
    tolerance: float | None = None,
) -> list[IterationResult]:
    """Train an implicit-feedback model on purchases, register it with its loss metrics, and activate it."""
    model, history = fit_weighted(
        pairs, AlsSettings(max_iter=max_sweeps, implicit=True), tolerance
    )
    registry.register(
        model,
        "train_on_purchases",
        {"loss": history[-1].loss, "zero_loss": history[-1].zero_loss},
    )
    return history


def fold_in_users(
    model: FactorModel, pairs: DataFrame, reg_param: float = 0.01
) -> FactorModel:
    """Return ``model`` with factors added for the new users in ``pairs``. Existing factors are unchanged.

    As in the product ranking model, every pair has preference 1. Pairs with unknown products are dropped.
    """
    settings = replace(model.settings, reg_param=reg_param)
    new_user_pairs = pairs.join(model.users, "user_id", "left_anti").withColumn(
        "preference", F.lit(1)
    )
    products = _checkpoint_factors(
        "product",
        model.products.toDF("source_id", "factors").withColumn("gain", F.lit(0.0)),
        settings,
    )
    with _prepare_factor_join(new_user_pairs, settings.rank) as join_factors:
        new_user_factors = _to_factors_df(
            _solve_factors("user", join_factors, products, settings)
        )
    return replace(model, vectors=model.vectors.unionByName(new_user_factors))


def _init_factors(
    kind: str, pairs: DataFrame, settings: AlsSettings, length: float | None = None
) -> _FactorMatrix:
    """Initialize factors from hashes so that task retries are deterministic.

    Values range from -1 to 1, or are scaled to a vector norm of about ``length`` if it is given.
    """
    scale = 1.0 if length is None else length * (3 / settings.rank) ** 0.5
    entries = (
        f"xxhash64(source_id, {settings.seed}, {i}) / pow(2, 63) * {scale}D"
        for i in range(settings.rank)
    )
    ids = pairs.select(F.col(f"{kind}_id").alias("source_id")).distinct()
    return _checkpoint_factors(
        kind,
        ids.selectExpr("*", f"array({', '.join(entries)}) AS factors", "0d AS gain"),
        settings,
    )


@contextmanager
def _prepare_factor_join(pairs: DataFrame, rank: int) -> Iterator[_FactorJoin]:
    """Yield a join function that broadcasts small factor matrices and reuses pre-partitioned pairs for large ones."""
    with ExitStack() as stack:

        @cache
        def get_repeated_join(key: str) -> Callable[[DataFrame], DataFrame]:
            return stack.enter_context(repeated_join(pairs, [key]))

        def join_factors(matrix: _FactorMatrix) -> DataFrame:
            key = f"{matrix.kind}_id"
            vectors = matrix.vectors.withColumnRenamed("source_id", key)
            if matrix.count * rank < MAX_BROADCAST_NUMBERS:
                return pairs.join(F.broadcast(vectors), key)
            return get_repeated_join(key)(vectors)

        yield join_factors


def _solve_factors(
    kind: str,
    join_factors: _FactorJoin,
    fixed_factors: _FactorMatrix,
    settings: AlsSettings,
    loss_config: _LossConfig = _LossConfig(),
) -> _FactorMatrix:
    """Solve for the user or product factors that minimize the loss, given ``fixed_factors``."""
    pairs = join_factors(fixed_factors)
    target_sql = ", ".join(
        f"sum(confidence * preference * factors[{i}])" for i in range(settings.rank)
    )
    equations = pairs.groupBy(F.col(f"{kind}_id").alias("source_id")).agg(
        F.expr(
            f"{_gram_sql(settings.rank, f'confidence - {int(loss_config.absent_pairs)}')} AS gram"
        ),
        F.expr(f"array({target_sql}) AS target"),
        (F.count("*") if loss_config.penalty_per_pair else F.lit(1)).alias("penalties"),
    )
    base_gram = fixed_factors.gram * loss_config.absent_pairs
    penalty = settings.reg_param * _packed_identity(settings.rank)
    as_matrix = kernels.as_matrix
    as_lists = kernels.as_lists
    solve_symmetric = kernels.solve_symmetric

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            targets = as_matrix(batch["target"])
            grams = (
                as_matrix(batch["gram"])
                + base_gram
                + np.outer(batch["penalties"], penalty)
            )
            factors = solve_symmetric(grams, targets)
            gain = (factors * targets).sum(axis=1)
            yield pa.record_batch(
                {
                    "source_id": batch["source_id"],
                    "factors": as_lists(factors),
                    "gain": gain,
                }
            )

    output_schema = f"source_id {dict(pairs.dtypes)[f'{kind}_id']}, factors array<double>, gain double"
    return _checkpoint_factors(
        kind, equations.mapInArrow(solve, output_schema), settings
    )


def _checkpoint_factors(
    kind: str, vectors: DataFrame, settings: AlsSettings
) -> _FactorMatrix:
    """Checkpoint the factors to truncate their lineage, collecting their aggregates in the same pass."""
    observation = Observation()
    metric_exprs = (
        F.count("*").alias("count"),
        F.expr(f"{_gram_sql(settings.rank)} AS gram"),
        F.sum("gain").alias("gain"),
    )
    checkpointed = materialize(vectors.observe(observation, *metric_exprs).drop("gain"))
    metrics = observation.get
    if not metrics.get("count"):
        return _FactorMatrix(
            kind, checkpointed, 0, np.zeros_like(_packed_identity(settings.rank)), 0.0
        )
    return _FactorMatrix(
        kind, checkpointed, metrics["count"], np.array(metrics["gram"]), metrics["gain"]
    )


def _gram_sql(rank: int, weight: str = "1") -> str:
    """Build the SQL aggregate for the upper triangle of the weighted Gram matrix of ``factors``."""
    entries = (
        f"sum(({weight}) * factors[{i}] * factors[{j}])"
        for i, j in zip(*np.triu_indices(rank))
    )
    return f"array({', '.join(entries)})"


def _packed_identity(rank: int) -> np.ndarray:
    return np.eye(rank)[np.triu_indices(rank)]


def _to_factors_df(*matrices: _FactorMatrix) -> DataFrame:
    vectors = union_labelled(
        {matrix.kind: matrix.vectors for matrix in matrices}, "kind"
    )
    return vectors.select(
        "kind", "source_id", F.lit(None).cast("int").alias("id_index"), "factors"
    )
