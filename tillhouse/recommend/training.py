"""Train factor models with alternating least squares, using MLlib unless a hot key would overload its block."""

from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import from_records, union_labelled
from tillhouse.recommend.indexing import build_index, extend_index, select_by_kind
from tillhouse.recommend.interactions import ALPHA
from tillhouse.recommend.model import FACTORS_SCHEMA, AlsSettings, FactorModel
from tillhouse.recommend.registry import ModelRegistry
from tillhouse.recommend.weighted import fit_ratings
from tillhouse.session import materialize

RATING_SETTINGS = AlsSettings()

# Confidence weights are about 40 times the weight of a rating, so the implicit model needs stronger regularization.
IMPLICIT_SETTINGS = AlsSettings(reg_param=1.0, implicit=True)

# MLlib solves each user or product in one task, so an id may have at most this multiple of the mean ratings per block.
MAX_BLOCK_SKEW = 1.25


@dataclass(frozen=True)
class TrainingSet:
    """Integer-indexed ratings, prepared once and reused across fits.

    ``size`` is the total rating count, and ``busiest`` is the largest count for any one user or product.
    """

    ratings: DataFrame
    index: DataFrame
    size: int
    busiest: int

    @classmethod
    def of(cls, ratings: DataFrame, index: DataFrame | None = None) -> "TrainingSet":
        """Index materialized ``user_id``, ``product_id``, ``rating`` rows, building an id mapping if none is given."""
        index = materialize(build_index(ratings)) if index is None else index
        indexed = materialize(
            ratings.join(select_by_kind(index, "user", "id_index", "user"), "user_id")
            .join(select_by_kind(index, "product", "id_index", "item"), "product_id")
            .select("user", "item", "rating")
        )
        counts_per_id = (
            indexed.select(F.posexplode(F.array("user", "item")))
            .groupBy("pos", "col")
            .count()
        )
        id_occurrences, max_ratings_per_id = counts_per_id.agg(
            F.sum("count"), F.max("count")
        ).first()
        return cls(indexed, index, (id_occurrences or 0) // 2, max_ratings_per_id or 0)

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit a model. With ``settings.implicit``, every pair is a positive with confidence 1 + ALPHA * rating."""
        spark = self.ratings.sparkSession
        if not self.size:
            return FactorModel(from_records(spark, [], FACTORS_SCHEMA), settings)
        if self.busiest * settings.blocks > MAX_BLOCK_SKEW * self.size:
            settings = replace(settings, blocks=0)
        factors = (
            self._fit_in_blocks(settings)
            if settings.blocks
            else fit_ratings(self.ratings, settings)
        )
        vectors = self.index.join(
            factors.toDF("kind", "id_index", "factors"), ["kind", "id_index"]
        ).select(
            "kind", "source_id", "id_index", F.col("factors").cast("array<double>")
        )
        return FactorModel(materialize(vectors), settings)

    def _fit_in_blocks(self, settings: AlsSettings) -> DataFrame:
        als = ALS(
            rank=settings.rank,
            maxIter=settings.max_iter,
            regParam=settings.reg_param,
            implicitPrefs=settings.implicit,
            alpha=ALPHA,
            seed=settings.seed,
        )
        als_model = als.setNumBlocks(settings.blocks).fit(self.ratings)
        return union_labelled(
            {"user": als_model.userFactors, "product": als_model.itemFactors}, "kind"
        )


def train_on_ratings(
    ratings: DataFrame, registry: ModelRegistry, settings: AlsSettings = RATING_SETTINGS
) -> int:
    """Fit the weekly model on materialized purchase ratings, register it with its training RMSE, and activate it."""
    training_set = TrainingSet.of(
        ratings, extend_index(ratings, registry.index_path, registry.next_version())
    )
    model = training_set.fit(settings)
    rmse, rating_count = model.rmse(ratings)
    return registry.register(
        model, "train_on_ratings", {"rating_count": rating_count, "train_rmse": rmse}
    )


def fit_on_interactions(
    pairs: DataFrame, settings: AlsSettings = IMPLICIT_SETTINGS
) -> FactorModel:
    """Fit the ranking model on materialized interaction pairs, treating each as positive implicit feedback."""
    return TrainingSet.of(pairs.withColumnRenamed("interactions", "rating")).fit(
        settings
    )


def train_on_interactions(
    pairs: DataFrame, registry: ModelRegistry, settings: AlsSettings = IMPLICIT_SETTINGS
) -> int:
    """Fit, register and activate the ranking model."""
    return registry.register(
        fit_on_interactions(pairs, settings),
        "train_on_interest",
        {"pair_count": pairs.count()},
    )
