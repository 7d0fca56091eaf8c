"""Matrix factorization model that scores a user-product pair as the inner product of their factor vectors."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.recommend.indexing import select_by_kind
from tillhouse.storage import files

FACTORS_SCHEMA = "kind string, source_id string, id_index int, factors array<double>"


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for alternating least squares (ALS).

    MLlib partitions users and products into ``blocks``, each with its own random initialization. Use about one
    block per two million ratings. A model fitted with joins and aggregations is stored with ``blocks=0``.
    """

    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.01
    implicit: bool = False
    seed: int = 0
    blocks: int = 6


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors with their source ids (``FACTORS_SCHEMA``), and the settings used to fit them."""

    vectors: DataFrame
    settings: AlsSettings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the model saved at ``path``."""
        settings_json = files.read_text(spark, f"{path}/_settings.json")
        if settings_json is None:
            raise FileNotFoundError(f"There is no model at {path}.")
        return cls(
            spark.read.schema(FACTORS_SCHEMA).parquet(path),
            AlsSettings(**json.loads(settings_json)),
        )

    def save(self, path: str) -> None:
        """Write the vectors, ids and settings to ``path``, which must not already exist."""
        self.vectors.write.partitionBy("kind").parquet(path)
        files.write_text(
            self.vectors.sparkSession,
            f"{path}/_settings.json",
            json.dumps(asdict(self.settings)),
        )

    @property
    def users(self) -> DataFrame:
        """User factors, with columns ``user_id`` and ``user_vector``."""
        return select_by_kind(self.vectors, "user", "factors", "user_vector")

    @property
    def products(self) -> DataFrame:
        """Product factors, with columns ``product_id`` and ``product_vector``."""
        return select_by_kind(self.vectors, "product", "factors", "product_vector")

    def score(
        self, pairs: DataFrame, output_col: str, unknown: float | None = None
    ) -> DataFrame:
        """Score each pair. Pairs with an unknown user or product get ``unknown``, or are dropped if it is None.

        The vectors are materialized, so adaptive execution broadcasts them if they are small and otherwise
        splits partitions skewed by a popular product or a highly active user.
        """
        how = "inner" if unknown is None else "left"
        inner_product = " + ".join(
            f"user_vector[{i}] * product_vector[{i}]" for i in range(self.settings.rank)
        )
        joined = pairs.join(self.users, "user_id", how).join(
            self.products, "product_id", how
        )
        return joined.select(
            *pairs.columns,
            F.coalesce(F.expr(inner_product), F.lit(unknown)).alias(output_col),
        )

    def rmse(self, ratings: DataFrame) -> tuple[float | None, int]:
        """Return the root mean squared error and row count for the ratings that the model can score."""
        error = F.col("prediction") - F.col("rating")
        return tuple(
            self.score(ratings, "prediction")
            .agg(F.sqrt(F.avg(error * error)), F.count("*"))
            .first()
        )
