"""Registry of model versions, run history and the active version. Assumes a single writer at a time."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import from_records
from tillhouse.recommend.model import AlsSettings, FactorModel
from tillhouse.storage import files

RUN_SCHEMA = (
    "job string, model_version int, metrics map<string,double>, "
    "settings struct<rank:int,max_iter:int,reg_param:double,implicit:boolean,seed:bigint,blocks:int>"
)


@dataclass(frozen=True)
class Run:
    """A job run's settings and metrics, and its model version if the model was saved."""

    job: str
    settings: AlsSettings
    metrics: Mapping[str, float | None]
    model_version: int | None = None


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of immutable model versions, numbered from 1."""

    spark: SparkSession
    root: str

    @property
    def index_path(self) -> str:
        """Path to the id mapping shared across training runs."""
        return f"{self.root}/id_index"

    def next_version(self) -> int:
        """Return the version number for the next saved model."""
        return (
            max(
                map(int, files.glob_names(self.spark, f"{self.root}/models/[0-9]*")),
                default=0,
            )
            + 1
        )

    def save(self, model: FactorModel) -> int:
        """Save a model as a new version and return the version number."""
        version = self.next_version()
        model.save(f"{self.root}/models/{version}")
        return version

    def log(self, *runs: Run) -> DataFrame:
        """Append one record per run, and return those records as stored."""
        now = datetime.now(UTC)
        records = from_records(self.spark, [asdict(run) for run in runs], RUN_SCHEMA)
        records.withColumn("recorded_at", F.lit(now)).write.mode("append").parquet(
            f"{self.root}/runs"
        )
        return self.runs().filter(F.col("recorded_at") == now).drop("is_active")

    def register(
        self,
        model: FactorModel,
        job: str,
        metrics: Mapping[str, float | None],
        activate: bool = True,
    ) -> int:
        """Save a model, log its run, activate it if ``activate`` is set, and return its version."""
        version = self.save(model)
        self.log(Run(job, model.settings, metrics, version))
        if activate:
            self.activate(version)
        return version

    def activate(self, version: int) -> None:
        """Make ``version`` the active model for serving. Pass an earlier version to roll back."""
        self.load(version)
        # Encode the activation in an empty marker file's name, so it is atomic under concurrent reads and crashes.
        files.write_text(
            self.spark,
            f"{self.root}/activations/{len(self._activations()) + 1}-{version}",
            "",
        )

    def active_version(self) -> int | None:
        """Return the active version, or None if no model has been activated."""
        _, version = max(self._activations(), default=(0, None))
        return version

    def load(self, version: int | None = None) -> FactorModel:
        """Load a model version, defaulting to the active one."""
        version = version or self.active_version()
        if version is None:
            raise FileNotFoundError(f"The registry at {self.root} has no active model.")
        return FactorModel.load(self.spark, f"{self.root}/models/{version}")

    def runs(self) -> DataFrame:
        """Return all run records, with ``is_active`` flagging the active version's run."""
        records = self.spark.read.schema(
            f"{RUN_SCHEMA}, recorded_at timestamp"
        ).parquet(f"{self.root}/runs")
        is_active = F.coalesce(
            F.col("model_version") == F.lit(self.active_version()), F.lit(False)
        )
        return records.withColumn("is_active", is_active)

    def _activations(self) -> list[tuple[int, ...]]:
        """Return a (sequence number, version) tuple for every activation."""
        marker_names = files.glob_names(self.spark, f"{self.root}/activations/[0-9]*")
        return [tuple(map(int, name.split("-"))) for name in marker_names]
