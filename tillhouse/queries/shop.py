"""Access to the shop's raw tables, and the cutoff dates shared by the queries."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import epoch_ms
from tillhouse.plans import models
from tillhouse.plans.lake import clean_orders
from tillhouse.session import create_scratch_folder
from tillhouse.sources.topics import replay_topic, stream_table
from tillhouse.streaming.landing import follow_web_events
from tillhouse.streaming.runtime import StreamRun, await_all

# Cutoffs for the first and second incremental runs, and the end of the dataset.
FIRST_RUN = datetime(2026, 2, 1, tzinfo=UTC)
SECOND_RUN = datetime(2026, 2, 8, tzinfo=UTC)
PRESENT = datetime(2026, 2, 15, tzinfo=UTC)

# Number of input micro-batches for stateful jobs. Ordering is not guaranteed.
REPLAY_BATCHES = 3

_STAGING_MODELS = {
    "raw_orders": models.STG_ORDERS,
    "raw_payments": models.STG_PAYMENTS,
    "raw_web_events": models.STG_WEB_EVENTS,
}


def is_before(millis_column: str, cutoff: datetime) -> Column:
    """Return a predicate that is true when an epoch-millisecond column is earlier than ``cutoff``."""
    return F.col(millis_column) < epoch_ms(cutoff)


@dataclass(frozen=True)
class Shop:
    """Context for one query run, providing the raw tables in ``data_dir`` and a scratch directory."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def scratch(self) -> str:
        """The scratch directory for this run."""
        return create_scratch_folder(self.spark)

    def path(self, table_name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.parquet(self.path(table_name))

    def stream(self, table_name: str, num_batches: int = 1) -> DataFrame:
        """Read a raw table as a stream."""
        return stream_table(self.spark, self.path(table_name), num_batches)

    def replay(self, table_name: str) -> DataFrame:
        """Replay a topic's stored messages in offset order across several micro-batches."""
        return replay_topic(self.spark, self.path(table_name), REPLAY_BATCHES)

    def topics(self) -> dict[str, DataFrame]:
        """Return the stored messages of both topics, keyed by topic name."""
        return {
            "orders": self.table("order_log"),
            "web_events": self.table("web_event_log"),
        }

    def current_orders(self) -> DataFrame:
        """Return the raw orders with the silver cleaning rules applied."""
        return clean_orders(self.table("raw_orders"))

    def staged(self, table_name: str) -> DataFrame:
        """Read a raw table and apply its staging model."""
        return models.apply_staging_model(
            self.table(table_name), _STAGING_MODELS[table_name]
        )

    def orders_mart(self) -> DataFrame:
        """Build the weighted orders mart from the raw tables without publishing it."""
        return models.weighted_orders_mart(
            self.staged("raw_orders"), self.staged("raw_payments")
        )

    def output(self, name: str) -> str:
        """Return an output path in this run's scratch directory."""
        return f"{self.scratch}/{name}"

    def stream_run(self) -> StreamRun:
        """Return the run configuration for a checkpointed stream that stops once it has caught up."""
        return StreamRun(self.output("checkpoint"))

    def backfill(self, table_name: str) -> StreamRun:
        """Return the ``stream_run`` configuration with its backlog set to a raw table's row count."""
        return replace(self.stream_run(), backlog=self.table(table_name).count())

    def follow_raw_events(self, job: Callable[..., StreamingQuery]) -> None:
        """Run a streaming job on all raw web events in several micro-batches."""
        job(
            self.stream("raw_web_events", REPLAY_BATCHES),
            run=self.backfill("raw_web_events"),
        ).awaitTermination()

    def follow_web_events(self, job: Callable[..., StreamingQuery]) -> None:
        """Run a streaming job on the entire web events topic, routing invalid messages to the dead-letter table."""
        messages = self.replay("web_event_log")
        run = self.backfill("web_event_log")
        await_all(*follow_web_events(messages, job, self.output("dead_letters"), run))
