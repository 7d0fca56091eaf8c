"""The daily warehouse job: publish the staging views and the marts, then test them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_labelled
from tillhouse.plans import models
from tillhouse.quality.suites import load_suite, validate
from tillhouse.session import run_concurrently
from tillhouse.storage.catalog import Schema
from tillhouse.storage.tables import resolve_relation, replace_table


@dataclass(frozen=True)
class Warehouse:
    """The warehouse's staging and marts schemas. A source is a Parquet path or ``table:<name>``."""

    spark: SparkSession
    root: str
    staging: Schema
    marts: Schema

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        staging: str = "staging",
        marts: str = "marts",
    ) -> "Warehouse":
        """Open the warehouse whose tables are stored under ``root``."""
        return cls(
            spark,
            root,
            Schema.open(spark, staging, root),
            Schema.open(spark, marts, root),
        )

    def stage_orders(self, source: str) -> DataFrame:
        """Publish the view ``stg_orders`` over raw or silver orders."""
        return self._stage("stg_orders", models.STG_ORDERS, source)

    def stage_payments(self, source: str) -> DataFrame:
        """Publish the view ``stg_payments``."""
        return self._stage("stg_payments", models.STG_PAYMENTS, source)

    def stage_web_events(self, source: str) -> DataFrame:
        """Publish the view ``stg_web_events``."""
        return self._stage("stg_web_events", models.STG_WEB_EVENTS, source)

    def publish_orders(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        """Rebuild the table ``mart_orders`` from staged orders and payments."""
        return self.marts.replace_table(
            "mart_orders", models.orders_mart(orders, payments)
        )

    def publish_revenue(self, mart_orders: DataFrame) -> DataFrame:
        """Rebuild the table ``mart_revenue`` and return it sorted by date descending."""
        return models.sort_by_date_desc(
            self.marts.replace_table("mart_revenue", models.revenue_mart(mart_orders))
        )

    def publish_campaigns(self, events: DataFrame, orders: DataFrame) -> DataFrame:
        """Rebuild the table ``mart_campaigns`` from staged events and orders."""
        return self.marts.replace_table(
            "mart_campaigns", models.campaigns_mart(events, orders)
        )

    def run(self, orders: str, payments: str, web_events: str) -> DataFrame:
        """Publish every model, then write and return a report of row counts and model test results.

        Failed tests are reported with ``passed`` set to false and do not roll back the marts.
        """
        model_dfs = {
            "stg_orders": self.stage_orders(orders),
            "stg_payments": self.stage_payments(payments),
            "stg_web_events": self.stage_web_events(web_events),
        }

        def publish_sales_marts() -> dict[str, DataFrame]:
            mart_orders = self.publish_orders(
                model_dfs["stg_orders"], model_dfs["stg_payments"]
            )
            return {
                "mart_orders": mart_orders,
                "mart_revenue": self.publish_revenue(mart_orders),
            }

        def publish_marketing_marts() -> dict[str, DataFrame]:
            return {
                "mart_campaigns": self.publish_campaigns(
                    model_dfs["stg_web_events"], model_dfs["stg_orders"]
                )
            }

        for marts in run_concurrently(
            self.spark, [publish_sales_marts, publish_marketing_marts]
        ):
            model_dfs.update(marts)
        return replace_table(_report(model_dfs), f"{self.root}/run_report")

    def _stage(
        self, name: str, model: Sequence[models.StagingColumn], source: str
    ) -> DataFrame:
        relation = resolve_relation(self.spark, source)
        source_schema = self.spark.sql(f"SELECT * FROM {relation}").schema
        return self.staging.replace_view(
            name, models.staging_sql(model, source_schema), relation
        )


def _report(model_dfs: dict[str, DataFrame]) -> DataFrame:
    counts = union_labelled(
        {
            name: df.agg(F.count("*").alias("observed"))
            for name, df in model_dfs.items()
        },
        "model",
    )
    test_results = validate(model_dfs["mart_orders"], load_suite("mart_orders")).select(
        F.lit("mart_orders").alias("model"),
        F.col("rule_name").alias("check_name"),
        F.coalesce("repeated_values", "failing_rows").alias("observed"),
        "passed",
    )
    return test_results.unionByName(
        counts.withColumns({"check_name": F.lit("row_count"), "passed": F.lit(True)})
    )
