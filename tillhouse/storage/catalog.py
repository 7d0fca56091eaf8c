"""Publish views and tables to the Spark catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import quoted
from tillhouse.storage import files
from tillhouse.storage.folders import replace_folder


@dataclass(frozen=True)
class Schema:
    """A catalog schema whose tables are stored in directories under ``location``."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str) -> "Schema":
        """Get or create the schema ``name`` under ``root``. Surrounding whitespace is stripped from the name."""
        name = name.strip()
        location = files.qualify_path(spark, f"{root}/{name}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION :location",
            {"location": location},
        )
        return cls(spark, name, location)

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def folder(self, name: str) -> str:
        """Return the storage path of a table in this schema."""
        return f"{self.location}/{name}"

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table or view in this schema."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def replace_view(
        self, name: str, columns: Sequence[str], relation: str
    ) -> DataFrame:
        """Create or replace a permanent view of the SQL expressions ``columns`` over ``relation``, and return it."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT {', '.join(columns)} FROM {relation}"
        )
        return self.spark.table(self.qualified(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a Parquet table from ``df`` and read it back. A failed job leaves the old table intact."""
        table = self.qualified(name)
        path = self.folder(name)
        replace_folder(
            df,
            path,
            save=lambda writer: writer.saveAsTable(table, "parquet", path=path),
        )
        return self.read(name)
