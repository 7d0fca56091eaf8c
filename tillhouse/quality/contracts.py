"""Data contracts: the required columns, types, constraints and freshness SLA for each domain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from tillhouse.functions.times import HOUR_MS, epoch_ms, from_millis
from tillhouse.operators.frames import from_records, union_all
from tillhouse.quality.declarations import load_config
from tillhouse.quality.suites import Rule, Suite, validate

# The Spark types accepted for each contract type.
ACCEPTED_TYPES = {
    "text": StringType,
    "double": DoubleType,
    "integer": IntegralType,
    "date": DateType,
    "timestamp": TimestampType,
    "boolean": BooleanType,
}

CHECK_RESULT_SCHEMA = (
    "column_name string, check_name string, failing_rows bigint, passed boolean"
)


@dataclass(frozen=True)
class ContractColumn:
    """A column required by a contract. Supported constraints are ``not_null`` and ``unique``."""

    name: str
    type: str
    constraints: Sequence[str] = ()


@dataclass(frozen=True)
class Contract:
    """A domain's data contract. If ``freshness_hours`` is None, no freshness SLA applies."""

    domain: str
    columns: tuple[ContractColumn, ...]
    freshness_hours: int | None = None


def load_contracts(path: str | None = None) -> dict[str, Contract]:
    """Load contracts from a TOML file, keyed by domain. Defaults to the built-in contracts."""
    return {
        domain: Contract(
            domain,
            tuple(ContractColumn(**column) for column in config["columns"]),
            config.get("freshness_hours"),
        )
        for domain, config in load_config("contracts.toml", path).items()
    }


def check_contract(
    df: DataFrame, contract: Contract, stand_in: DataFrame | None = None
) -> DataFrame:
    """Return one row per contract column and check: ``present``, ``type`` and each constraint.

    Presence and types are checked against the schema. Data is scanned only for constraints on existing columns.
    If given, ``stand_in`` is scanned instead, as a cheaper, pre-aggregated equivalent of ``df``.
    """
    schema_results, rules = [], []
    for column in contract.columns:
        is_present = column.name in df.columns
        type_matches = is_present and isinstance(
            df.schema[column.name].dataType, ACCEPTED_TYPES[column.type]
        )
        column_results = {"present": is_present, "type": type_matches}
        if is_present:
            rules += [
                Rule(column.name, constraint) for constraint in column.constraints
            ]
        else:
            column_results |= dict.fromkeys(column.constraints, False)
        schema_results += [
            {"column_name": column.name, "check_name": check, "passed": passed}
            for check, passed in column_results.items()
        ]

    results = from_records(df.sparkSession, schema_results, CHECK_RESULT_SCHEMA)
    if not rules:
        return results
    constraint_results = validate(
        df if stand_in is None else stand_in, Suite(contract.domain, tuple(rules))
    )
    return results.unionByName(constraint_results.select(*results.columns))


def check_freshness(
    times: Mapping[str, DataFrame], contracts: Mapping[str, Contract], as_of: datetime
) -> DataFrame:
    """Check each domain's data age against its freshness SLA and compute the fraction of SLAs met.

    ``times`` holds one column per domain, of timestamps or epoch milliseconds. Times after ``as_of`` are ignored.
    """

    def to_epoch_ms(df: DataFrame) -> DataFrame:
        ((name, dtype),) = df.dtypes
        return df.select(
            (F.unix_millis(name) if dtype == "timestamp" else F.col(name)).alias("time")
        )

    as_of_ms = epoch_ms(as_of)
    latest_times = union_all(
        to_epoch_ms(df)
        .filter(F.col("time") <= as_of_ms)
        .agg(
            F.lit(domain).alias("domain_name"),
            F.max("time").alias("newest"),
            F.lit(contracts[domain].freshness_hours).cast("int").alias("limit_hours"),
        )
        for domain, df in times.items()
    )
    age_hours = (as_of_ms - F.col("newest")) / HOUR_MS
    is_fresh = F.isnull("limit_hours") | F.coalesce(
        age_hours <= F.col("limit_hours"), F.lit(False)
    )
    domain_result = F.struct(
        "domain_name",
        from_millis("newest").alias("newest_at"),
        age_hours.alias("age_hours"),
        "limit_hours",
        is_fresh.alias("is_fresh"),
    )
    compliance = F.avg(F.when(F.isnotnull("limit_hours"), is_fresh.cast("double")))
    summary = latest_times.agg(
        F.collect_list(domain_result).alias("verdicts"), compliance.alias("compliance")
    )
    return summary.select(F.inline("verdicts"), "compliance")
