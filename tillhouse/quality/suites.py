"""Declarative validation rules for plain or weighted datasets. Failures are reported as results, not raised."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all, union_labelled
from tillhouse.operators.joins import salted_join
from tillhouse.operators.weights import (
    WEIGHT,
    collapse_duplicates,
    count_rows,
    ensure_weights,
)
from tillhouse.quality.declarations import load_config

CHECKS = ("not_null", "unique", "between")


@dataclass(frozen=True)
class Rule:
    """A check on a single column. ``unique`` and ``between`` ignore nulls, and bounds are inclusive."""

    column: str
    check: str
    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        if self.check not in CHECKS:
            raise ValueError(f"Unknown check {self.check!r}. The checks are {CHECKS}.")

    @property
    def name(self) -> str:
        """The rule's name in validation results."""
        return f"{self.column}_{self.check}"

    @property
    def is_per_row(self) -> bool:
        """Whether the rule can be evaluated on each row independently."""
        return self.check != "unique"

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true where a row violates this per-row rule."""
        value = F.col(self.column)
        if self.check == "not_null":
            return value.isNull()
        return F.coalesce(
            (value < F.lit(self.low)) | (value > F.lit(self.high)), F.lit(False)
        )


@dataclass(frozen=True)
class Suite:
    """A named set of rules."""

    name: str
    rules: tuple[Rule, ...]

    def rule(self, name: str) -> Rule:
        """Return the rule with the given name."""
        return {rule.name: rule for rule in self.rules}[name]


def load_suite(name: str, path: str | None = None) -> Suite:
    """Load a suite from a TOML file. Defaults to the built-in suites."""
    return Suite(
        name,
        tuple(Rule(**rule) for rule in load_config("suites.toml", path)[name]["rules"]),
    )


def validate(df: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Return one result per rule, validating each group separately if ``by`` is given.

    All per-row rules share one scan. Only uniqueness checks shuffle, and only the checked column. In addition to
    ``failing_rows``, range checks report the observed min and max, and uniqueness checks report ``repeated_values``.
    """
    row_rules = [rule for rule in suite.rules if rule.is_per_row]
    results = [
        _uniqueness_result(df, rule, by) for rule in suite.rules if not rule.is_per_row
    ]
    if row_rules:
        metrics = (
            ensure_weights(df)
            .groupBy(*by)
            .agg(F.array(*map(_per_row_result, row_rules)).alias("results"))
        )
        results.append(metrics.select(*by, F.explode("results").alias("result")))
    return (
        union_all(results)
        .groupBy(*by)
        .agg(
            F.collect_list("result").alias("results"),
            F.every("result.passed").alias("suite_passed"),
        )
        .select(*by, F.inline("results"), "suite_passed")
    )


def run_suite(
    datasets: Mapping[str, DataFrame], suite: Suite, results_path: str
) -> DataFrame:
    """Validate the named datasets, append the results to ``results_path``, and return this run's results."""
    run_at = datetime.now(UTC)
    results = union_labelled(
        {name: validate(df, suite) for name, df in datasets.items()}, "dataset"
    )
    results = results.withColumns(
        {"suite_name": F.lit(suite.name), "run_at": F.lit(run_at)}
    )
    results.write.mode("append").parquet(results_path)
    all_results = results.sparkSession.read.schema(results.schema).parquet(results_path)
    return all_results.filter(
        (F.col("run_at") == run_at) & (F.col("suite_name") == suite.name)
    )


def count_failures_by(df: DataFrame, suite: Suite, id_col: str) -> DataFrame:
    """Count failing rows per rule and value of ``id_col``."""
    failures = {}
    for rule in suite.rules:
        if rule.is_per_row:
            failures[rule.name] = collapse_duplicates(
                df.filter(rule.is_broken()), id_col
            )
        elif rule.column == id_col:
            failures[rule.name] = _find_duplicate_values(df, rule)
        else:
            duplicates = _find_duplicate_values(df, rule).drop(WEIGHT)
            failures[rule.name] = collapse_duplicates(
                salted_join(df, duplicates, [rule.column]), id_col
            )
    return union_labelled(failures, "rule_name").withColumnRenamed(
        WEIGHT, "failing_rows"
    )


def _is_duplicate(rule: Rule) -> Column:
    return F.isnotnull(rule.column) & (F.col(WEIGHT) > 1)


def _find_duplicate_values(df: DataFrame, rule: Rule) -> DataFrame:
    return collapse_duplicates(df, rule.column).filter(_is_duplicate(rule))


def _uniqueness_result(df: DataFrame, rule: Rule, by: Sequence[str]) -> DataFrame:
    is_duplicate = _is_duplicate(rule)
    result = _build_result_struct(
        rule,
        failing_rows=count_rows(is_duplicate),
        repeated_values=F.count_if(is_duplicate),
    )
    return (
        collapse_duplicates(df, *by, rule.column)
        .groupBy(*by)
        .agg(result.alias("result"))
    )


def _per_row_result(rule: Rule) -> Column:
    min_max = (
        {"lowest": F.min(rule.column), "highest": F.max(rule.column)}
        if rule.check == "between"
        else {}
    )
    return _build_result_struct(
        rule, failing_rows=count_rows(rule.is_broken()), **min_max
    )


def _build_result_struct(
    rule: Rule,
    failing_rows: Column,
    repeated_values: Column | None = None,
    lowest: Column | None = None,
    highest: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("check_name"),
        count_rows().alias("row_count"),
        failing_rows.alias("failing_rows"),
        F.lit(repeated_values).cast("bigint").alias("repeated_values"),
        F.lit(lowest).cast("double").alias("observed_min"),
        F.lit(highest).cast("double").alias("observed_max"),
        (failing_rows == 0).alias("passed"),
    )
