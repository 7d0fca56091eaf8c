"""Test helpers for comparing results and building small inputs."""

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schemas import MESSAGE

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 2026-01-10T00:00:00Z
T0 = 1_768_003_200_000

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def utc_from_millis(millis: int) -> datetime:
    return datetime.fromtimestamp(millis / 1000, UTC)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def collect_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples, with timestamps normalized to UTC."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow()))
    return [tuple(map(_normalize_value, row)) for row in rows]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Doubles are compared with a tolerance."""
    left, right = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(df, expected.fetchall())


def make_arrow_table(rows: Iterable[Sequence], schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        (StructType.fromDDL(schema) if isinstance(schema, str) else schema).toNullable()
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_messages_df(
    spark: SparkSession, payloads: Iterable[dict | str | None], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame with one message per payload, all received at ``T0``. Dicts are serialized as JSON."""
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return make_df(
        spark,
        [
            (offset, utc_from_millis(T0), None, text)
            for offset, text in enumerate(texts, first_offset)
        ],
        MESSAGE,
    )


def delete_last_commit(checkpoint_dir: str | Path) -> None:
    """Delete each stream's latest commit to simulate a crash just after the last batch wrote its output."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def get_state_rows_updated(query: StreamingQuery) -> dict[str, int]:
    """Return the number of state rows updated in the query's last batch, keyed by operator name."""
    return {
        operator.operatorName: operator.numRowsUpdated
        for operator in query.lastProgress.stateOperators
    }


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        (1, round(value, 5)) if isinstance(value, float) else (0, 0) for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
