"""SQL views that select the current rows of a Parquet folder.

Some jobs store more than readers need, such as soft-deleted rows or one version per micro-batch. These jobs save a
plain SELECT statement alongside their data files, with ``{rows}`` as a placeholder for all stored rows.
``read_table`` and the warehouse apply it, and ``publish_view`` registers it in the catalog.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.operators.frames import quoted
from tillhouse.storage import files

ROWS_PLACEHOLDER = "{rows}"

# Partition column for tables written one micro-batch or load at a time.
BATCH_ID_COLUMN = "batch_id"

_VIEW_FILE = "_view.sql"


def read_view_sql(spark: SparkSession, path: str) -> str | None:
    """Return the view SQL for the folder at ``path``, or None if it has no view."""
    return files.read_text(spark, f"{path}/{_VIEW_FILE}") or None


def write_view_sql(spark: SparkSession, path: str, view_sql: str) -> None:
    """Save ``view_sql`` in a folder. Raise if it already has a different view, which means another job owns it."""
    existing_sql = read_view_sql(spark, path)
    if existing_sql is None:
        files.write_text(spark, f"{path}/{_VIEW_FILE}", view_sql)
    elif existing_sql != view_sql:
        raise ValueError(
            f"{path} is kept by another kind of job: it has other columns or keys."
        )


def build_latest_rows_view(
    columns: Sequence[str], keys: Sequence[str], *tiebreakers: str
) -> str:
    """Build view SQL that selects each key's row from the latest batch containing that key."""
    latest_expr = f"max_by(struct({_join_quoted_names(columns)}), struct({_join_quoted_names([BATCH_ID_COLUMN, *tiebreakers])})) AS newest"
    return f"SELECT newest.* FROM (SELECT {latest_expr} FROM {ROWS_PLACEHOLDER} GROUP BY {_join_quoted_names(keys)})"


def build_summed_rows_view(columns: Sequence[str], keys: Sequence[str]) -> str:
    """Build view SQL that sums the non-key columns per key across all batches."""
    sum_exprs = ", ".join(
        f"sum({quoted(name)}) AS {quoted(name)}" for name in columns if name not in keys
    )
    return f"SELECT {_join_quoted_names(keys)}, {sum_exprs} FROM {ROWS_PLACEHOLDER} GROUP BY {_join_quoted_names(keys)}"


def _join_quoted_names(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
