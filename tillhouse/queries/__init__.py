"""Entry points that take ``(spark, data_dir)``, run a job end to end and return its result.

``data_dir`` holds the shop's raw tables as ``<name>.parquet``. Each call writes its output to a new
temporary directory, so these functions suit experiments, demos and comparisons; scheduled runs call the
jobs directly with persistent paths. Incremental jobs are run multiple times, on snapshots of the data
at different points in time.

Where a result is expressible in SQL, ``sql/<name>.sql`` holds a DuckDB reference query that tests compare against.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__) / "sql"


def load_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, replacing each ``{part}`` with the contents of ``sql/part.sql``."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_/]+)\}", lambda match: load_sql(match[1]), template)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries available to ``load_sql``."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
