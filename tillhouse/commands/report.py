"""Console reporting for data quality check results."""

from pyspark.sql import DataFrame


def report_check_results(results_df: DataFrame, status_col: str = "passed") -> bool:
    """Print one line per check result and return whether ``status_col`` is true for every row."""
    all_passed = True
    for row in results_df.toLocalIterator():
        details = ", ".join(
            f"{name}={value}"
            for name, value in row.asDict().items()
            if name != status_col
        )
        print("ok    " if row[status_col] else "FAILED", details)
        all_passed &= row[status_col]
    return all_passed
