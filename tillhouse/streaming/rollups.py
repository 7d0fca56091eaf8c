"""Incremental aggregates that stay correct when late data updates, regroups or deletes records already counted.

Spark cannot aggregate the updates of another streaming aggregate. Instead, a job stores its detail records (orders,
sessions) as keyed state, and each micro-batch retracts the old contributions of changed records and adds the new
ones. Read, shuffle and write volumes scale with the batch size, not with the size of the history or of the
affected group (such as a day or user).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.views import build_summed_rows_view
from tillhouse.streaming.runtime import BatchHandler
from tillhouse.streaming.sinks import make_batch_table_writer
from tillhouse.streaming.state import Fold, TableFold, fold_by_key

# 1 for an inserted record, -1 for a retracted one.
SIGN_COLUMN = "sign"


def compute_signed_changes(
    df: DataFrame, keys: Sequence[str], fold: Fold, fold_table: TableFold | None = None
) -> DataFrame:
    """Reduce each key's rows with ``fold`` and emit the resulting insertions and retractions. Requires update mode."""

    def build_signed_diff(left: str, right: str, sign: int) -> Column:
        return F.transform(
            F.array_except(left, right),
            lambda record: record.withField(SIGN_COLUMN, F.lit(sign)),
        )

    changes = F.concat(
        build_signed_diff("before", "after", -1),
        build_signed_diff("after", "before", 1),
    )
    return fold_by_key(df, keys, fold, fold_table).select(*keys, F.inline(changes))


@dataclass(frozen=True)
class Rollup:
    """An incremental aggregate that computes a record count (in the column ``count``) and ``sums`` by ``groups``.

    Readers see only non-empty groups, projected through the SQL select list ``shown``. If ``counted`` is set, only
    records matching that predicate are aggregated.
    """

    groups: Mapping[str, Column]
    count: str
    sums: Mapping[str, Column]
    shown: Sequence[str]
    counted: Column | None = None

    def writer(self, changes: DataFrame, path: str) -> BatchHandler:
        """Return a handler that writes the aggregate deltas of each ``compute_signed_changes`` batch to ``path``."""
        deltas = self._corrections(changes)
        totals_sql = build_summed_rows_view(deltas.columns, list(self.groups))
        write_batch = make_batch_table_writer(
            deltas,
            path,
            f"SELECT {', '.join(self.shown)} FROM ({totals_sql}) WHERE {self.count} > 0",
        )
        return lambda batch, batch_id: write_batch(self._corrections(batch), batch_id)

    def _corrections(self, changes: DataFrame) -> DataFrame:
        is_insert = F.col(SIGN_COLUMN) > 0
        filtered_changes = (
            changes if self.counted is None else changes.filter(self.counted)
        )
        return filtered_changes.groupBy(
            *(group.alias(name) for name, group in self.groups.items())
        ).agg(
            F.sum(SIGN_COLUMN).alias(self.count),
            *(
                F.sum(F.when(is_insert, value).otherwise(-value)).alias(name)
                for name, value in self.sums.items()
            ),
        )
