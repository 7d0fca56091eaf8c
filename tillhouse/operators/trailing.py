"""Statistics over each row's trailing time window, in linear time and without sending a whole key to one task.

A range frame would send a hot key to one task and re-aggregate the whole frame for every row. Instead, rows with
the same timestamp are pre-aggregated and time is bucketed into slots that evenly divide the window. Each
timestamp's window then has three parts, none of which needs more than one slot of detail:

* the start of its own slot, up to the timestamp;
* the end of the slot one window length earlier;
* the full slots in between, read from one summary per slot.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillhouse.functions import moments
from tillhouse.functions.times import duration_ms
from tillhouse.operators.joins import salted_join
from tillhouse.session import materialize

SLOT = "slot"
ROLE = "role"


@dataclass(frozen=True)
class TrailingWindow:
    """Aggregates ``amount`` per key over a window of ``length`` ending at each row's ``time`` (epoch milliseconds).

    Both bounds are inclusive, so the window contains the row itself and any rows with the same timestamp. The slot
    size is the greatest common divisor of ``length`` and ``longest_slot``.
    """

    keys: Sequence[str]
    time: str
    amount: str
    length: timedelta
    longest_slot: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.length <= timedelta(0) or self.length % timedelta(minutes=1):
            raise ValueError(
                f"The window must be a positive number of whole minutes, not {self.length}."
            )

    @property
    def slot_count(self) -> int:
        """The number of slots that make up the window."""
        return duration_ms(self.length) // math.gcd(
            duration_ms(self.length), duration_ms(self.longest_slot)
        )

    @property
    def slot(self) -> Column:
        """The index of the slot containing the row's timestamp."""
        return F.floor(F.col(self.time) / (duration_ms(self.length) // self.slot_count))

    def summarize(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, the ``moments`` summary of each row's window."""
        df = materialize(df)
        windows = self._edges(df)
        partial_cols = ["_newest", "_oldest"]
        if self.slot_count > 1:
            interior_window = (
                Window.partitionBy(*self.keys)
                .orderBy(SLOT)
                .rangeBetween(1 - self.slot_count, -1)
            )
            slot_stats = df.groupBy(self.slot.alias(SLOT), *self.keys).agg(
                moments.summarize(self.amount).alias("amounts")
            )
            slot_stats = slot_stats.withColumn(
                "_between",
                moments.merge_summaries(
                    F.collect_list("amounts").over(interior_window)
                ),
            )
            windows = windows.join(slot_stats, [*self.keys, SLOT])
            partial_cols.append("_between")
        summaries = windows.select(
            *self.keys,
            self.time,
            moments.merge_summaries(F.array(*partial_cols)).alias(output_col),
        )
        return salted_join(df, summaries, [*self.keys, self.time], "left").select(
            *df.columns, output_col
        )

    def places(self) -> Column:
        """Return one struct per slot whose windows can include the row, so streaming state can be keyed by slot.

        Each struct holds the ``SLOT``, the row's ``ROLE`` and its timestamp. The role is "newest" in the row's own
        slot, "oldest" one window length later, and "between" otherwise. For "oldest", the timestamp is shifted
        forward by the window length.
        """
        event_time = F.col(self.time)
        length_ms = duration_ms(self.length)
        shifted_time = F.least(event_time, F.lit(2**63 - 1 - length_ms)) + length_ms

        def build_slot_assignment(slot_offset: Column) -> Column:
            is_oldest = slot_offset == self.slot_count
            return F.struct(
                (self.slot + slot_offset).alias(SLOT),
                F.when(slot_offset == 0, "newest")
                .when(is_oldest, "oldest")
                .otherwise("between")
                .alias(ROLE),
                F.when(is_oldest, shifted_time).otherwise(event_time).alias(self.time),
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.slot_count)), build_slot_assignment
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Aggregate boundary rows (``edges``) and interior stats (``between``) per key and slot. Supports streaming."""
        is_interior = F.col(ROLE) == "between"
        boundary_row = F.struct(
            ROLE, *(name for name in df.columns if name not in self.keys)
        )
        return (
            df.select(*df.drop(self.time).columns, F.inline(self.places()))
            .groupBy(*self.keys, SLOT)
            .agg(
                F.collect_list(F.when(~is_interior, boundary_row)).alias("edges"),
                moments.summarize(F.when(is_interior, F.col(self.amount))).alias(
                    "between"
                ),
            )
        )

    def summarize_gathered(self, slots: DataFrame, output_col: str) -> DataFrame:
        """Explode ``gather`` output into rows with their ``SLOT`` and the same ``output_col`` as ``summarize``."""
        amount = F.col(self.amount)
        timeline = slots.select(
            *self.keys, SLOT, "between", F.inline("edges")
        ).withColumns(
            {
                "_enters": F.col(ROLE) == "newest",
                "_amounts": moments.build_summary(
                    F.lit(1).cast("bigint"), amount, F.lit(0.0), amount, amount
                ),
            }
        )
        partial_cols = ["_newest", "_oldest", "between"]
        summarized = self._cut_slots(timeline).withColumn(
            output_col, moments.merge_summaries(F.array(*partial_cols))
        )
        return summarized.drop(ROLE, "_enters", "_amounts", *partial_cols)

    def _edges(self, df: DataFrame) -> DataFrame:
        """Summarize the two partial slots, ``_newest`` and ``_oldest``, at the bounds of each timestamp's window."""
        event_time = F.col(self.time)
        is_entering = F.col("_enters")
        # Emit each timestamp twice: when it enters the window, and at the last moment before it expires.
        timeline = (
            df.groupBy(*self.keys, event_time)
            .agg(moments.summarize(self.amount).alias("_amounts"))
            .withColumn("_enters", F.explode(F.lit([True, False])))
            .withColumn(
                self.time,
                F.when(is_entering, event_time).otherwise(
                    event_time + duration_ms(self.length)
                ),
            )
            .withColumn(SLOT, self.slot)
        )
        return self._cut_slots(timeline)

    def _cut_slots(self, timeline: DataFrame) -> DataFrame:
        event_time = F.col(self.time)
        is_entering = F.col("_enters")
        slot_window = Window.partitionBy(*self.keys, SLOT)
        timeline = _with_cumulative_stats(
            timeline, is_entering, slot_window.orderBy(event_time), "_newest"
        )
        return _with_cumulative_stats(
            timeline, ~is_entering, slot_window.orderBy(event_time.desc()), "_oldest"
        ).filter(is_entering)


def _with_cumulative_stats(
    timeline: DataFrame, condition: Column, window: WindowSpec, output_col: str
) -> DataFrame:
    """Add ``output_col``, the merged ``_amounts`` summaries of rows matching ``condition`` in an expanding window.

    Deviations are measured from the first amount in the frame to keep the sums of squares numerically stable.
    """
    n, mean, sum_squares, min_value, max_value = (
        F.when(condition, F.col("_amounts")[field])
        for field in ("n", "mean", "squares", "low", "high")
    )
    deviation = mean - F.col("_origin")
    count = F.sum(n).over(window)
    mean_offset = F.try_divide(F.sum(n * deviation).over(window), count)
    merged_stats = moments.build_summary(
        count,
        F.col("_origin") + mean_offset,
        F.sum(sum_squares + n * deviation * deviation).over(window)
        - count * mean_offset * mean_offset,
        F.min(min_value).over(window),
        F.max(max_value).over(window),
    )
    with_origin = timeline.withColumn(
        "_origin", F.first(mean, ignorenulls=True).over(window)
    )
    return with_origin.withColumn(output_col, merged_stats).drop("_origin")
