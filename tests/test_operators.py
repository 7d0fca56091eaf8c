"""Test the generic operators against brute-force implementations on small datasets with a hot key."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    HOUR,
    MINUTE,
    T0,
    make_arrow_table,
    assert_rows_equal,
    make_df,
    get_query_plan,
)
from tillhouse.functions import moments
from tillhouse.operators import joins
from tillhouse.operators.compare import count_differences
from tillhouse.operators.dedup import keep_max_per_key, deduplicate_locally
from tillhouse.operators.joins import null_safe_join, repeated_join, salted_join
from tillhouse.operators.ordered import (
    as_of_join,
    with_row_number,
    running_totals,
    with_next_row,
)
from tillhouse.operators.trailing import TrailingWindow
from tillhouse.streaming.sessions import merge_all_spans, merge_spans

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot", "hot", "hot", "a", "b", "", None]


@pytest.fixture
def pick():
    return random.Random(7).choice


def test_keep_max_per_key_ignores_input_order_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", None, "z"),
        (None, None, None),
        (None, None, "n"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        df = make_df(spark, input_rows, "key string, version int, note string")
        assert_rows_equal(
            keep_max_per_key(df, ["key"], ["version"]),
            [("a", 2, "b"), (None, None, "n")],
        )


def test_local_deduplication_keeps_every_distinct_row(spark):
    rows = [("a", 1.0)] * 500 + [("a", None), (None, None), ("", 1.0)] * 2
    duplicates_df = make_df(spark, rows, "id string, amount double").coalesce(1)
    assert_rows_equal(
        deduplicate_locally(duplicates_df, duplicates_df.columns), set(rows)
    )
    assert deduplicate_locally(
        duplicates_df.filter("id = 'none'"), duplicates_df.columns
    ).isEmpty()


@pytest.mark.parametrize("crowded", ["left", "right"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, pick, monkeypatch, how, crowded):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 4)
    left_df = make_df(
        spark,
        [(pick([*KEYS, "only left"]), pick(range(4))) for _ in range(80)],
        "key string, x int",
    )
    right_df = make_df(
        spark,
        [(pick([*KEYS, "only right"]), pick(range(4))) for _ in range(60)],
        "key string, y int",
    )
    assert_rows_equal(
        salted_join(left_df, right_df, ["key"], how, crowded),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize(
    "rows_per_slice", [4, joins.ROWS_PER_SLICE], ids=["crowded", "even"]
)
def test_repeated_join_matches_standard_join_and_shuffles_only_right_side(
    spark, pick, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    left_df = make_df(
        spark,
        [(pick([*KEYS, "only left"]), i) for i in range(400)],
        "key string, x int",
    )
    with repeated_join(left_df, ["key"]) as join:
        for _ in range(2):
            right_df = make_df(
                spark,
                [(key, pick(range(4))) for key in [*KEYS, "only right"]],
                "key string, y int",
            )
            joined_df = join(right_df)
            assert_rows_equal(joined_df, left_df.join(right_df, "key"))
        assert (
            "Exchange" not in get_query_plan(joined_df).partition("InMemoryRelation")[0]
        )
        hot_key_partitions = {
            partition_id
            for key, partition_id in joined_df.select(
                "key", F.spark_partition_id()
            ).collect()
            if key == "hot"
        }
        assert (len(hot_key_partitions) > 1) == (rows_per_slice == 4)


@pytest.mark.parametrize("count", [0, 3, 300])
def test_global_row_number_uses_single_shuffle(spark, pick, count):
    scores = [pick(range(count // 2)) for _ in range(count)]
    numbered_df = with_row_number(
        make_df(spark, zip(scores), "score int"), [], [F.desc("score")], "number"
    )
    assert_rows_equal(
        numbered_df.select("number", "score"),
        enumerate(sorted(scores, reverse=True), start=1),
    )
    assert numbered_df.columns == [
        "score",
        "number",
    ] and "Exchange" not in get_query_plan(numbered_df)


def test_null_safe_join_matches_null_with_null(spark):
    left_df = make_df(spark, [("a",), (None,), ("",)], "key string")
    right_df = make_df(spark, [(None, 1)], "key string, y int")
    assert_rows_equal(
        null_safe_join(left_df, right_df, ["key"], "left"),
        [("a", None), (None, 1), ("", None)],
    )


def test_window_operators_are_correct_across_block_boundaries(spark, pick):
    rows = [(pick(KEYS), position, pick([None, -2, 0, 5])) for position in range(300)]
    df = make_df(spark, rows, "key string, position int, amount int")

    def get_amounts_up_to(key, position):
        return [row[2] for row in rows if row[0] == key and row[1] <= position]

    def sum_non_null(amounts):
        return None if set(amounts) == {None} else sum(filter(None, amounts))

    def get_next_row(key, position):
        return next(
            (row[1:] for row in rows if row[0] == key and row[1] > position),
            (None, None),
        )

    numbered_df = with_row_number(df, ["key"], ["position"], "number")
    assert_rows_equal(
        numbered_df, [(*row, len(get_amounts_up_to(*row[:2]))) for row in rows]
    )
    totals_df = running_totals(df, ["key"], ["position"], "amount")
    assert_rows_equal(
        totals_df,
        [(*row[:2], sum_non_null(get_amounts_up_to(*row[:2]))) for row in rows],
    )
    next_row_df = with_next_row(df, ["key"], "position", ["amount"], "next").select(
        "position", "next.*"
    )
    assert_rows_equal(next_row_df, [(row[1], *get_next_row(*row[:2])) for row in rows])


def test_as_of_join_finds_latest_row_within_tolerance(spark, pick):
    def sample_timestamp():
        return pick(
            [
                None,
                *(T0 + pick(range(60)) * HOUR + pick([-1, 0, 0, 1]) for _ in range(9)),
            ]
        )

    lookups = [(row_id, pick(KEYS), sample_timestamp()) for row_id in range(200)]
    events = [(pick(KEYS), sample_timestamp(), f"e{i}") for i in range(120)]

    def get_latest_event(key, ts):
        candidates = (
            row[1:] for row in events if None not in (key, ts, row[1]) and row[0] == key
        )
        return max(
            (row for row in candidates if ts - 5 * HOUR <= row[0] <= ts),
            default=(None, None),
        )

    lookups_df = make_df(spark, lookups, "id int, key string, at bigint")
    events_df = make_df(spark, events, "key string, at bigint, event string")
    joined_df = as_of_join(
        lookups_df, events_df, ["key"], "at", timedelta(hours=5), "last"
    )
    assert_rows_equal(
        joined_df.select("id", "last.*"),
        [(row_id, *get_latest_event(key, ts)) for row_id, key, ts in lookups],
    )


@pytest.mark.parametrize("minutes", [7, 60, 300])
def test_trailing_window_includes_both_bounds_and_tied_timestamps(spark, pick, minutes):
    offsets = [0, 0, 1, -1, 7 * MINUTE, 30 * MINUTE]
    rows = [
        (
            pick(KEYS[:-1]),
            T0 + pick(range(12)) * HOUR + pick(offsets),
            pick([10.1, 10.1, 10.2, -3.0, 1e9]),
        )
        for _ in range(250)
    ]

    def compute_expected_stats(key, ts, _):
        amounts = [
            row[2]
            for row in rows
            if row[0] == key and ts - minutes * MINUTE <= row[1] <= ts
        ]
        return (
            len(amounts),
            statistics.fmean(amounts),
            statistics.pstdev(amounts) or None,
        )

    df = make_df(spark, rows, "key string, at bigint, amount double")
    summary_df = TrailingWindow(
        ["key"], "at", "amount", timedelta(minutes=minutes)
    ).summarize(df, "recent")
    stats_df = summary_df.select(
        *df.columns,
        "recent.n",
        "recent.mean",
        moments.population_stddev(F.col("recent")),
    )
    assert_rows_equal(stats_df, [(*row, *compute_expected_stats(*row)) for row in rows])


def test_trailing_window_must_be_whole_minutes():
    with pytest.raises(ValueError, match="whole minutes"):
        TrailingWindow(["key"], "at", "amount", timedelta(seconds=90))


def test_spans_within_session_gap_are_merged():
    spans_in_minutes = [
        (11.001, 11.001, 1),
        (0, 0, 1),
        (1, 9, 4),
        (3, 3, 1),
        (10, 10, 1),
    ]
    spans = [
        {"start_ms": start * MINUTE, "end_ms": end * MINUTE, "events": event_count}
        for start, end, event_count in spans_in_minutes
    ]
    assert merge_spans(spans, MINUTE) == [
        {"start_ms": 0, "end_ms": 10 * MINUTE, "events": 7},
        spans[0],
    ]


@pytest.mark.parametrize("size", [0, 1, 600])
def test_merge_all_spans_matches_per_session_merge(pick, size):
    span_fields = ("start_ms", "end_ms", "events")
    spans_by_key = {}
    for _ in range(size):
        start = pick(range(-1_000, 1_000))
        spans_by_key.setdefault((pick(KEYS), pick(KEYS)), []).append(
            (start, start + pick([0, 0, 3, 50]), pick([1, 2]))
        )
    if size > 1:
        spans_by_key["ages", "a"] = [
            (ts, ts, 1) for ts in (2**63 - 1, -(2**63), 2**63 - 11, 2**63 - 22)
        ]
        spans_by_key["untimed", "a"] = [(None, None, 1)]

    rows = [(*key, *span) for key, spans in spans_by_key.items() for span in spans]
    schema = "session_id string, device_type string, start_ms bigint, end_ms bigint, events bigint"
    expected = [
        (*key, *merged.values())
        for key, spans in spans_by_key.items()
        for merged in merge_spans([dict(zip(span_fields, span)) for span in spans], 10)
    ]
    assert_rows_equal(
        (
            row.values()
            for row in merge_all_spans(make_arrow_table(rows, schema), 10).to_pylist()
        ),
        expected,
    )


def test_count_differences_treats_nulls_as_equal(spark, pick):
    left_counts, right_counts = (
        Counter((pick(KEYS),) for _ in range(12)) for _ in range(2)
    )
    diff_df = count_differences(
        *(
            make_df(spark, counts.elements(), "key string")
            for counts in (left_counts, right_counts)
        ),
        "l",
        "r",
    )
    assert_rows_equal(
        diff_df,
        [
            (*row, left_counts[row], right_counts[row])
            for row in left_counts | right_counts
            if left_counts[row] != right_counts[row]
        ],
    )
