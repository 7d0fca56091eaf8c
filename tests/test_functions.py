"""Test the column expression helpers. The malformed JSON is synthetic."""

import json
import statistics
from datetime import date

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    DAY,
    HOUR,
    T0,
    assert_rows_equal,
    make_df,
    utc_from_millis,
    make_messages_df,
)
from tillhouse.functions import moments, strict_json
from tillhouse.functions.alerts import alert_text
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import from_iso, from_millis, utc_day, utc_hour
from tillhouse.sources.inference import infer_fields
from tillhouse.sources.messages import READABLE, has_key, parse_messages

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "b", "flaw"]), children),
    max_leaves=5,
)
JSON_FRAGMENTS = ["", "", "", *" \n,]}{\"'\\0-.e", "/**/", "{}", "\x01", ",{}]"]


@st.composite
def nearly_json(draw):
    text = json.dumps(draw(st.fixed_dictionaries({"a": JSON_VALUES}) | JSON_VALUES))
    edit_pos = draw(st.integers(0, len(text)) | st.just(len(text)))
    return (
        text[:edit_pos]
        + draw(st.sampled_from(JSON_FRAGMENTS))
        + text[edit_pos + draw(st.integers(0, 1)) :]
    )


def reference_json_checks(text):
    """Return ``(is_json, is_object)`` according to Python's parser, with NaN and Infinity rejected."""
    try:
        return True, isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False, False


# Shrinking is disabled because each example runs a Spark job and failures already report the offending text.
@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@example(
    texts=[
        '{"a": [\x01]}',
        '{"b": "\\q, "a": 1}',
        '{"a": {"x": 1, "x": 2}}',
        '{}],"flaw":[{},{}',
        '""',
        "[{}]",
    ]
)
@given(texts=st.lists(nearly_json(), min_size=20, max_size=40))
def test_strict_json_matches_reference_parser(spark, texts):
    parsed_df = parse_messages(
        make_messages_df(spark, texts), StructType.fromDDL("a double, b string")
    )
    checks_df = parsed_df.select(
        "payload", strict_json.is_json(F.col("payload")), READABLE
    )
    assert_rows_equal(
        checks_df, [(text, *reference_json_checks(text)) for text in texts]
    )

    expected_fields = {
        (text, name)
        for text in texts
        if all(reference_json_checks(text))
        for name in json.loads(text)
    }
    assert_rows_equal(
        infer_fields(make_messages_df(spark, texts), by=["payload"]).select(
            "payload", "field_name"
        ),
        expected_fields,
    )


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    cases = {
        "7": ("7", 7, 7.0),
        "7.5": ("7.5", None, 7.5),
        '"7"': ("7", None, 7.0),
        '"-12.50"': ("-12.50", None, -12.5),
        '"1e3"': ("1e3", None, None),
        "true": ("true", None, None),
        "[7]": ("[7]", None, None),
        "null": (None, None, None),
        "9223372036854775808": ("9223372036854775808", None, 2.0**63),
    }
    payloads = [
        f'{{"whole": {value}, "amount": {value}, "text": {value}}}' for value in cases
    ]
    schema = StructType.fromDDL("text string, whole bigint, amount double")
    assert_rows_equal(
        parse_messages(make_messages_df(spark, payloads), schema).select(schema.names),
        cases.values(),
    )


def test_parser_uses_last_top_level_occurrence_of_key(spark):
    payloads = [
        '{"a": 1, "a": 2}',
        '{"a": 1, "a": null}',
        '{"b": {"a": 1}}',
        '{"A": 1}',
        '{"\\u0061": 3}',
    ]
    parsed_df = parse_messages(
        make_messages_df(spark, payloads), StructType.fromDDL("a bigint")
    )
    expected = [
        (0, 2, True),
        (1, None, True),
        (2, None, False),
        (3, None, False),
        (4, 3, True),
    ]
    assert_rows_equal(parsed_df.select("log_offset", "a", has_key("a")), expected)


def test_timestamps_preserve_milliseconds_and_truncate_in_utc(spark):
    timestamp = from_millis("ms")
    millis_df = make_df(spark, [(T0 + DAY - 1,), (-1,), (2**62,), (None,)], "ms bigint")
    expected = [
        (
            utc_from_millis(T0 + DAY - 1),
            date(2026, 1, 10),
            utc_from_millis(T0 + 23 * HOUR),
        ),
        (utc_from_millis(-1), date(1969, 12, 31), utc_from_millis(-HOUR)),
        *[(None, None, None)] * 2,
    ]
    assert_rows_equal(
        millis_df.select(timestamp, utc_day(timestamp), utc_hour(timestamp)), expected
    )


def test_iso_timestamps_require_time_zone(spark):
    cases = {
        "2026-01-10T00:00:00Z": utc_from_millis(T0),
        "2026-01-10T05:30:00.250+05:30": utc_from_millis(T0 + 250),
        "2026-01-09T23:00-01": utc_from_millis(T0),
        **dict.fromkeys(
            [
                "2026-01-10T00:00:00",
                "2026-02-30T00:00:00Z",
                "2026-01-10",
                "now",
                "",
                None,
            ]
        ),
    }
    assert_rows_equal(
        make_df(spark, zip(cases), "text string").select("text", from_iso("text")),
        cases.items(),
    )


def test_merged_stddev_is_numerically_stable_for_large_amounts(spark):
    amounts = [1e9 + cents / 100 for cents in range(30)]
    amounts_df = make_df(
        spark,
        [(9, None), *((n % 4, x) for n, x in enumerate(amounts))],
        "part int, amount double",
    )
    summaries_df = amounts_df.groupBy("part").agg(
        moments.summarize("amount").alias("summary")
    )
    (stddev,) = summaries_df.agg(
        moments.population_stddev(moments.merge_summaries(F.collect_list("summary")))
    ).first()
    assert stddev == pytest.approx(statistics.pstdev(amounts), rel=1e-5)


def test_sketch_counts_empty_string_but_not_null(spark):
    ids_df = make_df(spark, zip(["", "a", "a", None]), "id string")
    assert_rows_equal(ids_df.agg(F.hll_sketch_estimate(distinct_sketch("id"))), [(2,)])


def test_alert_severity_is_upper_case_and_high_by_default(spark):
    alerts_df = spark.range(1).select(
        alert_text("Disk", "100% full"), alert_text("Disk", "", "low")
    )
    assert_rows_equal(
        alerts_df,
        [("🚨 *Disk* [Severity: HIGH]\n100% full", "🚨 *Disk* [Severity: LOW]\n")],
    )
