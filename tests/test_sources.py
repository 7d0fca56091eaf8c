"""Test extraction, raw file ingestion, event documents, topics and schema inference."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    T0,
    assert_rows_equal,
    delete_last_commit,
    make_df,
    utc_from_millis,
    make_messages_df,
)
from tillhouse.sources.extraction import SourceStream, sync_stream
from tillhouse.sources.inference import extend_schema, infer_fields
from tillhouse.sources.order_events import explode_line_items, read_event_documents
from tillhouse.sources.raw_files import load_new_files
from tillhouse.sources.topics import from_kafka, parse_kafka_address, stream_table
from tillhouse.storage import files
from tillhouse.streaming.runtime import StreamRun
from tillhouse.streaming.sinks import append_to_folder


@pytest.fixture
def sync(spark, tmp_path):
    def run_sync(rows, ties=False, full_refresh=False):
        source = make_df(spark, rows, "id string, created bigint")
        return sync_stream(
            source,
            SourceStream("charges", "created", ties),
            f"{tmp_path}/shop_",
            full_refresh,
        )

    return run_sync


@pytest.mark.parametrize("ties", [False, True])
def test_sync_retry_after_cursor_write_failure_adds_no_duplicates(
    sync, monkeypatch, ties
):
    def fail_write(spark, path, content):
        files.write_text(spark, path, "")
        raise OSError("The connection was lost.")

    rows = [("a", 9), ("b", 10), ("c", 11)]
    sync(rows[:1], ties)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", fail_write)
        sync(rows[:2], ties)
    assert_rows_equal(sync(rows, ties), [("a", 9, 1), ("b", 10, 2), ("c", 11, 2)])


def test_empty_sync_preserves_cursor(sync):
    assert_rows_equal(sync([]), [])
    for rows in ([("a", 1)], [], [("a", 1)]):
        assert_rows_equal(sync(rows), [("a", 1, 2)])


def test_rows_at_cursor_boundary_are_loaded_once(sync):
    sync([(None, 5)], ties=True)
    for _ in range(2):
        assert_rows_equal(
            sync([(None, 5), ("b", 5), ("b", 5)], ties=True),
            [(None, 5, 1), ("b", 5, 2)],
        )


def test_full_refresh_replaces_the_target_and_resets_the_cursor(sync):
    sync([("gone", 1)])
    sync([("also gone", 100)])
    sync([("a", 2)], full_refresh=True)
    assert_rows_equal(sync([("a", 2), ("b", 3)]), [("a", 2, 1), ("b", 3, 2)])


def test_json_files_are_loaded_once_even_after_a_crash(spark, tmp_path):
    raw_dir, target, checkpoint = (
        str(tmp_path / name) for name in ("raw", "target", "checkpoint")
    )
    Path(raw_dir).mkdir()
    Path(raw_dir, "b.json").write_text('{"id": 1}\n{"id": 1}\n')
    load_new_files(spark, raw_dir, "json", "id int", target, checkpoint, load_no=1)
    delete_last_commit(checkpoint)
    Path(raw_dir, "a.json").write_text('{"id": 2}\n')
    for load_no in (2, 3):
        assert_rows_equal(
            load_new_files(
                spark, raw_dir, "json", "id int", target, checkpoint, load_no
            ),
            [(1, 1), (1, 1), (2, 2)],
        )
    assert sorted(file.name for file in Path(raw_dir).iterdir()) == ["a.json", "b.json"]


def test_event_documents_support_multiline_json_and_field_aliases(spark, tmp_path):
    item = {"product_id": "lamp", "quantity": 3, "unit_price": 2.5}
    event = {
        "event_id": "v1",
        "event_time": "2026-01-10T01:00:00+01:00",
        "items": [item, None],
        "source": "web",
    }
    (tmp_path / "one.json").write_text(json.dumps(event, indent=2))
    (tmp_path / "many.json").write_text(
        json.dumps([event, {"event_id": "v2", "line_items": []}], indent=2)
    )

    items = explode_line_items(read_event_documents(spark, str(tmp_path)))
    expected = [
        ("v1", 1, utc_from_millis(T0), 7.5),
        ("v1", 2, utc_from_millis(T0), None),
        ("v2", 0, None, None),
    ]
    assert_rows_equal(
        items.select("event_id", "item_no", "event_time", "line_amount"), expected
    )


def test_kafka_records_become_messages_with_unique_offsets(spark):
    records = [
        (0, 5, utc_from_millis(T0), b"k", "é".encode()),
        (1, 5, utc_from_millis(T0), None, None),
    ]
    kafka_df = make_df(
        spark,
        records,
        "partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    assert_rows_equal(
        from_kafka(kafka_df),
        [
            (5, utc_from_millis(T0), "k", "é"),
            (2**48 + 5, utc_from_millis(T0), None, None),
        ],
    )
    assert parse_kafka_address("kafka://one:9092,two:9092/orders") == (
        "one:9092,two:9092",
        "orders",
    )
    assert parse_kafka_address("/topics/orders") is None


@pytest.mark.parametrize(("row_count", "sizes"), [(9, [3, 3, 3]), (0, [0])])
def test_single_file_backfill_is_split_into_micro_batches(
    spark, tmp_path, row_count, sizes
):
    spark.range(row_count, numPartitions=1).write.parquet(f"{tmp_path}/table.parquet")
    stream_df = stream_table(spark, f"{tmp_path}/table.parquet", batches=3)
    actual_sizes = []
    StreamRun(f"{tmp_path}/run").for_each_batch(
        stream_df, lambda batch_df, _: actual_sizes.append(batch_df.count())
    ).awaitTermination()
    assert actual_sizes == sizes


def test_streamed_table_preserves_partition_columns(spark, tmp_path):
    make_df(spark, [(1, "a"), (2, "b")], "id int, part string").write.parquet(
        f"{tmp_path}/t.parquet", partitionBy="part"
    )
    stream_df = stream_table(spark, f"{tmp_path}/t.parquet")
    run = StreamRun(f"{tmp_path}/run")
    append_to_folder(stream_df, f"{tmp_path}/copy", run).awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/copy"), [(1, "a"), (2, "b")])


def test_inference_distinguishes_numbers_from_numeric_strings(spark):
    payloads = [
        '{"n10": 100, "x": 1, "mixed": 1, "text": "12", "void": null, "deep": {"n10": 0.5}}',
        '{"n10": -20, "x": 10e2, "mixed": true, "text": "a\\":", "deep": {}, "n10": 0}',
        "[1]",
    ]
    expected = [
        ("n10", "long", 2, 0),
        ("x", "double", 2, 0),
        ("mixed", "string", 2, 0),
        ("text", "string", 2, 0),
        ("void", "string", 1, 1),
        ("deep", "struct", 2, 0),
    ]
    assert_rows_equal(infer_fields(make_messages_df(spark, payloads)), expected)


def test_extend_schema_adds_only_non_conflicting_fields(spark):
    payloads = make_messages_df(
        spark, [{"id": 1, "ID": 2, "gift": True, "a.b": 1, "tags": []}]
    ).select(F.col("payload"))
    extended = extend_schema(StructType.fromDDL("id string"), payloads)
    assert extended == StructType.fromDDL(
        "id string, `a.b` bigint, gift boolean, tags string"
    )
