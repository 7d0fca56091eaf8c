"""Tests for passage deduplication against a brute-force comparison of all paragraphs and windows."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    random_text,
    replace_words,
    words_of,
)
from tillhouse.llm import tiles
from tillhouse.llm.minhash import cluster_similar
from tillhouse.llm.passage_sketches import PassageRules, cut_texts
from tillhouse.llm.passages import remove_repeated_passages


def jaccard(left, right):
    return len(left & right) / len(left | right)


def runs(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def expected_removed_positions(rows):
    """Return the word positions that should be removed from each row."""
    paragraphs, min_id_by_window = [], {}
    for row_index, (doc_id, text) in enumerate(rows):
        start = 0
        for line in (text or "").lower().split("\n"):
            words = words_of(line)
            if len(words) >= 50:
                paragraphs.append(
                    (doc_id, row_index, start, len(words), frozenset(runs(words, 5)))
                )
            start += len(words)
        for window in runs(words_of((text or "").lower()), 50):
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))

    removed_positions = [set() for _ in rows]
    similar_pairs = [
        pair
        for pair in combinations(paragraphs, 2)
        if jaccard(pair[0][-1], pair[1][-1]) >= 0.8
    ]
    for (doc_id, row_index, start, length, _), root in reference_components(
        paragraphs, similar_pairs
    ).items():
        removed_positions[row_index].update(
            range(start, start + length) if root[0] < doc_id else ()
        )
    for row_index, (doc_id, text) in enumerate(rows):
        for start, window in enumerate(runs(words_of((text or "").lower()), 50)):
            removed_positions[row_index].update(
                range(start, start + 50) if min_id_by_window[window] < doc_id else ()
            )
    return removed_positions


def test_removed_passages_match_brute_force(spark):
    passage = random_text(1, 70)
    at_threshold = random_text(2, 50)
    below_threshold = random_text(3, 49)
    texts = [
        f"{random_text(10, 8)}\n{passage}\n{random_text(11, 300)} {at_threshold} {random_text(12, 9)} {below_threshold}",
        f"{replace_words(passage, 35)}\n{random_text(13, 60)}",
        f"{random_text(14, 5)}\n{replace_words(passage, 15, 35)}",
        replace_words(passage, 10, 30, 50, mark="unlike"),
        f"{random_text(15, 200)} before {at_threshold.upper()} after {random_text(16, 200)} own {below_threshold} own",
        at_threshold.replace(" ", "\n"),
        f"{random_text(17, 15_000)}\n{passage}",
        "again " * 300,
        "again " * 120,
        "\n".join([random_text(18, 60)] * 2),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts, start=-2), (3, texts[5]), (3, random_text(19, 80))]
    docs = documents(spark, [*rows, (None, passage)])
    cleaned_df = remove_repeated_passages(docs)
    assert cleaned_df.columns == [*docs.columns, "removed", "has_repeats"]

    expected = [(None, words_of(passage), [], False)]
    for (doc_id, text), removed in zip(rows, expected_removed_positions(rows)):
        remaining_words = [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed
        ]
        expected.append(
            (
                doc_id,
                remaining_words,
                sorted(removed),
                bool(removed) or doc_id in (-2, 5),
            )
        )
    result = cleaned_df.collect()
    removed_positions = [
        [position for start, stop in row.removed for position in range(start, stop)]
        for row in result
    ]
    actual = [
        (row.doc_id, words_of(row.text), removed, row.has_repeats)
        for row, removed in zip(result, removed_positions)
    ]
    assert_rows_equal(actual, expected)
    assert sum(map(bool, removed_positions)) == 7
    assert all(
        row.removed or (row.doc_id, row.text) in [*rows, (None, passage)]
        for row in result
    )
    assert all(row.spans == {"mine": "spans"} for row in result)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_skewed_bucket_members_that_do_not_match_the_pivot(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_LOAD", 8)
    rng = random.Random(2)
    sets = {
        node: set(range(start, start + 18))
        for node, start in enumerate(rng.choices(range(150), k=90))
    }
    roots = reference_components(
        sets,
        (
            pair
            for pair in combinations(sets, 2)
            if jaccard(*map(sets.get, pair)) >= 0.8
        ),
    )
    members_df = make_df(
        spark,
        [(0, node, len(sets)) for node in sets],
        "bucket bigint, node bigint, crowd bigint",
    )
    elements_df = make_df(
        spark,
        zip(sets, map(list, sets.values())),
        "node bigint, elements array<bigint>",
    )
    assert_rows_equal(
        cluster_similar(members_df, elements_df, 0.8),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_lsh_banding_has_high_recall_at_threshold_and_few_false_positives():
    banding = PassageRules().banding()
    num_pairs = 4_000
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, 180), dtype=np.uint64
    )

    def compute_buckets(start):
        return banding.buckets(
            elements[:, start : start + 90].ravel(), np.arange(num_pairs + 1) * 90
        )

    assert (compute_buckets(0) == compute_buckets(10)).any(axis=1).mean() >= 0.998
    assert (compute_buckets(0) == compute_buckets(75)).any(axis=1).mean() <= 0.005


def test_span_removal_preserves_surrounding_line_breaks():
    texts = pa.array(["a b\nc d e", "a b\nc d e", " a b c\n", "é ü"])
    spans = [[(1, 2)], [(2, 3), (2, 4)], [(0, 1)], [(0, 1), (1, 2)]]
    result = cut_texts(
        texts,
        pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))),
    )
    assert result.field("text").to_pylist() == ["a\nc d e", "a b\ne", "b c\n", ""]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
