"""Test winnowing against a reference implementation that uses a rolling hash and a naive sliding window."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df, get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words_of
from tillhouse.llm.winnowing import (
    HASH_BASE,
    CHARACTER_PATTERN,
    HASH_MODULUS,
    WinnowingSettings,
    format_fingerprint,
    compare_texts,
    find_matching_positions,
    compute_fingerprint,
)


def reference_fingerprints(tokens, gram_size, window_size):
    token_hashes = [
        xxhash.xxh64(token.encode(), seed=42).intdigest() & HASH_MODULUS
        for token in tokens
    ]
    token_hashes += [0] * (gram_size - len(token_hashes)) if token_hashes else []
    hashes, rolling_hash = [], 0
    for position, token_hash in enumerate(token_hashes):
        outgoing_term = (
            token_hashes[position - gram_size] * HASH_BASE**gram_size
            if position >= gram_size
            else 0
        )
        rolling_hash = (
            rolling_hash * HASH_BASE + token_hash - outgoing_term
        ) % HASH_MODULUS
        hashes += [rolling_hash] * (position >= gram_size - 1)
    windows = [
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(len(hashes) - window_size + 1, 1))
    ]
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return " ".join(
        f"{hashes[position]:X}@{position}" for position in sorted(min_positions)
    )


@pytest.mark.parametrize(
    ("settings", "split"),
    [
        (WinnowingSettings(), words_of),
        (WinnowingSettings(1, 1), words_of),
        (WinnowingSettings(6, 7, CHARACTER_PATTERN), lambda text: text or ""),
    ],
)
def test_fingerprints_are_rightmost_window_minima_of_rolling_hash(
    spark, settings, split
):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        "tie " * 30,
        random_text(1, 10_000),
        *(" ".join(rng.choices("ab", k=size)) for size in range(40)),
    ]
    fingerprints_df = make_df(spark, zip(texts), "text string").select(
        "text", format_fingerprint(compute_fingerprint("text", settings))
    )
    assert_rows_equal(
        fingerprints_df,
        [
            (text, reference_fingerprints(split(text), settings.gram, settings.window))
            for text in texts
        ],
    )
    assert "Python" not in get_query_plan(fingerprints_df)


def test_shared_twelve_word_spans_match_at_correct_positions(spark):
    pairs = [
        (
            f"{random_text(seed, 30)} a {random_text(-seed - 500, 12)} a",
            f"b {random_text(-seed - 500, 12)} b {random_text(seed + 100, 40)}",
        )
        for seed in range(100)
    ]
    matches_df = make_df(spark, pairs, "one string, other string").select(
        find_matching_positions(
            compute_fingerprint("one"), compute_fingerprint("other")
        )
    )
    for (matches,) in matches_df.collect():
        assert matches and all(
            left_pos - right_pos == 30 and 31 <= left_pos <= 38
            for left_pos, right_pos in matches
        )


def test_matching_fingerprints_in_long_texts_point_to_first_occurrence(spark):
    text = random_text(1, 60_000)
    pairs = [
        (text, f"{random_text(2, 500)} {text} {text}"),
        ("tie " * 40, "tie " * 30),
        (text, None),
        (None, text),
    ]
    fingerprints_df = (
        make_df(spark, pairs, "one string, other string")
        .select(compute_fingerprint("one"), compute_fingerprint("other"))
        .toDF("one", "other")
    )
    for left, right, matches in fingerprints_df.select(
        "*", find_matching_positions(F.col("one"), F.col("other"))
    ).collect():
        first_positions = dict(reversed(right))
        assert matches == [
            (position, first_positions[gram_hash])
            for gram_hash, position in left
            if gram_hash in first_positions
        ]


def test_similarity_reflects_text_overlap(spark):
    text = random_text(1, 4_000)
    other_texts = [
        text,
        text,
        f"{random_text(1, 3_000)} {random_text(2, 1_000)}",
        random_text(3, 4_000),
        None,
    ]
    docs = documents(
        spark,
        [(doc_id, text, other) for doc_id, other in enumerate(other_texts)]
        + [(5, None, "")],
    )
    similarity_df = compare_texts(
        docs.withColumn("marks", F.lit(0)), "text", {"other": "lang"}
    )
    similarities = [row.near_other for row in similarity_df.orderBy("doc_id").collect()]
    assert similarities == pytest.approx([1, 1, 0.6, 0, 0, 1], abs=0.03)
    assert compare_texts(documents(spark, []), "text", {"other": "lang"}).isEmpty()
