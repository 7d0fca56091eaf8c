"""Tests for language identification on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, random_text
from tillhouse.llm.language import LanguageModel, train_language_model

LETTERS = "abcdefghijklmnopqrstuvwxyzäßжд漢"
LANGUAGES = {
    f"l{lang_index}": [
        "".join(random.Random(100 * lang_index + syllable_index).choices(LETTERS, k=2))
        for syllable_index in range(14)
    ]
    for lang_index in range(11)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(30)
    ]
    mislabelled_rows = [(None, text, "l0") for _, text, _ in rows[::30]]
    edge_case_rows = [
        (1, None, "l1"),
        (2, "", "silent"),
        (3, random_text(3, 5_000, LANGUAGES["l2"]), None),
        rows[0],
    ]
    return train_language_model(
        documents(spark, rows + mislabelled_rows + edge_case_rows),
        documents_per_language=25,
    )


def test_predicts_language_of_unseen_texts(spark, model):
    lang_by_text = {
        random_text(seed, num_words, syllables).upper().replace("SS", "ß"): lang
        for lang, syllables in LANGUAGES.items()
        for seed, num_words in ((100, 4), (101, 40), (102, 20_000))
    }
    lang_by_text[
        f"{random_text(1, 300, LANGUAGES['l3'])} {random_text(1, 900, LANGUAGES['l10'])}"
    ] = "l10"
    predictions_df = documents(spark, enumerate(lang_by_text)).withColumn(
        "score", model.predict("text")
    )
    assert_rows_equal(
        predictions_df.select("text", "score.language"), lang_by_text.items()
    )
    assert all(
        0.5 < score <= 1 for (score,) in predictions_df.select("score.score").collect()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [(None, text) for text in (None, "", "", " \n", "12 + 3", "😀")]
    )
    assert_rows_equal(
        docs.select(model.predict("text").alias("best")).select("best.*"),
        [("und", 0.0)] * 6,
    )


def test_saturated_bloom_filter_false_positives_do_not_inflate_score():
    random_hashes = np.random.default_rng(0).integers(
        2**64, size=400_000, dtype=np.uint64
    )
    saturated_model = LanguageModel.from_profiles({"noise": random_hashes})
    assert saturated_model.false_positive_rates[0] > 0.5
    unseen_text = "".join(
        random.Random(1).choices(
            [chr(code_point) for code_point in range(0x4E00, 0x9000)], k=5_000
        )
    )
    assert saturated_model.classify(pa.array([unseen_text]))[0]["score"].as_py() < 0.05


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df)
    assert model.classify(pa.array(["words"])).to_pylist() == [
        {"language": "und", "score": 0.0}
    ]
    assert not empty_df.select(model.predict("text")).collect()
