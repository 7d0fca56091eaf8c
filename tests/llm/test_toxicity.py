"""Test the string kernel against its definition, and the classifier on synthetic sentences with invented insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tillhouse.llm import toxicity
from tillhouse.llm.arrays import lengths_to_bounds
from tillhouse.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    KernelMachine,
    Strings,
    kernel_matrix,
)
from tillhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityTrainingSettings,
    drop_toxic,
    train_toxicity_model,
)

INSULTS = ["snorkwit", "blatherzog", "grumpch"]
LABEL_SCHEMA = "doc_id bigint, toxic int"
TRAINING_SETTINGS = ToxicityTrainingSettings(
    max_clean=300, landmarks=200, clean_words_per_pass=400
)


def make_strings(texts):
    return Strings(
        np.frombuffer("".join(texts).encode(), np.uint8),
        lengths_to_bounds(list(map(len, texts))),
    )


def reference_kernel(left, right):
    def compute_subsequence_weights(text):
        weights = Counter()
        for first, middle, last in combinations(range(len(text)), 3):
            if last - first - 2 <= MAX_SKIPPED:
                weights[text[first], text[middle], text[last]] += DECAY ** (
                    last - first - 2
                )
        return weights

    def dot_product(a, b):
        return sum(weight * b[subsequence] for subsequence, weight in a.items())

    left = compute_subsequence_weights(left)
    right = compute_subsequence_weights(right)
    return dot_product(left, right) / math.sqrt(
        dot_product(left, left) * dot_product(right, right)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sentences = [
        f"{random_text(n, 6)} {rng.choice(INSULTS) * (n % 4 == 0)} {random_text(n + 900, 5)}."
        for n in range(480)
    ]
    rows = [
        *enumerate(sentences),
        (0, sentences[0]),
        *((500, text) for text in EDGE_CASE_TEXTS),
        (None, "no id"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(480)] + [
        (500, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows),
        make_df(spark, labels * 2, LABEL_SCHEMA),
        TRAINING_SETTINGS,
    )


def test_kernel_equals_normalised_sum_over_gapped_subsequences():
    texts = ["cat", "cart", "caaaaat", "carrot cart", "tac", "aaaaaaaa"]
    expected = [
        [reference_kernel(text, landmark) for landmark in texts[:4]] for text in texts
    ]
    actual = kernel_matrix(make_strings(texts), make_strings(texts[:4]).features())
    assert actual == pytest.approx(np.array(expected), abs=1e-6)


def test_kernel_machine_is_exact_when_all_strings_are_landmarks():
    texts = [
        "".join(random.Random(seed).choices("abc", k=3 + seed % 7))
        for seed in range(40)
    ]
    labels = np.array([1.0 if "ab" in text else -1.0 for text in texts])
    margins = KernelMachine.fit(
        make_strings(texts), labels, np.ones(40), make_strings(texts)
    ).margins(make_strings(texts), -99.0)
    dual_coefs = labels * np.maximum(1 - labels * margins, 0)
    gram = np.array(
        [[reference_kernel(left, right) + 1 for right in texts] for left in texts]
    )
    assert margins == pytest.approx(gram @ dual_coefs, abs=0.02)


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(model):
    obfuscated = [
        "SNORKWIT!",
        "s.n.o.r.k.w.i.t",
        "b l a t h e r z o g",
        "snorxkwit",
        "blaatherzzog",
        "blathrzog",
    ]
    texts = [
        f"{random_text(2_000, 8)} {insult} {random_text(2_001, 3)}"
        for insult in obfuscated
    ]
    texts.append(f"{random_text(2_002, 30_000)} {' '.join(INSULTS * 9)}")
    assert min(model.score_texts(pa.array(texts)).to_pylist()) >= TOXICITY_THRESHOLD


def test_calibration_is_monotonic_even_when_clean_texts_have_highest_word_margins():
    one_strong_word = [2.0, *[-1.0] * 9]
    many_mild_words = [0.5] * 10
    margins = np.array([one_strong_word, many_mild_words] * 500).ravel()
    is_toxic = np.arange(1_000) % 2 == 1
    features = toxicity._build_calibration_features(margins, np.arange(1_001) * 10) * [
        10,
        1,
        1,
        1,
    ]
    coefs = toxicity._calibrate(features, is_toxic)
    assert (coefs[:-1] >= 0).all() and ((features @ coefs > 0) == is_toxic).all()


def test_filter_keeps_unseen_clean_texts_with_all_their_columns(spark, model):
    unseen_texts = [random_text(seed, 30) for seed in range(3_000, 3_100)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS + unseen_texts),
        (0, None),
        (None, "ba" * 9_000),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            *((None, f"{random_text(5, 30)} {insult}") for insult in INSULTS),
        ],
    )
    assert_rows_equal(drop_toxic(docs, model), documents(spark, clean_rows))


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["none", "only clean"])
def test_model_without_toxic_examples_rejects_nothing(spark, labels):
    docs = documents(spark, [(0, random_text(0, 50))] * len(labels))
    model = train_toxicity_model(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert all(
        0 <= score < TOXICITY_THRESHOLD
        for score in model.score_texts(pa.array(["", INSULTS[0]])).to_pylist()
    )
    assert drop_toxic(docs, model).count() == len(labels)
