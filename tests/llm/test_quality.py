"""Tests for the quality rules against a pure-Python reference, and for the robust estimator against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, make_df, get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words_of
from tillhouse.llm.quality import STATISTIC_COLUMNS, evaluate_quality, text_statistics
from tillhouse.llm.robust import RobustEstimator, chi_square_quantile


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_without_python_udfs(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{random_text(1, 30_000)} {random_text(1, 100)}",
        "a\n\na\r\na\n \n \n<b>|#",
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "é\n", "%"], [8, 3, 1, 1], k=rng.randrange(120))
        )
        for _ in range(150)
    ]
    stats_df = make_df(spark, zip(texts), "text string").select(
        "text", text_statistics("text").alias("counts")
    )
    expected = [(text, *reference_statistics(text)) for text in texts]
    assert_rows_equal(
        stats_df.select("text", *(f"counts.{name}" for name in STATISTIC_COLUMNS)),
        expected,
    )
    assert "Python" not in get_query_plan(stats_df)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(-2 * np.log(0.025))
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


@pytest.mark.usefixtures("as_if_large")
def test_robust_estimate_matches_inliers_despite_outlier_masking(spark):
    rng = np.random.default_rng(1)
    inliers = {
        0: rng.multivariate_normal([0, 0], [[4, 3], [3, 4]], 1_600),
        1: rng.normal([50, -9], [1, 2], (1_600, 2)),
    }
    outliers = {
        group: rng.normal(points.mean(axis=0) + [9, -9], 0.3, (400, 2))
        for group, points in inliers.items()
    }
    rows = [
        (group, *point)
        for group in inliers
        for point in np.vstack([inliers[group], outliers[group]]).tolist()
    ]

    fits = (
        RobustEstimator({"x": 0.01, "y": 0.01})
        .fit(make_df(spark, rows, "group bigint, x double, y double"))
        .collect()
    )
    assert len(fits) == 2
    for fit in fits:
        inverse_cov = [
            [fit.inverse_0_0, fit.inverse_0_1],
            [fit.inverse_0_1, fit.inverse_1_1],
        ]
        assert [fit.mean_0, fit.mean_1] == pytest.approx(
            inliers[fit.group].mean(axis=0), abs=0.05
        )
        assert np.linalg.inv(inverse_cov) == pytest.approx(
            np.cov(inliers[fit.group].T), rel=0.12, abs=0.05
        )
        assert fit.log_det == pytest.approx(-np.log(np.linalg.det(inverse_cov)))


def test_evaluates_quality_within_peer_groups(spark):
    def make_tabular_text(seed):
        return random_text(seed, 60 + seed % 90).replace(" ", " | ")

    rows_by_category = {
        "typical": [
            (random_text(seed, 60 + 9 * seed), "en", "news") for seed in range(40)
        ]
        + [(random_text(1, 69), "en", "news")],
        "typical of its source": [
            (make_tabular_text(seed), "en", None) for seed in range(30)
        ],
        "typical of the pool": [
            (random_text(seed, 80 + seed), None, f"blog{seed % 9}")
            for seed in range(30)
        ],
        "without peers": [(make_tabular_text(1), "xx", "news")],
        "outlying": [
            (make_tabular_text(2), "en", "news"),
            (make_tabular_text(3), None, "blog1"),
            (
                random_text(4, 99, ["interminable", "longwinded", "overextended"]),
                "en",
                "news",
            ),
            (
                "\n".join(
                    f"{random_text(seed, 9)}\nmenu\nhome\nnext" for seed in range(20)
                ),
                "en",
                "news",
            ),
        ],
        "failed": [
            (text, "en", "news")
            for text in (
                *EDGE_CASE_TEXTS,
                random_text(5, 19),
                f"{random_text(6, 30)} {random_text(6, 10)}",
            )
        ],
    }
    categories, rows = zip(
        *(
            (category, row)
            for category, rows in rows_by_category.items()
            for row in rows
        )
    )
    result = evaluate_quality(
        documents(spark, [(doc_id or None, *row) for doc_id, row in enumerate(rows)])
    ).collect()

    expected = [
        (
            doc_id or None,
            category == "failed",
            category not in ("failed", "outlying"),
            category in ("failed", "without peers"),
        )
        for doc_id, category in enumerate(categories)
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.base_failed, row.kept, row.distance is None)
            for row in result
        ],
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
