"""Tests for source mixing against a sequential Sainte-Lague apportionment reference."""

import math
import random
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words_of
from tillhouse.llm import mixing
from tillhouse.llm.mixing import MixSettings, cyclic_weights, plan_mix

SOURCES = ["", "B", "a", "hot", "tiny", "void", "\N{FULLWIDTH TILDE}", "😀", None]
SETTINGS = MixSettings(block_words=16, min_blocks=1, shard_blocks=100)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = rng.choices(SOURCES, [2, 2, 1, 12, 0, 0, 2, 0.3, 2], k=150)
    random_rows = [
        (doc_id, random_text(doc_id, rng.randrange(150)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(None, text, None, "tiny") for text in EDGE_CASE_TEXTS] + [
        (900, None, None, "void")
    ]
    return [
        *random_rows,
        *random_rows[:9],
        *edge_case_rows,
        (901, random_text(901, 9_000).replace(" ba ", "\n ba\t"), None, "hot"),
    ]


def count_words_by_source(rows):
    return {
        source: sum(len(words_of(row[1])) for row in rows if row[3] == source)
        for source in SOURCES
    }


def reference_targets(word_counts):
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(SOURCES)
    }, {}
    while True:
        uncapped = [source for source in SOURCES if source not in capped]
        words_per_weight = (sum(word_counts.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            source: 3.0 * word_counts[source]
            for source in uncapped
            if words_per_weight * weights[source] > 3 * word_counts[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def quotas(word_counts):
    targets = reference_targets(word_counts)
    blocks_by_source = Counter()
    shard_quotas = Counter()
    for block_index in range(round(sum(word_counts.values()) / SETTINGS.block_words)):
        candidates = [
            s
            for s in (None, *SOURCES[:-1])
            if blocks_by_source[s]
            < math.ceil(3 * word_counts[s] / SETTINGS.block_words)
        ]
        selected_source = max(
            candidates,
            key=lambda source: targets[source] / (2 * blocks_by_source[source] + 1),
        )
        blocks_by_source[selected_source] += 1
        shard_quotas[block_index // SETTINGS.shard_blocks, selected_source] += 1
    return shard_quotas


def test_mix_matches_highest_quotient_apportionment(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "QUOTIENTS_PER_RUN", 50)
    docs = documents(spark, rows)
    word_counts = count_words_by_source(rows)
    mix = plan_mix(docs, cyclic_weights(docs, (1, 2, 3)), SETTINGS)
    expected_quotas = quotas(word_counts)
    assert_rows_equal(
        mix.quotas(),
        [(*key, num_blocks) for key, num_blocks in expected_quotas.items()],
    )

    shares = mix.shares().collect()
    targets = reference_targets(word_counts)
    expected = [
        (doc_id, len(words_of(text)), word_counts[source], targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_rows_equal([share[:4] for share in shares], expected)
    for source in SOURCES:
        source_shares = [share for share in shares if share.source == source]
        assert sum(share.taken for share in source_shares) == pytest.approx(
            targets[source], abs=SETTINGS.block_words
        )
        assert all(0 <= share.taken <= 3 * share.size for share in source_shares)
        assert (
            sum(share.taken % share.size > 0 for share in source_shares if share.size)
            <= 1
        )

    mixed_df = mix.documents()
    sampled_word_counts = Counter()
    assert mixed_df.columns == [
        *docs.columns,
        "epoch",
        "shard",
    ] and "Python" not in get_query_plan(mixed_df)
    for row in mixed_df.collect():
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _, _ in rows
        )
        assert (
            row.size == {"mine": "size"} and (row.shard, row.source) in expected_quotas
        )
        sampled_word_counts[row.doc_id] += len(words_of(row.text))
    assert sampled_word_counts == sum(
        (Counter({share.doc_id: share.taken}) for share in shares), Counter()
    )


def test_sampling_depends_on_seed_but_not_input_order(spark, rows):
    def collect_shares(input_rows, seed):
        docs = documents(spark, input_rows)
        weights_df = (
            docs.selectExpr("source", "if(source = 'a', 0, 1) AS weight")
            .filter("source != 'B'")
            .distinct()
        )
        return Counter(
            plan_mix(docs, weights_df, MixSettings(budget_share=0.5, seed=seed))
            .shares()
            .collect()
        )

    shares = collect_shares(rows, 0)
    assert shares == collect_shares(rows[::-1], 0) != collect_shares(rows, 1)
    assert not any(share.taken for share in shares if share.source in ("a", "B", None))


@pytest.mark.parametrize(
    ("budget_share", "wanted"),
    [(2.5, [30.0, 30.0, 30.0, 30.0, 5.0]), (9.0, [30.0] * 5)],
    ids=["some", "all"],
)
def test_redistributes_excess_budget_as_sources_reach_their_caps(
    spark, budget_share, wanted
):
    docs = documents(
        spark,
        [(doc_id, random_text(doc_id, 10), None, str(doc_id)) for doc_id in range(5)],
    )
    weights_df = docs.selectExpr("source", "pow(100, -doc_id) AS weight")
    shares_df = plan_mix(
        docs, weights_df, MixSettings(budget_share=budget_share)
    ).shares()
    assert_rows_equal(
        shares_df.select("doc_id", "target", "taken"),
        zip(range(5), wanted, map(int, wanted)),
    )


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_input_without_words_returns_empty_mix(spark, texts):
    docs = documents(spark, enumerate(texts))
    mix = plan_mix(docs, cyclic_weights(docs, (1, 2, 3)))
    assert_rows_equal(
        mix.shares(), [(doc_id, 0, 0, 0.0, 0, None) for doc_id in range(len(texts))]
    )
    assert mix.documents().isEmpty()
