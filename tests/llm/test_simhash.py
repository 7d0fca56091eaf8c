"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import tracemalloc
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    random_text,
    replace_words,
)
from tillhouse.llm import queries, simhash, tiles
from tillhouse.llm.components import connected_components


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_every_combination_of_differing_bits_is_excluded_by_some_mask(distance):
    bit_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    masks = np.array(simhash.covering_masks(distance)).view(np.uint64)
    assert np.any([bit_diffs & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


def test_groups_match_brute_force(spark, tmp_path):
    original = random_text(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        random_text(2, 20_000),
        original.upper(),
        original,
        "a a a a a b",
    ]
    texts += [
        replace_words(original, *range(0, 40 * num_edits, 40))
        for num_edits in range(1, 14)
    ]
    rows = [*enumerate(reversed(texts), start=-3), (5, texts[-9]), (None, original)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = reference_components(
        (value for _, value in fingerprints),
        find_near_duplicate_pairs(value for _, value in fingerprints),
    )
    min_id_by_root = {
        roots[value]: doc_id
        for doc_id, value in sorted(fingerprints[:-1], reverse=True)
    }
    assert len(min_id_by_root) < len(roots)
    expected = [
        (doc_id, f"{value:016x}", min_id_by_root[roots[value]])
        for doc_id, value in fingerprints
    ]
    assert_rows_equal(queries.simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_buckets_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_LOAD", 32)
    rng = random.Random(3)
    fingerprints = [-(2**62) + rng.getrandbits(25) for _ in range(400)]
    roots = reference_components(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert 20 < len(set(roots.values())) < 380
    clusters_df = simhash.cluster_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint bigint")
    )
    assert_rows_equal(
        clusters_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_tiles_have_bounded_size_and_cover_all_pairs_with_an_unsettled_member(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_LOAD", 10)
    members_df = spark.range(100).selectExpr(
        "0L AS bucket", "id AS node", "id >= 25 AS settled"
    )
    loads_df = make_df(
        spark, [(0, 25, 75)], "bucket bigint, open_load bigint, settled_load bigint"
    )
    tiled_df = tiles.assign_tiles(members_df, loads_df)
    nodes_per_tile = [
        nodes
        for _, nodes in tiled_df.groupBy("tile").agg(F.collect_set("node")).collect()
    ]
    covered_pairs = {
        pair for nodes in nodes_per_tile for pair in combinations(sorted(nodes), 2)
    }
    assert (
        covered_pairs >= {pair for pair in combinations(range(100), 2) if pair[0] < 25}
        and max(map(len, nodes_per_tile)) < 35
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "value"), [("enabled", "false"), ("advisoryPartitionSizeInBytes", "1")]
)
def test_components_of_chain_and_star_graphs_are_independent_of_partitioning(
    spark, configure, name, value
):
    configure({f"spark.sql.adaptive.{name}": value})
    chain = random.Random(1).sample(range(-200, 200), 150)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(300, 1_500)),
        (5_000, 5_000),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, edges, "node bigint, root bigint")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.usefixtures("as_if_large")
def test_components_of_sparse_graph_with_duplicate_edges(spark):
    rng = random.Random(4)
    edges = [tuple(rng.choices(range(900), k=2)) for _ in range(500)] * 2
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, edges, "node bigint, root bigint").repartition(9)
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.usefixtures("as_if_large")
def test_dedup_keeps_one_full_row_per_group_and_shuffles_documents_once(spark):
    text = random_text(1, 900)
    rows = [
        (7, text),
        (3, replace_words(text, 899)),
        (None, text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ] * 2
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert get_query_plan(deduped_df).count(") Exchange") == 2
    assert_rows_equal(deduped_df, documents(spark, [rows[1], rows[3], rows[5]]))


def test_memory_for_near_duplicate_tiles_scales_with_rows_not_pairs():
    nodes = np.bitwise_xor.reduce(
        1 << np.random.default_rng(0).integers(20, size=(10_240, 2)), axis=1
    )
    batch = pa.record_batch({"node": nodes, "tile": np.arange(len(nodes)) // 512})
    tracemalloc.start()
    edges = simhash._find_near_duplicate_edges(batch, max_distance=4)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert edges.to_pylist() == [
        {"node": node, "root": 0} for node in np.unique(nodes)[1:]
    ]
    assert peak_bytes < 4_000 * len(nodes)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
