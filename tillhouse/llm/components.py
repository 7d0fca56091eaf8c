"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.llm.workers import map_batches
from tillhouse.session import materialize

EDGE_SCHEMA = "node long, root long"

# Number of edges a task buffers before merging them.
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges_df`` is a stored table of undirected edges between ``node`` and ``root``. The small-star and large-star
    steps of Kiveris et al. (2014) alternate until only stars remain, which takes a logarithmic number of iterations.
    High-degree nodes do not overload a task: their edges to smaller nodes are merged before the shuffle, and adaptive
    query execution splits the skewed join on the rest. Once no node has two smaller neighbors, only the large-star
    step is needed.
    """
    edges_df = map_batches(
        edges_df.select("node", "root"), _merge_into_stars, EDGE_SCHEMA
    )
    has_multiple_parents = True
    while True:
        if has_multiple_parents:
            edges_df = map_batches(
                edges_df.repartition("node").sortWithinPartitions("node"),
                _merge_into_stars,
                EDGE_SCHEMA,
            )
        edges_df = materialize(edges_df)
        observation = Observation()
        non_star_flags = (
            F.bool_or(name).alias(name) for name in ("has_rivals", "has_children")
        )
        parents_df = materialize(
            _find_parents(edges_df).observe(observation, *non_star_flags)
        )
        if not any(observation.get.values()):
            return parents_df.select("node", "root")
        has_multiple_parents = observation.get["has_rivals"]
        grandparents_df = parents_df.filter("has_children").select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        edges_df = edges_df.join(grandparents_df, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same components: one edge from each non-root node to its component's root."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = find_component_roots(
        len(nodes), endpoints[: len(left)], endpoints[len(left) :]
    )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Return each node's smallest parent as ``root``. Multiple parents or any children indicate an incomplete star."""
    endpoints = F.inline(
        F.expr(
            "array(struct(node, root), struct(root AS node, CAST(NULL AS long) AS root))"
        )
    )
    non_star_flags = F.expr("min(root) != max(root) AS has_rivals"), F.expr(
        "bool_or(root IS NULL) AS has_children"
    )
    return (
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(*non_star_flags, F.min("root").alias("root"))
        .filter("root IS NOT NULL")
    )


def _merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge edges into stars, one buffer at a time.

    The largest node's edge carries over, so a node's edges in sorted input are merged even if they span buffers.
    """

    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            merged = merge_batches(buffer)
            yield merged[:-1]
            buffer = [merged[-1:]]
    if buffer:
        yield merge_batches(buffer)
