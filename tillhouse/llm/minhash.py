"""Cluster similar sets using MinHash LSH for candidate generation and exact Jaccard similarity for verification."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    sequence_indices,
    run_bounds,
    splitmix64_finalize,
)
from tillhouse.llm.components import (
    connected_components,
    find_component_roots,
    build_star_edges,
)
from tillhouse.llm.staging import store, store_and_release
from tillhouse.llm.tiles import assign_tiles, find_edges_in_tiles

# When sizing tiles, a set contributes one load unit per this many elements, rounded up.
ELEMENTS_PER_LOAD_UNIT = 1_024

# Number of columns per block when multiplying a tile's incidence matrix.
MATRIX_BLOCK_SIZE = 8_192


@dataclass(frozen=True)
class Banding:
    """LSH banding for a signature of ``bands * rows`` MinHash values. Two sets collide if any full band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the longest bands (fewest false positives) that achieve ``recall`` for pairs at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {similarity}."
        )

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one bucket per set and band. Sets must be non-empty and contain well-mixed 64-bit hashes."""
        seeds = splitmix64_finalize(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        low_bits = elements.astype(np.uint32)
        high_bits = (elements >> 32).astype(np.uint32)
        buckets = np.repeat(seeds[:, :1], len(bounds) - 1, axis=1)
        for bucket, multipliers in zip(buckets, seeds.astype(np.uint32) | 1):
            for multiplier in multipliers:
                bucket[:] = splitmix64_finalize(
                    bucket
                    + np.minimum.reduceat(
                        low_bits * multiplier + high_bits, bounds[:-1]
                    )
                )
        return buckets.T


def cluster_similar(
    members: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    """Cluster sets that share a bucket and meet the ``similarity`` threshold, in ``connected_components`` format.

    ``members`` contains distinct (``bucket``, ``node``) rows, with the bucket size in ``crowd``. ``sets`` contains
    one row per ``node`` with its distinct ``elements``. Each member is first compared with its bucket's pivot, the
    node with the largest total bucket size, which resolves a group of near-duplicates in linear time. Members that
    do not match their pivot are then compared with all other members in tiles, so no connection is missed.
    """
    loads = sets.select(
        "node", F.ceil(F.size("elements") / ELEMENTS_PER_LOAD_UNIT).alias("load")
    )
    scored_members = store(
        members.groupBy("node")
        .agg(F.sum("crowd").alias("crowds"), F.collect_list("bucket").alias("buckets"))
        .join(loads, "node")
        .select(F.explode("buckets").alias("bucket"), "node", "crowds", "load")
    )
    pivots = store(
        scored_members.groupBy("bucket").agg(
            F.max_by("node", F.struct("crowds", "node")).alias("root")
        )
    )
    non_pivots = store(
        scored_members.join(pivots, "bucket").filter("node != root").drop("crowds")
    )

    intersection_size = F.size(F.array_intersect("elements", "root_elements"))
    nodes_with_elements = store(
        non_pivots.groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .join(sets, "node")
    )
    pivot_edges = store_and_release(
        nodes_with_elements.select("node", "elements", F.explode("roots").alias("root"))
        .join(
            sets.select(
                F.col("node").alias("root"), F.col("elements").alias("root_elements")
            ),
            "root",
        )
        .filter(
            intersection_size
            / (F.size("elements") + F.size("root_elements") - intersection_size)
            >= similarity
        )
        .select("node", "root")
    )

    with_pivot_matches = non_pivots.join(
        pivot_edges.withColumn("settled", F.lit(True)), ["node", "root"], "left"
    )
    flagged_members = store(with_pivot_matches.fillna({"settled": False}).drop("root"))
    unresolved_buckets = store(
        flagged_members.groupBy("bucket")
        .agg(
            F.expr("sum(if(settled, 0, load)) AS open_load"),
            F.expr("sum(if(settled, load, 0)) AS settled_load"),
            F.count("*").alias("members"),
        )
        .filter("open_load > 0 AND members > 1")
    )
    tiled = assign_tiles(
        store(flagged_members.join(unresolved_buckets, "bucket", "semi").drop("load")),
        unresolved_buckets,
    )
    tile_edges = find_edges_in_tiles(
        tiled.join(sets, "node"), partial(_find_similar_edges, similarity=similarity)
    )
    return connected_components(pivot_edges.unionByName(store_and_release(tile_edges)))


def _find_similar_edges(rows: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    nodes = rows["node"].to_numpy()
    elements = rows["elements"].flatten().to_numpy()
    sizes = rows["elements"].value_lengths().to_numpy()
    bounds = lengths_to_bounds(sizes)
    roots = nodes.copy()
    for start, end in pairwise(run_bounds(rows["tile"].to_numpy())):
        set_sizes = sizes[start:end]
        intersections = _pairwise_intersection_sizes(
            elements[bounds[start] : bounds[end]], set_sizes
        )
        left, right = np.nonzero(
            intersections / (set_sizes[:, None] + set_sizes - intersections)
            >= similarity
        )
        roots[start:end] = nodes[
            start
            + find_component_roots(end - start, left[left < right], right[left < right])
        ]
    return build_star_edges(nodes[roots != nodes], roots[roots != nodes])


def _pairwise_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets as the incidence matrix times its transpose."""
    _, element_ids, counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    rows = sequence_indices(sizes)[is_shared]
    columns = np.cumsum(counts > 1)[element_ids[is_shared]] - 1
    num_columns = np.count_nonzero(counts > 1)
    intersections = np.zeros((len(sizes), len(sizes)))
    for block_index in range(math.ceil(num_columns / MATRIX_BLOCK_SIZE)):
        in_block = columns // MATRIX_BLOCK_SIZE == block_index
        incidence = np.zeros(
            (len(sizes), min(num_columns, MATRIX_BLOCK_SIZE)), np.float32
        )
        incidence[rows[in_block], columns[in_block] % MATRIX_BLOCK_SIZE] = 1
        intersections += incidence @ incidence.T
    return intersections
