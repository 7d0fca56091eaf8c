"""Near-duplicate detection with SimHash, using covering LSH (Pagh, 2016) to avoid false negatives."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import run_bounds
from tillhouse.llm.columns import records_by_key, row_key
from tillhouse.llm.components import (
    connected_components,
    find_component_roots,
    build_star_edges,
)
from tillhouse.llm.staging import store
from tillhouse.llm.tiles import assign_tiles, find_edges_in_tiles
from tillhouse.llm.workers import map_texts

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Bucket sizes are estimated from a 1-in-N sample of the fingerprints.
PROBE_INTERVAL = 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long, by a strict bitwise majority vote over the XXH64 of its word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. Text shorter than a shingle is
    treated as a single shingle. Returns 0 if the text is null or has no words.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value, shingle_words)
                for value in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(hash_batch, "long", text)


def covering_masks(max_distance: int) -> list[int]:
    """Return bit masks, as signed longs, such that any ``max_distance`` bits are all cleared by at least one mask.

    Each bit position is assigned a nonzero binary vector of ``max_distance + 1`` dimensions. Each such vector
    defines a mask of the positions with which its dot product is odd. The vectors of ``max_distance`` positions
    cannot span the space, so some vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    masks = (
        sum(
            ((vectors[bit % len(vectors)] & vector).bit_count() & 1) << bit
            for bit in range(FINGERPRINT_BITS)
        )
        for vector in vectors
    )
    return [
        int.from_bytes(mask.to_bytes(FINGERPRINT_BITS // 8), signed=True)
        for mask in masks
    ]


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Find connected components of ``fingerprint`` values, linking pairs within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first. Returns ``node`` and ``root`` as ``connected_components`` does.
    """
    nodes_df = store(
        fingerprints_df.select(F.col("fingerprint").alias("node")).distinct()
    )
    masks = F.lit(covering_masks(max_distance)).cast("array<long>")

    def assign_buckets(rows: DataFrame) -> DataFrame:
        exploded_df = rows.withColumn("mask", F.explode(masks))
        return exploded_df.select(
            F.xxhash64("mask", F.expr("node & mask")).alias("bucket"), "node"
        )

    sample_df = assign_buckets(
        nodes_df.filter(F.pmod(F.xxhash64("node"), PROBE_INTERVAL) == 0)
    )
    loads_df = sample_df.groupBy("bucket").agg(
        (F.count("*") * PROBE_INTERVAL).alias("open_load")
    )
    tiled_df = assign_tiles(
        assign_buckets(nodes_df).withColumn("settled", F.lit(False)),
        loads_df.withColumn("settled_load", F.lit(0)),
    )
    return connected_components(
        store(
            find_edges_in_tiles(
                tiled_df, partial(_find_near_duplicate_edges, max_distance=max_distance)
            )
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts that are null or have no words get fingerprint 0 and are clustered as usual. Duplicate rows are
    preserved. Rows with a null id are also clustered, but ``component_id`` is null only if every id in the
    component is null. Empty input gives empty output, and other columns are ignored.
    """
    groups_df = store(
        _assign_duplicate_groups(
            docs, shingle_words, max_distance, id_column, text_column
        )
    )
    min_ids_df = store(
        groups_df.groupBy("group").agg(F.min("row.id").alias("component_id"))
    )
    return groups_df.join(min_ids_df, "group").select(
        F.col("row.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text.
    """
    groups_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_df = groups_df.groupBy("group").agg(
        F.min_by("row", F.struct(F.isnull("row.id"), "row")).alias("row")
    )
    records_df = records_by_key(docs, row_key(id_column, text_column))
    return records_df.join(store(canonical_df.select("row")), "row", "semi").select(
        "record.*"
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    key = row_key(id_column, text_column)
    fingerprint = simhash(text_column, shingle_words)
    fingerprints_df = store(
        docs.select(key.alias("row"), fingerprint.alias("fingerprint"))
    )
    roots_df = cluster_fingerprints(fingerprints_df, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    return fingerprints_df.join(roots_df, "fingerprint", "left").select(
        "row", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _find_near_duplicate_edges(
    rows: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Find near-duplicate edges by comparing the rows of each tile at increasing offsets, vectorized across tiles.

    Components are merged as matches are found, so memory scales with the number of rows rather than pairs.
    """
    nodes = rows["node"].to_numpy()
    bounds = run_bounds(rows["tile"].to_numpy())
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    active = root_indices = np.arange(len(nodes))
    for offset in range(1, np.diff(bounds).max(initial=0)):
        active = active[active + offset < tile_ends[active]]
        matches = active[
            np.bitwise_count((nodes[active] ^ nodes[active + offset]).view(np.uint64))
            <= max_distance
        ]
        to_merge = matches[root_indices[matches] != root_indices[matches + offset]]
        if len(to_merge):
            root_indices = find_component_roots(
                len(nodes), root_indices[to_merge], root_indices[to_merge + offset]
            )[root_indices]
    roots = nodes[root_indices]
    return build_star_edges(nodes[roots != nodes], roots[roots != nodes])
