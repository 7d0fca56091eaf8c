"""Skew-tolerant pairwise comparison within hash buckets.

An oversized bucket is split into blocks, and each pair of blocks that must be compared forms a tile. A task holds
one tile at a time and emits at most one edge per member, so neither a whole bucket nor its pairs have to fit
in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import EDGE_SCHEMA
from tillhouse.llm.staging import store
from tillhouse.llm.workers import map_batches

BLOCK_LOAD = 256


def assign_tiles(members_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Replace the ``bucket`` and ``settled`` columns of ``members_df`` with ``tile``, replicating rows as needed.

    Any two nodes in a bucket share a tile unless both are settled, meaning already known to be connected.
    ``loads_df`` gives each bucket's ``open_load`` (unsettled) and ``settled_load``, in units of a typical member.
    Loads may be estimates, since they affect only where pairs are compared and not which ones, but a bucket with
    an unsettled member needs a positive ``open_load``.
    """
    unsettled_blocks, settled_blocks = (
        F.ceil(F.col(name) / BLOCK_LOAD) for name in ("open_load", "settled_load")
    )
    block_counts_df = loads_df.select(
        "bucket",
        unsettled_blocks.alias("open"),
        (unsettled_blocks + settled_blocks).alias("blocks"),
    )
    members_df = members_df.join(
        store(block_counts_df.filter("blocks > 2").hint("rebalance")), "bucket", "left"
    )

    salt = F.xxhash64("bucket", "node")
    is_settled = F.col("settled")
    settled_block = F.col("open") + F.pmod(salt, F.col("blocks") - F.col("open"))
    block = F.when(is_settled, settled_block).otherwise(F.pmod(salt, "open"))
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_settled, F.col("open")).otherwise(F.col("blocks")) - 1
    )
    return (
        members_df.withColumn("block", block)
        .withColumn(
            "partner", F.explode_outer(F.array_remove(partner_blocks, F.col("block")))
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .drop("bucket", "settled", "open", "blocks", "block", "partner")
    )


def find_edges_in_tiles(
    tiled_df: DataFrame, find_edges: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply ``find_edges`` to batches of complete tiles, sorted by tile, and return the resulting edges."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            tiles = rows["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            if last_tile_start:
                yield find_edges(rows[:last_tile_start])
            pending = [rows[last_tile_start:]]
        yield from map(find_edges, pending)

    return map_batches(
        tiled_df.repartition("tile").sortWithinPartitions("tile"),
        process_partition,
        EDGE_SCHEMA,
    )
