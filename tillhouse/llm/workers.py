"""Helpers for running numpy code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty
from tillhouse.session import ship_library

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices of this size.
SLICE_BYTES = 1 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most ``SLICE_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        pa.default_memory_pool().release_unused()
        yield slice(start, end)


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *other_columns: Column
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF. It receives matching slices of null-free texts and ``other_columns``."""
    ship_library(SparkSession.active())

    def process_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield from (
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_text_slices(columns[0])
            )
        _release_memory()

    return F.arrow_udf(process_slices, result_type)(text_or_empty(text), *other_columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this library shipped to the executors."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return all output rows. The ``text`` column must not contain nulls."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in iter_text_slices(batch["text"])
            )

    return map_batches(df, process_slices, schema)


def _release_memory() -> None:
    """Free unused memory. Workers are reused, and the Arrow and numpy allocators would otherwise retain their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
