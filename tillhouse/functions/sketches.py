"""Bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB, with a standard error below 1%.
HLL_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )
