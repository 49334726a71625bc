"""HyperLogLog sketches for approximate distinct counts. Sketches can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_sketch(value: Column, precision: int) -> Column:
    """Aggregate the non-null values into a sketch of at most ``2**precision`` bytes.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), precision)


def distinct_estimate(sketch: Column) -> Column:
    """Return the sketch's estimated distinct count, or 0 if the sketch is null."""
    return F.zeroifnull(F.hll_sketch_estimate(sketch))
