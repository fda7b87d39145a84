"""Approximate distinct-count sketches that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

from fieldtally.functions.logic import ColumnOrName

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14


def distinct_sketch(values: ColumnOrName) -> Column:
    return hll_sketch_agg(values, HLL_PRECISION)
