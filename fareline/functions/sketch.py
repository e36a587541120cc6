"""Inputs and estimates for HyperLogLog distinct-count sketches.

Spark's ``hll_sketch_agg`` (Apache DataSketches) keeps a compact sketch per
group, sparse while the group has few distinct values, and merges sketches
map-side; it accepts integers, strings and binary values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

# log2 of the sketch's bucket count: 2^12 buckets, relative error about 1.6 %.
LG_CONFIG_K = 12


def sketch_input(df: DataFrame, name: str) -> Column:
    """The column in a type the sketch takes, distinct values kept distinct.

    Integers go in as they are. Other values go in as their 64-bit hash
    (a sketch passes over empty strings, which are a value here), taken over their stored bits (one value for NaN, -0.0 apart
    from 0.0); NULL stays NULL. Hash collisions are negligible next to the
    sketch's own error.
    """
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (IntegerType, LongType)):
        return c
    return F.when(c.isNotNull(), F.xxhash64(c))


def approx_distinct(df: DataFrame, name: str, lg_config_k: int = LG_CONFIG_K) -> Column:
    """Aggregate: approximate number of distinct non-NULL values (0 if none)."""
    sketch = F.hll_sketch_agg(sketch_input(df, name), lg_config_k)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")
