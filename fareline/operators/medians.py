"""Exact medians of groups of any size.

A sketch brackets each group's median first. Only values within the bracket, a
small part of them, are then counted and ordered; those below it are counted
only. No group's values are gathered in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.joins import snapshot

# How far the bracket reaches to either side of the median, and the sketch's accuracy (rank errors of 0.1 %).
REACH, ACCURACY = 0.01, 1000


def exact_medians(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys`` and the exact median of the non-NULL values of each group that has one.

    The median of an even number of values is the mean of the middle two. The
    keys are never NULL.
    """
    known = values.where(F.col(value).isNotNull())
    edges = F.percentile_approx(value, [0.5 - REACH, 0.5 + REACH], ACCURACY)
    brackets = snapshot(known.groupBy(*keys).agg(F.count("*").alias("n"), edges.alias("edges")))
    placed = known.join(brackets, keys).where(F.col(value) <= F.col("edges")[1])
    # All values below the bracket are one row.
    held = F.when(F.col(value) >= F.col("edges")[0], F.col(value))
    counted = placed.groupBy(*keys, held.alias("held")).agg(F.count("*").alias("times"), F.first("n").alias("n"))
    upto = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.col("held").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    ranked = counted.withColumn("upto", upto)
    middle = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("held")))
    return ranked.groupBy(*keys).agg((0.5 * middle(low) + 0.5 * middle(high)).alias("median"))
