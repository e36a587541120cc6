"""Comparing and upserting keyed tables such as the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``target`` whose key it lacks."""
    kept = target.join(updates.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def mart_changes(before: DataFrame, after: DataFrame, key: str = "pickup_date") -> DataFrame:
    """Dates added, removed or changed between two marts, with trips and revenue.

    Columns compare null-safely, and NaN equals NaN, as Spark compares
    doubles. Unchanged dates are absent.
    """
    cols = [c for c in before.columns if c != key]
    b = before.select(key, F.lit(True).alias("_b"), *[F.col(c).alias(f"b_{c}") for c in cols])
    a = after.select(key, F.lit(True).alias("_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    j = b.join(a, key, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return (
        j.select(
            key,
            change.alias("change_type"),
            F.col("b_total_trips").alias("total_trips_before"),
            F.col("a_total_trips").alias("total_trips_after"),
            F.col("b_total_revenue").alias("total_revenue_before"),
            F.col("a_total_revenue").alias("total_revenue_after"),
        )
        .where(F.col("change_type").isNotNull())
    )
