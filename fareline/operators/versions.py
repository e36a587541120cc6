"""Every version of the mart's dates, kept as a list of changes.

Each load appends a row for every date that it added, changed or removed. When
a version ended follows from the date's next change, so rows once written are
never touched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.gold import MART_COLUMNS, MART_SCHEMA

KEY, *FIGURES = MART_COLUMNS
CHANGES_SCHEMA = f"load_number bigint, valid_from_file string, is_present boolean, {MART_SCHEMA}"


def mart_versions(changes: DataFrame) -> DataFrame:
    """One row per date and version, with the loads that began it and replaced it (NULL while it is current)."""
    following = F.lead("valid_from_file").over(Window.partitionBy(KEY).orderBy("load_number"))
    versions = changes.withColumn("valid_to_file", following).where("is_present")
    return versions.select(KEY, "valid_from_file", "valid_to_file", *FIGURES)


def changes_by_load(changes: DataFrame, mart: DataFrame, load_number: int, file_name: str) -> DataFrame:
    """What turns the dates' latest state in ``changes`` into ``mart``; no rows if they are equal.

    NULL equals NULL and NaN equals NaN.
    """
    latest = changes.groupBy(KEY).agg(F.max_by(F.struct("is_present", *FIGURES), "load_number").alias("before"))
    now = mart.select(KEY, F.struct(F.lit(True).alias("is_present"), *FIGURES).alias("now"))
    both = latest.join(now, KEY, "full")
    different = ~F.col("before").eqNullSafe(F.col("now")) & (F.col("now").isNotNull() | F.col("before.is_present"))
    return both.where(different).select(
        F.lit(load_number).cast("bigint").alias("load_number"), F.lit(file_name).alias("valid_from_file"),
        F.col("now").isNotNull().alias("is_present"), KEY, *[f"now.{c}" for c in FIGURES],
    )


def mart_as_of(changes: DataFrame, load_number: int) -> DataFrame:
    """The mart as it stood after the given load."""
    known = changes.where(F.col("load_number") <= load_number)
    return mart_versions(known).where("valid_to_file is null").select(KEY, *FIGURES)
