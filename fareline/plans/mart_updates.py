"""Keeping the daily mart up to date file by file, from stored sums.

Each function reads the trips of one landing file only. The sums and the mart
are published together below ``root`` (see ``fareline.sources.releases``), so a
stopped run changes nothing and is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.bronze import widen_numeric, with_file_period
from fareline.operators.day_sums import day_sums, mart_of_sums, with_file
from fareline.operators.silver import to_silver
from fareline.operators.versions import CHANGES_SCHEMA, changes_by_load
from fareline.plans.pipeline import MART_TABLE
from fareline.sources.layers import full_refresh
from fareline.sources.releases import NotReleased, Release, current

SUMS_TABLE, CHANGES_TABLE = "day_sums", "mart_changes"


def _silver(rows: DataFrame) -> DataFrame:
    return to_silver(with_file_period(widen_numeric(rows)))


def _published(spark: SparkSession, root: str, sums: DataFrame) -> DataFrame:
    release, written = Release(spark, root), {}
    for name, make in ((SUMS_TABLE, lambda: sums), (MART_TABLE, lambda: mart_of_sums(written[SUMS_TABLE]))):
        table = make()
        # One row per file and date, or per date.
        full_refresh(table.coalesce(1), release.folder(name))
        written[name] = spark.read.schema(table.schema).parquet(release.folder(name))
    release.publish(written)
    return written[MART_TABLE]


def build_mart(spark: SparkSession, rows: DataFrame, root: str, year: int = 2023) -> DataFrame:
    """The year's mart of the landing ``rows``, published with the sums it is made from."""
    return _published(spark, root, day_sums(_silver(rows), year))


def load_file(spark: SparkSession, rows: DataFrame, file_name: str, root: str, year: int = 2023) -> DataFrame:
    """The mart after the file ``file_name`` arrived, for the first time or again, with ``rows``.

    ``rows`` are all of the file's trips. If they change none of its stored
    sums, nothing is written.
    """
    fresh = day_sums(_silver(rows), year)
    try:
        sums = current(spark, root, SUMS_TABLE)
    except NotReleased:
        return _published(spark, root, fresh)
    staged = Release(spark, root).folder("arrived_sums")
    full_refresh(fresh.coalesce(1), staged)
    fresh = spark.read.schema(fresh.schema).parquet(staged)
    stored = sums.where(sums["source_file"] == file_name)
    if stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty():
        return current(spark, root, MART_TABLE)
    return _published(spark, root, with_file(sums, fresh, file_name))


def mart_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes of the mart recorded so far."""
    return spark.read.schema(CHANGES_SCHEMA).option("ignoreMissingFiles", "true").parquet(f"{root}/{CHANGES_TABLE}")


def load_file_with_history(spark: SparkSession, rows: DataFrame, file_name: str, root: str, year: int = 2023) -> DataFrame:
    """``load_file``, which also appends what it changed in the mart to the history; returns all changes.

    A run that stopped after either step can be repeated: a load that changes
    nothing adds nothing.
    """
    spark.createDataFrame([], CHANGES_SCHEMA).write.mode("append").parquet(f"{root}/{CHANGES_TABLE}")
    mart, known = load_file(spark, rows, file_name, root, year), mart_changes(spark, root)
    number = (known.selectExpr("max(load_number)").first()[0] or 0) + 1
    changes_by_load(known, mart, number, file_name).coalesce(1).write.mode("append").parquet(f"{root}/{CHANGES_TABLE}")
    return mart_changes(spark, root)
