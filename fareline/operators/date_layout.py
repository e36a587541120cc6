"""Silver laid out by pickup date, so that a query for one date skips most files.

Within a file period, rows are dealt to files by runs of dates. Parquet keeps the
first and last date of each file, which readers compare with their filter. A date
with very many rows gets files of its own, as do rows without a date, and rows
misdated by years share a file with few others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.joins import snapshot

PERIOD = ["year", "month"]
# Files of a small period, about, and rows of a file in a large one.
SLICES, FILE_ROWS = 12, 2_000_000


def _layout(silver: DataFrame) -> DataFrame:
    """For each period and date its first file's number and how many files share its rows."""
    dates = silver.groupBy(*PERIOD, "pickup_date").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*PERIOD)
    before = whole.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.withColumn("room", F.least(F.sum("n").over(whole) / SLICES, F.lit(float(FILE_ROWS))))
    # A run ends where the rows before a date fill another file.
    run = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / F.col("room"))
    alone = F.when(F.col("pickup_date").isNull() | (F.col("n") >= F.col("room")), F.coalesce(F.col("pickup_date").cast("string"), F.lit("none")))
    dates = snapshot(dates.select(*PERIOD, "pickup_date", "n", run.alias("run"), F.coalesce(alone, F.lit("")).alias("alone")))
    key = [*PERIOD, "run", "alone"]
    groups = dates.groupBy(*key).agg(F.ceil(F.sum("n") / FILE_ROWS).alias("files"))
    # One row per file or so; their numbers follow one another.
    first = F.coalesce(F.sum("files").over(Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return dates.join(groups.withColumn("first", first), key).select(*PERIOD, "pickup_date", "first", "files")


def by_pickup_date(silver: DataFrame) -> DataFrame:
    """``silver`` with each partition holding the rows of one file to write."""
    layout = snapshot(_layout(silver))
    total = layout.agg(F.max(F.col("first") + F.col("files"))).first()[0] or 1
    names = {c: f"_{c}" for c in [*PERIOD, "pickup_date"]}
    same = [silver[c].eqNullSafe(F.col(own)) for c, own in names.items()]
    # Rows of a large date are spread by what they hold, so a repeated task deals them alike.
    part = F.pmod(F.xxhash64("pickup_datetime", "dropoff_datetime", "pickup_location_id", "total_amount"), F.col("files"))
    placed = silver.join(layout.withColumnsRenamed(names), same).withColumn("_file", (F.col("first") + part).cast("int"))
    return placed.repartitionById(int(total), "_file").select(*silver.columns)


def stored_files(silver: DataFrame) -> DataFrame:
    """What each stored file of a written silver table holds: its rows, and its first and last pickup date."""
    return silver.groupBy(*PERIOD, F.col("_metadata.file_name").alias("data_file")).agg(
        F.count("*").alias("row_count"), F.min("pickup_date").alias("first_pickup_date"), F.max("pickup_date").alias("last_pickup_date")
    )
