"""Bronze: raw trip rows with widened numeric codes and lineage columns.

Every landing row is kept as it is; only int, bigint and float columns become
double, so monthly files whose codes drift between int and bigint line up.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType

from fareline.functions.names import (
    DEFAULT_GLOB,
    batch_uuid,
    file_month,
    file_year,
    landing_name,
    matches_glob,
)

# Lineage columns bronze appends after the data columns, in order.
LINEAGE_COLUMNS = ["ingestion_timestamp", "service_type", "year", "month", "batch_id"]
WIDENED_TYPES = (IntegerType, LongType, FloatType)


def in_scope(rows: DataFrame, glob: str = DEFAULT_GLOB, file_col: str = "source_file") -> DataFrame:
    """Rows whose landing file name matches the glob, repeats kept."""
    return rows.where(matches_glob(file_col, glob))


def widen_numeric(df: DataFrame) -> DataFrame:
    """Cast top-level int, bigint and float columns to double, in one select.

    Byte, short and decimal columns are left alone; nested fields too.
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, WIDENED_TYPES):
            cols.append(F.col(f"`{field.name}`").cast("double").alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def with_source_file(df: DataFrame, name: str | None = None) -> DataFrame:
    """Add ``source_file``, the name of the landing file each row was read from.

    Must be applied to a file scan, before any union: file metadata does not
    survive a union. Pass the ``name`` where only one landing file is read;
    what follows from it is then worked out once, not for each row.
    """
    return df.select((F.lit(name) if name else landing_name()).alias("source_file"), "*")


def with_load_stamp(df: DataFrame, service: str = "yellow", at: datetime | Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp`` (one value for the run) and ``service_type``."""
    if at is None:
        stamp = F.current_timestamp()
    elif isinstance(at, Column):
        stamp = at
    else:
        stamp = F.lit(at).cast("timestamp")
    return df.select("*", stamp.alias("ingestion_timestamp"), F.lit(service).alias("service_type"))


def with_file_period(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add string ``year`` and ``month`` captured from the file name ('' if none)."""
    return df.select("*", file_year(file_col).alias("year"), file_month(file_col).alias("month"))


def with_batch_id(df: DataFrame, run_id: str | None = None, file_col: str = "source_file") -> DataFrame:
    """Add ``batch_id``, one UUID per file and run, the same on all its rows."""
    return df.select("*", batch_uuid(run_id or uuid.uuid4().hex, file_col).alias("batch_id"))


def with_lineage(
    df: DataFrame,
    service: str = "yellow",
    at: datetime | Column | None = None,
    run_id: str | None = None,
    file_col: str = "source_file",
) -> DataFrame:
    """Append load time, service, file period and a per-file batch id.

    ``at`` is one load time for the whole run (the query's current time when
    omitted). ``run_id`` seeds the batch ids; a fresh one per run by default.
    The steps are separate projections that Catalyst collapses into one.
    """
    stamped = with_load_stamp(df, service, at)
    return with_batch_id(with_file_period(stamped, file_col), run_id, file_col)


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union-all of DataFrames whose columns differ; missing columns read as NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def bronze_from_rows(
    rows: DataFrame,
    glob: str = DEFAULT_GLOB,
    service: str = "yellow",
    at: datetime | Column | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Bronze rows from landing rows that carry their file name in ``source_file``."""
    return with_lineage(widen_numeric(in_scope(rows, glob)), service, at, run_id)


def ingest_counts(bronze: DataFrame) -> DataFrame:
    """Rows per source file plus a total row (source_file NULL), 0 when empty.

    A rollup gives both levels from one partial aggregation; a zero row is
    folded into the total so empty input still reports it.
    """
    rolled = bronze.rollup("source_file").agg(
        F.count("*").alias("row_count"), F.grouping("source_file").alias("is_total")
    )
    zero = bronze.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("source_file"),
        F.lit(0).cast("bigint").alias("row_count"),
        F.lit(1).cast("tinyint").alias("is_total"),
    )
    return (
        rolled.unionByName(zero)
        .groupBy("source_file", "is_total")
        .agg(F.sum("row_count").cast("bigint").alias("row_count"))
        .select("source_file", "row_count")
    )


def rows_per_period(bronze: DataFrame) -> DataFrame:
    """Row count by file-period year and month strings, ordered."""
    return bronze.groupBy("year", "month").agg(F.count("*").alias("row_count")).orderBy("year", "month")


def period_slice(bronze: DataFrame, year: str, month: str) -> DataFrame:
    """Bronze rows of one file period, compared as strings ('2' matches nothing)."""
    return bronze.where((F.col("year") == F.lit(str(year))) & (F.col("month") == F.lit(str(month))))


def lineage_summary(bronze: DataFrame) -> DataFrame:
    """One row per loaded file with its lineage values and row count."""
    return bronze.groupBy("source_file", "batch_id", "service_type", "year", "month").agg(
        F.count("*").alias("row_count")
    )


def lineage_columns(bronze: DataFrame) -> DataFrame:
    """The six lineage columns of each row."""
    return bronze.select("source_file", *LINEAGE_COLUMNS)


# Reference SQL (DuckDB) of the load reports over the raw rows.
IN_SCOPE_SQL = "source_file GLOB 'yellow_tripdata_2023-*.parquet'"

INGEST_COUNTS_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS row_count
FROM trip_records WHERE {IN_SCOPE_SQL} GROUP BY source_file
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS source_file, CAST(count(*) AS BIGINT) AS row_count
FROM trip_records WHERE {IN_SCOPE_SQL}
"""

ROWS_PER_PERIOD_SQL = f"""
SELECT regexp_extract(source_file, '_(\\d{{4}})-(\\d{{2}})\\.parquet', 1) AS year,
    regexp_extract(source_file, '_(\\d{{4}})-(\\d{{2}})\\.parquet', 2) AS month,
    CAST(count(*) AS BIGINT) AS row_count
FROM trip_records WHERE {IN_SCOPE_SQL}
GROUP BY 1, 2
ORDER BY 1, 2
"""

# Bronze rows without the two columns that change on every run
# (ingestion_timestamp, batch_id), in bronze column order.
BRONZE_DATA_SQL = f"""
SELECT source_file, CAST(VendorID AS DOUBLE) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
    CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
    CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, note,
    'yellow' AS service_type,
    regexp_extract(source_file, '_(\\d{{4}})-(\\d{{2}})\\.parquet', 1) AS year,
    regexp_extract(source_file, '_(\\d{{4}})-(\\d{{2}})\\.parquet', 2) AS month
FROM trip_records WHERE {IN_SCOPE_SQL}
"""

# The bronze data columns of file period 2023-02.
PERIOD_SLICE_DATA_SQL = f"SELECT * FROM ({BRONZE_DATA_SQL}) WHERE year = '2023' AND month = '02'"

# Rows per loaded file with its lineage values, without the per-run batch id.
LINEAGE_SUMMARY_DATA_SQL = f"""
SELECT source_file, service_type, year, month, CAST(count(*) AS BIGINT) AS row_count
FROM ({BRONZE_DATA_SQL}) GROUP BY source_file, service_type, year, month
"""
