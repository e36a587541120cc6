"""Silver: standard names, pickup date, duration and a validity flag.

Invalid rows are flagged, never dropped. Nothing here shifts time zones: trip
times are wall-clock values and stay so.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from fareline.functions.rules import failed_rules, is_valid_trip

# Raw column name -> silver column name.
SILVER_RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# Columns kept for each invalid row in the audit and quarantine tables.
AUDIT_COLUMNS = [
    "source_file",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "total_amount",
]


def standardize_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename the trip times and zone ids to their silver names."""
    mapping = mapping or SILVER_RENAMES
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def trip_duration_minutes(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime"):
    """(whole epoch seconds of dropoff - of pickup) / 60, rounded to 2 places.

    Hundredths of a minute are secs * 5 / 3, which is never exactly half-way
    between two integers, so rounding it half away from zero is the integer
    division (10 |secs| + 3) div 6: no per-row decimal rounding is needed.
    """
    secs = F.unix_timestamp(F.col(dropoff)) - F.unix_timestamp(F.col(pickup))
    hundredths = F.call_function("div", F.abs(secs) * F.lit(10) + F.lit(3), F.lit(6))
    signed = F.when(secs < 0, -hundredths).otherwise(hundredths)
    return signed.cast("double") / F.lit(100.0)


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add ``pickup_date``, the calendar date of the wall-clock pickup time."""
    return df.select("*", F.to_date(F.col("pickup_datetime")).alias("pickup_date"))


def with_trip_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes``; negative or zero durations are kept."""
    return df.select("*", trip_duration_minutes().alias("trip_duration_minutes"))


def flag_valid_trips(df: DataFrame, rules=None) -> DataFrame:
    """Add ``is_valid_trip``, true only when every rule holds; no row is dropped."""
    return df.select("*", is_valid_trip(rules).alias("is_valid_trip"))


def with_derived(df: DataFrame, rules=None) -> DataFrame:
    """Append pickup_date, trip_duration_minutes and is_valid_trip."""
    return flag_valid_trips(with_trip_duration(with_pickup_date(df)), rules)


def to_silver(bronze: DataFrame, rules=None) -> DataFrame:
    """Silver rows from bronze rows: one per bronze row, in one projection."""
    return with_derived(standardize_names(bronze), rules)


def valid_trips(silver: DataFrame) -> DataFrame:
    """Rows flagged valid."""
    return silver.where(F.col("is_valid_trip"))


def _year_bounds(df: DataFrame, year: int):
    lo, hi = date(year, 1, 1), date(year + 1, 1, 1)
    conds = (F.col("pickup_date") >= F.lit(lo)) & (F.col("pickup_date") < F.lit(hi))
    if "pickup_datetime" in df.columns:
        # The same range on the raw time, which the Parquet scan can push down.
        ts_type = df.schema["pickup_datetime"].dataType
        cast_to = "timestamp_ntz" if isinstance(ts_type, TimestampNTZType) else "timestamp"
        lo_ts = F.lit(f"{lo} 00:00:00").cast(cast_to)
        hi_ts = F.lit(f"{hi} 00:00:00").cast(cast_to)
        conds = conds & (F.col("pickup_datetime") >= lo_ts) & (F.col("pickup_datetime") < hi_ts)
    return conds


def filter_event_year(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Rows whose pickup date lies in ``year``, whatever file period holds them.

    Written as a half-open range so the bounds reach the scan.
    """
    return silver.where(_year_bounds(silver, year))


def filter_outside_year(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Rows with a pickup date outside ``year`` (NULL dates excluded)."""
    lo, hi = date(year, 1, 1), date(year + 1, 1, 1)
    d = F.col("pickup_date")
    return silver.where((d < F.lit(lo)) | (d >= F.lit(hi)))


def filter_file_period(silver: DataFrame, year: str, month: str) -> DataFrame:
    """Rows of one file period; prunes partitions of a written silver table."""
    return silver.where((F.col("year") == F.lit(str(year))) & (F.col("month") == F.lit(str(month))))


def staging_valid_trips(silver: DataFrame, year: int = 2023) -> DataFrame:
    """The mart's input: valid rows with pickup dates in ``year``."""
    return filter_event_year(valid_trips(silver), year)


def invalid_trip_audit(silver: DataFrame, rules=None) -> DataFrame:
    """Every invalid row with the names of the rules it fails, in rule order."""
    return silver.where(~F.col("is_valid_trip")).select(
        *AUDIT_COLUMNS, failed_rules(rules).alias("failed_rules")
    )


# Reference SQL (DuckDB) for the silver rows of the in-scope files, used as a
# common table expression by the reference queries of the reports. Times are
# whole epoch seconds; the validity flag treats NULL as false.
SILVER_ROWS_SQL = """
silver AS (
    SELECT
        source_file,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count,
        trip_distance,
        RatecodeID,
        CAST(PULocationID AS DOUBLE) AS pickup_location_id,
        CAST(DOLocationID AS DOUBLE) AS dropoff_location_id,
        CAST(payment_type AS DOUBLE) AS payment_type,
        fare_amount,
        tip_amount,
        total_amount,
        regexp_extract(source_file, '_(\\d{4})-(\\d{2})\\.parquet', 1) AS year,
        regexp_extract(source_file, '_(\\d{4})-(\\d{2})\\.parquet', 2) AS month,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        round((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0, 2)
            AS trip_duration_minutes,
        COALESCE(
            tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
            AND tpep_dropoff_datetime > tpep_pickup_datetime
            AND trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0 AND passenger_count >= 0
            AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL,
            FALSE) AS is_valid_trip
    FROM trip_records
    WHERE source_file GLOB 'yellow_tripdata_2023-*.parquet'
)"""

# Silver rows without the two columns that change on every run
# (ingestion_timestamp, batch_id), in silver column order.
SILVER_DATA_SQL = """
SELECT source_file, CAST(VendorID AS DOUBLE) AS VendorID,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
    CAST(PULocationID AS DOUBLE) AS pickup_location_id, CAST(DOLocationID AS DOUBLE) AS dropoff_location_id,
    CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, note,
    'yellow' AS service_type,
    regexp_extract(source_file, '_(\\d{4})-(\\d{2})\\.parquet', 1) AS year,
    regexp_extract(source_file, '_(\\d{4})-(\\d{2})\\.parquet', 2) AS month,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    round((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0, 2)
        AS trip_duration_minutes,
    COALESCE(
        tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0 AND passenger_count >= 0
        AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL,
        FALSE) AS is_valid_trip
FROM trip_records
WHERE source_file GLOB 'yellow_tripdata_2023-*.parquet'
"""

# The silver data columns of valid rows with 2023 pickup dates.
STAGING_VALID_TRIPS_DATA_SQL = (
    f"SELECT * FROM ({SILVER_DATA_SQL}) "
    "WHERE is_valid_trip AND pickup_date >= DATE '2023-01-01' AND pickup_date < DATE '2024-01-01'"
)
