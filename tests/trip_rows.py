"""Hand-built trip tables for the tests."""

from __future__ import annotations

from datetime import datetime

TRIP_SCHEMA = (
    "source_file string, VendorID bigint, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
    "RatecodeID double, store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, airport_fee double, note string"
)


def ts(s: str | None) -> datetime | None:
    if s is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(s, fmt)


# The 20 edge-case trips, all made up for the tests: (file month, pickup,
# dropoff, passengers, miles, pickup zone, dropoff zone, payment, fare, tip,
# total), with each row's expected duration and validity.
EDGE_TRIPS = [
    ("01", "2023-01-01 08:00:00", "2023-01-01 08:10:00", 1, 2.0, 10, 20, 1, 10.00, 2.00, 13.00, 10.0, True),
    ("01", "2023-01-01 09:00:00", "2023-01-01 09:20:20", 0, 0.0, 10, 20, 2, 100.00, 0.00, 101.00, 20.33, True),
    ("01", "2023-01-01 23:55:00", "2023-01-02 00:05:00", 2, 4.0, 10, 20, 4, 20.00, None, 21.00, 10.0, True),
    ("01", "2023-01-02 10:00:00", "2023-01-02 10:00:00", 1, 1.0, 10, 20, 1, 5.00, 1.00, 7.00, 0.0, False),
    ("01", "2023-01-02 10:00:00", "2023-01-02 09:55:00", 1, 1.0, 10, 20, 1, 5.00, 1.00, 7.00, -5.0, False),
    ("01", "2023-01-02 11:00:00", "2023-01-02 11:05:00", None, 1.0, 10, 20, 1, 5.00, 1.00, 7.00, 5.0, False),
    ("01", "2008-12-31 23:00:00", "2008-12-31 23:15:00", 1, 3.0, 10, 20, 2, 12.00, 0.00, 13.00, 15.0, True),
    ("02", "2023-02-01 08:00:00", "2023-02-01 08:05:00", 1, 1.0, 10, 20, 1, -5.00, 1.00, 7.00, 5.0, False),
    ("02", "2023-02-01 08:00:00", "2023-02-01 08:05:00", 1, 1.0, 10, 20, 1, 5.00, 1.00, -7.00, 5.0, False),
    ("02", "2023-02-01 08:00:00", "2023-02-01 08:05:00", 1, -1.0, 10, 20, 1, 5.00, 1.00, 7.00, 5.0, False),
    ("02", "2023-02-01 08:00:00", "2023-02-01 08:05:00", -1, 1.0, 10, 20, 1, 5.00, 1.00, 7.00, 5.0, False),
    ("02", "2023-02-01 08:00:00", "2023-02-01 08:05:00", 1, 1.0, None, 20, 1, 5.00, 1.00, 7.00, 5.0, False),
    ("02", "2023-02-01 08:00:00", "2023-02-01 08:05:00", 1, 1.0, 10, None, 1, 5.00, 1.00, 7.00, 5.0, False),
    ("02", None, "2023-02-01 08:05:00", 1, 1.0, 10, 20, 1, 5.00, 1.00, 7.00, None, False),
    ("02", "2023-02-01 08:00:00", None, 1, 1.0, 10, 20, 1, 5.00, 1.00, 7.00, None, False),
    ("02", "2023-02-01 12:00:00.9", "2023-02-01 12:00:01.1", 1, 1.0, 10, 20, None, 0.00, -1.00, 0.00, 0.02, True),
    ("03", "2023-03-12 01:50:00", "2023-03-12 03:10:00", 1, 5.0, 10, 20, 1, 30.00, 6.00, 37.00, 80.0, True),
    ("03", "2023-03-12 01:50:00", "2023-03-12 03:10:00", 1, 5.0, 10, 20, 1, 30.00, 6.00, 37.00, 80.0, True),
    ("03", "2023-04-01 00:00:10", "2023-04-01 00:06:10", 1, 1.0, 10, 20, 1, 1.00, None, 2.00, 6.0, True),
    ("03", "2023-04-01 01:00:00", "2023-04-01 01:06:00", 1, 1.0, 10, 20, 1, 1.01, None, 2.01, 6.0, True),
]


def trip_row(file: str, pickup, dropoff, pax, dist, pu, do, pay, fare, tip, total, note=None) -> tuple:
    return (
        file, 1, ts(pickup), ts(dropoff), None if pax is None else float(pax), dist, 1.0, "N",
        pu, do, pay, fare, 0.0, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0, note,
    )


def make_trips(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
