"""Forecasts, value drift, the layout by date, medians and the landing stream, against plain computations on made-up trips."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F
from trip_rows import make_trips, trip_row

from fareline.operators.bronze import LINEAGE_COLUMNS, bronze_from_rows
from fareline.operators.date_layout import by_pickup_date, stored_files
from fareline.operators.demand import zone_demand_forecast
from fareline.operators.medians import exact_medians
from fareline.operators.silver import to_silver
from fareline.operators.value_drift import value_drift, value_sketches
from fareline.sources import layers
from fareline.streaming.landing import read_landed, start_landing_stream

FIRST, START, END = date(2023, 1, 1), date(2023, 3, 1), date(2023, 4, 1)


def pickups(spark, march: int):
    """Zone 1 is busy at 8 on working days, zone 2 now and then; ``march`` more trips per March day in zone 1."""
    pick, rows = random.Random(1), []
    for i in range((END - FIRST).days):
        day = FIRST + timedelta(i)
        trips = [(1, 8)] * (pick.randint(8, 12) if day.weekday() < 5 else 1) + [(2, pick.randint(0, 23))] * (i % 3 == 0)
        trips += [(1, 20), (3, 5)] * march if day >= START else []
        rows += [(float(zone), datetime(day.year, day.month, day.day, hour, 5), day, True) for zone, hour in trips]
    rows.append((4.0, datetime(2023, 1, 5, 1), date(2023, 1, 5), False))
    return spark.createDataFrame(rows, "pickup_location_id double, pickup_datetime timestamp_ntz, pickup_date date, is_valid_trip boolean")


def test_forecast_follows_weekdays_and_nothing_later(spark):
    rows = zone_demand_forecast(pickups(spark, 0), FIRST, START, END).collect()
    assert len(rows) == 2 * 744 and {r.pickup_location_id for r in rows} == {1.0, 2.0}
    actual, past = defaultdict(int), defaultdict(int)
    for r in pickups(spark, 0).where("is_valid_trip").collect():
        (actual if r.pickup_date >= START else past)[r.pickup_location_id, r.pickup_datetime.replace(minute=0)] += 1
    hours = defaultdict(int)
    for (zone, at), n in past.items():
        hours[zone, at.hour] += n
    assert all(r.actual_trips == actual[r.pickup_location_id, r.pickup_hour] and r.predicted_trips >= 0 for r in rows)
    error = sum((r.predicted_trips - r.actual_trips) ** 2 for r in rows)
    plain = sum((hours[r.pickup_location_id, r.pickup_hour.hour] / 59 - r.actual_trips) ** 2 for r in rows)
    assert error < 0.3 * plain
    later = zone_demand_forecast(pickups(spark, 7), FIRST, START, END).collect()
    forecast = lambda found: {(r.pickup_location_id, r.pickup_hour): round(r.predicted_trips, 9) for r in found}
    assert forecast(later) == forecast(rows)


def test_shifted_columns_are_told_from_unchanged_ones(spark):
    pick = random.Random(2)
    values = [[pick.gauss(10, 3) for _ in range(4000)] for _ in range(4)]
    rows = [(f"f{f}", values[0][i] if i % 10 else None, values[f][i] + (2 if f == 2 else 0), i % 3, None if f == 1 else 1.0, "x")
            for f in (1, 2, 3) for i in range(4000)]
    rows += [("f1", float("nan"), 1.0, 1, None, "x")]
    table = spark.createDataFrame(rows, "source_file string, same double, fare double, code long, late double, note string")
    found = {(r.source_file, r.column_name): r for r in value_drift(value_sketches(table)).collect()}
    assert len(found) == 8 and {k for k, r in found.items() if r.drifted} == {("f2", "fare"), ("f3", "fare"), ("f2", "late")}
    one, other = values[1] + [1.0], [v + 2 for v in values[2]]
    exact = max(abs(sum(v <= x for v in one) / len(one) - sum(v <= x for v in other) / len(other)) for x in (one + other)[::20])
    assert found["f2", "fare"].distance == pytest.approx(exact, abs=0.02)
    assert found["f2", "late"].distance is None and found["f2", "same"].previous_missing_pct == 10.02


def test_files_by_date_hold_few_other_dates(spark, scratch):
    pick, rows = random.Random(3), []
    for i in range(3000):
        day = "2001-05-06" if i % 500 == 0 else "2023-01-11" if i % 3 == 0 else f"2023-01-{pick.randint(1, 31):02}"
        rows.append(trip_row("yellow_tripdata_2023-01.parquet", None if i % 40 == 1 else f"{day} 08:00:00", f"{day} 09:00:00", 1, 1.0, i % 260, 2, 1, 5.0, 1.0, i / 100))
    silver = to_silver(bronze_from_rows(make_trips(spark, rows)))
    layers.write_partitioned(by_pickup_date(silver), f"{scratch}/silver")
    stored = layers.read_layer(spark, f"{scratch}/silver", schema=silver.schema)
    files = stored_files(stored).collect()
    assert sum(f.row_count for f in files) == 3000 and len(files) <= 30
    drop = ["ingestion_timestamp", "batch_id"]
    assert stored.select(silver.columns).drop(*drop).exceptAll(silver.drop(*drop)).isEmpty()
    for day, n in silver.where("pickup_date is not null").groupBy("pickup_date").count().collect():
        read = sum(f.row_count for f in files if f.first_pickup_date and f.first_pickup_date <= day <= f.last_pickup_date)
        assert read - n <= 600, day


def test_medians_of_small_large_and_tied_groups(spark):
    pick = random.Random(4)
    groups = {0: [3.0], 1: [1.0, 2.0], 2: [5.0] * 4001 + [7.0] * 4001, 3: [pick.random() for _ in range(30_001)],
              4: [float(pick.randint(0, 5)) for _ in range(20_000)], 5: [pick.random() for _ in range(10_002)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(1, None), (9, None)]
    found = exact_medians(spark.createDataFrame(rows, "k int, value double").repartition(7), ["k"]).collect()
    assert {r.k: r["median"] for r in found} == {k: pytest.approx(median(v), abs=1e-15) for k, v in groups.items()}


def test_landing_files_stream_into_bronze_once_each(spark, edge_rows, scratch):
    whole = bronze_from_rows(edge_rows)
    data = whole.drop(*LINEAGE_COLUMNS).schema

    def arrive(month: str, name: str, *drop: str) -> None:
        rows = edge_rows.where(F.col("source_file") == f"yellow_tripdata_2023-{month}.parquet").drop("source_file", *drop)
        if month == "03":
            rows = rows.withColumn("PULocationID", F.col("PULocationID").cast("int")).withColumnRenamed("airport_fee", "Airport_fee")
        rows.repartition(2).write.parquet(f"{scratch}/landing/{name}")

    def run() -> None:
        start_landing_stream(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt", data, files_per_batch=1).awaitTermination()

    arrive("03", "yellow_tripdata_2023-03.parquet")
    arrive("02", "yellow_tripdata_2023-02.parquet.part")
    run()
    arrive("01", "yellow_tripdata_2023-01.parquet", "note")
    run()
    arrive("02", "yellow_tripdata_2023-02.parquet")
    run()
    run()
    found = read_landed(spark, f"{scratch}/bronze", whole.schema)
    assert found.dtypes == whole.dtypes and found.select("source_file", "batch_id").distinct().count() == 3
    drop = ["ingestion_timestamp", "batch_id"]
    assert sorted(found.drop(*drop).collect(), key=repr) == sorted(whole.drop(*drop).collect(), key=repr)
