"""Profiles against brute-force Python over small odd inputs."""

from __future__ import annotations

import math
from collections import Counter

from trip_rows import make_trips, trip_row
from pyspark.sql import functions as F

from fareline.operators import gold, profiling
from fareline.operators.bronze import bronze_from_rows
from fareline.operators.silver import to_silver


def _odd_rows(spark):
    # Made-up trips: exact copies, NULLs, NaN, blank and accented notes.
    base = [
        trip_row("yellow_tripdata_2023-01.parquet", "2023-01-01 08:00:00", "2023-01-01 08:10:00", 1, 2.0, 161, 20, 1, 10.0, 2.0, 13.0),
        trip_row("yellow_tripdata_2023-01.parquet", "2023-01-01 08:00:00", "2023-01-01 08:10:00", 1, 2.0, 161, 20, 1, 10.0, 2.0, 13.0),
        trip_row("yellow_tripdata_2023-01.parquet", "2023-01-01 08:00:00", "2023-01-01 08:10:00", 1, 2.0, 161, 20, 1, 10.0, 2.0, 13.0),
        trip_row("yellow_tripdata_2023-01.parquet", None, None, None, float("nan"), None, None, None, 5.0, None, None),
        trip_row("yellow_tripdata_2023-01.parquet", None, None, None, float("nan"), None, None, None, 5.0, None, None),
        trip_row("yellow_tripdata_2023-02.parquet", "2023-02-01 08:00:00", "2023-02-01 08:05:00", 1, 0.0, 161, 21, 2, 120.0, 0.0, 121.0, "  Árbol  "),
        trip_row("yellow_tripdata_2023-02.parquet", "2023-02-01 08:00:00", "2023-02-01 08:05:00", 1, 0.0, 161, 21, 2, 120.0, 0.0, 121.0, "árbol"),
        trip_row("yellow_tripdata_2023-03.parquet", "2023-03-01 08:00:00", "2023-03-01 08:05:00", 1, 1.0, 7, 8, 1, 5.0, 1.0, 7.0, ""),
    ]
    return make_trips(spark, base)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_duplicate_groups_match_brute_force(spark):
    rows = _odd_rows(spark)
    brute = Counter(_key(r) for r in rows.collect())
    expected = sorted(((k, c) for k, c in brute.items() if c > 1), key=repr)
    got = profiling.duplicate_trip_rows(rows).collect()
    assert sorted(((_key(tuple(r)[:-1]), r["copies"]) for r in got), key=repr) == expected
    # Repeated hashes too many to broadcast are joined by a shuffle, with the same result.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = profiling.duplicate_trip_rows(rows).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(((_key(tuple(r)[:-1]), r["copies"]) for r in got), key=repr) == expected


def test_sample_is_exact_size_repeatable_and_without_replacement(spark):
    rows = _odd_rows(spark)
    s1 = profiling.sample_per_file(rows, n=2, seed=7).collect()
    s2 = profiling.sample_per_file(rows, n=2, seed=7).collect()
    per_file = Counter(r["source_file"] for r in s1)
    assert per_file == {"yellow_tripdata_2023-01.parquet": 2, "yellow_tripdata_2023-02.parquet": 2, "yellow_tripdata_2023-03.parquet": 1}
    assert sorted(map(_key, s1), key=repr) == sorted(map(_key, s2), key=repr)
    have = Counter(_key(r) for r in rows.collect())
    drawn = Counter(_key(r) for r in s1)
    assert all(drawn[k] <= have[k] for k in drawn)


def test_sample_large_file_takes_exactly_n(spark):
    rows = spark.range(5000).select(
        F.lit("yellow_tripdata_2023-01.parquet").alias("source_file"), F.col("id").alias("v")
    )
    got = profiling.sample_per_file(rows, n=7, seed=42).collect()
    assert len(got) == 7 and len({r["v"] for r in got}) == 7


def test_non_null_profile_counts_nan_as_missing(spark):
    rows = _odd_rows(spark)
    prof = {r["column_name"]: r["non_missing"] for r in profiling.non_null_profile(rows).collect()}
    assert prof["trip_distance"] == 6
    assert prof["note"] == 3
    assert prof["source_file"] == 8
    by_file = {(r["source_file"], r["column_name"]) for r in profiling.non_null_profile_by_file(rows).collect()}
    assert ("yellow_tripdata_2023-01.parquet", "note") not in by_file
    assert ("yellow_tripdata_2023-03.parquet", "note") in by_file


def test_approx_distinct_profile_within_ten_percent(spark):
    rows = spark.range(20000).select(
        (F.col("id") % 3000).alias("a"), F.when(F.col("id") % 2 == 0, F.lit(float("nan"))).otherwise(F.col("id") * 1.0).alias("b")
    )
    prof = {r["column_name"]: r for r in profiling.approx_distinct_profile(rows).collect()}
    assert prof["a"]["non_null"] == 20000
    assert abs(prof["a"]["approx_distinct"] - 3000) <= 300
    assert abs(prof["b"]["approx_distinct"] - 10001) <= 1000


def test_daily_quantiles_within_rank_tolerance(spark):
    rows = [
        trip_row("yellow_tripdata_2023-01.parquet", "2023-01-01 08:00:00", f"2023-01-01 08:{m:02d}:00", 1, 1.0, 1, 2, 1, float(f), 1.0, float(f) + 2)
        for f, m in zip(range(1, 401), [1 + i % 58 for i in range(400)])
    ]
    silver = to_silver(bronze_from_rows(make_trips(spark, rows)))
    r = gold.approx_trip_quantiles_daily(silver, 2023).first()
    fares = sorted(float(f) for f in range(1, 401))
    for p, got in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"])):
        target = math.ceil(p * len(fares))
        ranks = [i + 1 for i, v in enumerate(fares) if v == got]
        assert any(abs(k - target) <= 0.01 * len(fares) for k in ranks)
    assert r["trips"] == 400


def test_distinct_zones_daily(spark):
    rows = [
        trip_row("yellow_tripdata_2023-01.parquet", "2023-01-01 08:00:00", "2023-01-01 08:10:00", 1, 1.0, z % 50 + 1, z % 7 + 1, 1, 5.0, 1.0, 7.0)
        for z in range(300)
    ]
    silver = to_silver(bronze_from_rows(make_trips(spark, rows)))
    r = gold.approx_distinct_zones_daily(silver, 2023).first()
    assert r["trips"] == 300
    assert abs(r["pickup_zones"] - 50) <= 5 and abs(r["dropoff_zones"] - 7) <= 0.7
