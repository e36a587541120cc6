"""Exact rounding, glob matching and batch ids against brute-force Python."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.functions.exact import exact_mean, exact_sum, share_pct
from fareline.functions.names import batch_uuid, landing_name, matches_glob

cents = st.integers(min_value=-10**8, max_value=10**8)


def _half_away(x: Decimal) -> float:
    q = abs(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q if x >= 0 else -q)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40))
def test_exact_mean_and_sum_match_decimal_arithmetic(spark, values):
    xs = [v / 100 for v in values]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    r = df.agg(exact_mean("x").alias("m"), exact_sum("x").alias("s")).first()
    exact = [Decimal(v) / 100 for v in values]
    assert r["m"] == _half_away(sum(exact) / len(exact))
    assert r["s"] == _half_away(sum(exact))


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=5000), st.integers(min_value=1, max_value=5000))
def test_share_pct_matches_decimal_arithmetic(spark, k, extra):
    n = k + extra
    r = spark.range(1).select(share_pct(F.lit(k), F.lit(n)).alias("p")).first()
    assert r["p"] == _half_away(Decimal(100 * k) / n)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1.00,), (1.01,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] == 1.01
    neg = spark.createDataFrame([(-1.00,), (-1.01,)], "x double")
    assert neg.agg(exact_mean("x")).first()[0] == -1.01


def test_mean_of_no_values_is_null_and_nan_propagates(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] is None
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    got = nan.agg(exact_mean("x"), exact_sum("x")).first()
    assert got[0] != got[0] and got[1] != got[1]


def test_matches_glob_in_spark(spark):
    names = [
        ("yellow_tripdata_2023-01.parquet", True),
        ("yellow_tripdata_2023-07.parquet.part", False),
        ("Yellow_tripdata_2023-08.parquet", False),
        ("yellow_tripdata_2023-09.PARQUET", False),
        ("yellow_tripdata_2022-12.parquet", False),
        ("green_tripdata_2023-01.parquet", False),
        ("yellowXtripdata_2023-01.parquet", False),
        ("yellow_tripdata_2023-.parquet", True),
    ]
    df = spark.createDataFrame(names, "name string, want boolean")
    got = df.select("want", matches_glob("name").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


def test_batch_uuid_layout_and_per_file_identity(spark):
    df = spark.createDataFrame([("a.parquet",), ("a.parquet",), ("b.parquet",)], "f string")
    ids = [r[0] for r in df.select(batch_uuid("run1", "f")).collect()]
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)
    assert ids[0] == ids[1] != ids[2]


def test_large_values_leave_sums_and_means_exact(spark):
    df = spark.createDataFrame([(1e12,), (0.1,), (0.2,), (0.005,)], "x double")
    r = df.agg(exact_mean("x").alias("m"), exact_sum("x").alias("s")).first()
    assert r["s"] == 1000000000000.31
    assert r["m"] == 250000000000.08


def test_distinct_counts_take_empty_strings_as_a_value(spark):
    from fareline.functions.sketch import approx_distinct

    df = spark.createDataFrame([("",), ("N",), ("Y",), (None,)], "flag string")
    assert df.agg(approx_distinct(df, "flag").alias("n")).first()["n"] == 3


@settings(max_examples=25, deadline=None)
@given(cents, cents.filter(lambda v: v != 0))
def test_round_quotient_matches_decimal_arithmetic(spark, a, b):
    from fareline.functions.exact import round_quotient

    row = spark.range(1).select(
        round_quotient(F.lit(a).cast("decimal(38,0)"), F.lit(b).cast("decimal(38,0)"), factor=100).alias("q")
    ).first()
    assert row["q"] == _half_away(Decimal(100 * a) / Decimal(b))


def test_landing_names_need_no_pattern_per_row(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/yellow_tripdata_2023-01.parquet")
    spark.range(3).write.parquet(f"{scratch}/other")
    parts = spark.read.parquet(f"{scratch}/yellow_tripdata_2023-01.parquet").select(landing_name().alias("name"))
    assert {r["name"] for r in parts.collect()} == {"yellow_tripdata_2023-01.parquet"}
    assert "regexp" not in parts._jdf.queryExecution().toString()
    files = spark.read.parquet(f"{scratch}/other").select(landing_name().alias("name"), "_metadata.file_name").collect()
    assert files and all(r["name"] == r["file_name"] for r in files)
