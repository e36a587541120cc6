"""Silver derivations and the daily mart on the hand-computed edge-case trips."""

from __future__ import annotations

import math
from datetime import date

from trip_rows import EDGE_TRIPS
from pyspark.sql import functions as F

from fareline.functions.rules import RULE_NAMES
from fareline.operators import gold, quality, serving
from fareline.operators.bronze import bronze_from_rows, ingest_counts, rows_per_period
from fareline.operators.silver import invalid_trip_audit, to_silver

EXPECTED_MART = {
    date(2008, 12, 31): (1, 13.0, 12.0, 0.0, 3.0, 15.0, 0.0, 100.0),
    date(2023, 1, 1): (3, 135.0, 43.33, 1.0, 2.0, 13.44, 33.33, 33.33),
    date(2023, 2, 1): (1, 0.0, 0.0, -1.0, 1.0, 0.02, 0.0, 0.0),
    date(2023, 3, 12): (2, 74.0, 30.0, 6.0, 5.0, 80.0, 100.0, 0.0),
    date(2023, 4, 1): (2, 4.01, 1.01, None, 1.0, 6.0, 100.0, 0.0),
}


def _silver(edge_rows):
    return to_silver(bronze_from_rows(edge_rows))


def _mart_dict(df):
    return {r["pickup_date"]: tuple(r)[1:] for r in df.collect()}


def test_durations_and_validity_per_row(edge_rows):
    silver = _silver(edge_rows).collect()
    assert len(silver) == 20
    assert sum(r["is_valid_trip"] for r in silver) == 9
    got = sorted(((r["trip_duration_minutes"], r["is_valid_trip"]) for r in silver), key=repr)
    expected = sorted(((e[11], e[12]) for e in EDGE_TRIPS), key=repr)
    assert got == expected


def test_valid_flag_is_never_null(edge_rows):
    assert _silver(edge_rows).where(F.col("is_valid_trip").isNull()).count() == 0


def test_all_years_mart(edge_rows):
    assert _mart_dict(gold.daily_revenue(_silver(edge_rows))) == EXPECTED_MART


def test_year_mart_drops_misdated_dates(edge_rows):
    expected = {d: v for d, v in EXPECTED_MART.items() if d.year == 2023}
    assert _mart_dict(gold.daily_revenue_for_year(_silver(edge_rows), 2023)) == expected


def test_variant_diff_is_the_dropped_dates(edge_rows):
    rows = gold.gold_variant_diff(_silver(edge_rows), 2023).collect()
    assert [(r["pickup_date"], r["total_trips"], r["total_revenue"]) for r in rows] == [(date(2008, 12, 31), 1, 13.0)]


def test_quality_report(edge_rows):
    r = quality.quality_report(_silver(edge_rows)).first()
    assert tuple(r) == (20, 9, 11, 55.0)


def test_quality_report_on_empty_input(edge_rows):
    r = quality.quality_report(_silver(edge_rows.limit(0))).first()
    assert tuple(r) == (0, 0, 0, 0.0)


def test_rule_failures_and_audit_agree(edge_rows):
    silver = _silver(edge_rows)
    counts = {r["rule"]: r["failing_rows"] for r in quality.rule_failure_counts(silver).collect()}
    assert list(counts) == RULE_NAMES or set(counts) == set(RULE_NAMES)
    # A NULL time also fails dropoff_after_pickup.
    assert counts["pickup_not_null"] == 1 and counts["dropoff_not_null"] == 1
    assert counts["dropoff_after_pickup"] == 4
    audit = invalid_trip_audit(silver).collect()
    assert len(audit) == 11
    for r in audit:
        assert r["failed_rules"], r
        assert r["failed_rules"] == [n for n in RULE_NAMES if n in r["failed_rules"]]
    failed = [x for r in audit for x in r["failed_rules"]]
    assert {n: failed.count(n) for n in RULE_NAMES} == counts


def test_rows_per_period_and_ingest_counts(edge_rows):
    bronze = bronze_from_rows(edge_rows)
    assert [tuple(r) for r in rows_per_period(bronze).collect()] == [("2023", "01", 7), ("2023", "02", 9), ("2023", "03", 4)]
    counts = {r["source_file"]: r["row_count"] for r in ingest_counts(bronze).collect()}
    assert counts[None] == 20 and counts["yellow_tripdata_2023-02.parquet"] == 9


def test_ingest_counts_total_row_on_empty_input(edge_rows):
    rows = ingest_counts(bronze_from_rows(edge_rows.limit(0))).collect()
    assert [tuple(r) for r in rows] == [(None, 0)]


def test_headline_kpis_are_unweighted(edge_rows):
    mart = gold.daily_revenue_for_year(_silver(edge_rows), 2023)
    r = serving.headline_kpis(mart).first()
    assert r["total_revenue"] == 213.01
    assert r["total_trips"] == 8
    assert math.isclose(r["avg_fare"], 18.585, abs_tol=1e-12)
    assert math.isclose(r["avg_trip_distance"], 2.25, abs_tol=1e-12)


def test_headline_kpis_empty_mart_gives_no_row(edge_rows):
    mart = gold.daily_revenue_for_year(_silver(edge_rows.limit(0)), 2023)
    assert serving.headline_kpis(mart).count() == 0


def test_payment_share_series_and_revenue_series(edge_rows):
    mart = gold.daily_revenue_for_year(_silver(edge_rows), 2023)
    long = serving.payment_share_series(mart).collect()
    assert len(long) == 8
    assert {r["Metodo_Pago"] for r in long} == {"Tarjeta", "Efectivo"}
    jan = {r["Metodo_Pago"]: r["Porcentaje"] for r in long if r["pickup_date"] == date(2023, 1, 1)}
    assert jan == {"Tarjeta": 33.33, "Efectivo": 33.33}
    series = serving.revenue_series(mart)
    assert dict(series.dtypes)["pickup_date"] == "timestamp_ntz"


def test_payment_mix_matches_mart_shares(edge_rows):
    silver = _silver(edge_rows)
    mix = {(r["pickup_date"], r["payment_type"]): r["share_pct"] for r in gold.payment_mix_daily(silver).collect()}
    mart = _mart_dict(gold.daily_revenue_for_year(silver, 2023))
    for d, v in mart.items():
        assert mix.get((d, 1.0), 0.0) == v[6]
        assert mix.get((d, 2.0), 0.0) == v[7]
    assert mix[(date(2023, 2, 1), None)] == 100.0


def test_latest_first_and_earliest(edge_rows):
    mart = gold.daily_revenue(_silver(edge_rows))
    dates = [r["pickup_date"] for r in serving.latest_first(mart).collect()]
    assert dates == sorted(EXPECTED_MART, reverse=True)
    first2 = [r["pickup_date"] for r in serving.earliest(mart, 2).collect()]
    assert first2 == [date(2008, 12, 31), date(2023, 1, 1)]


def test_mart_data_tests_pass_and_fail(spark, edge_rows):
    mart = gold.daily_revenue_for_year(_silver(edge_rows), 2023)
    assert all(r["passed"] for r in quality.mart_data_tests(mart).collect())
    # One repeated date and one row with NULL date and NULL trips.
    bad = mart.unionByName(mart.limit(1)).unionByName(
        spark.createDataFrame([(None, None) + (0.0,) * 7], gold.MART_SCHEMA)
    )
    got = {(r["test"], r["column_name"]): r["failures"] for r in quality.mart_data_tests(bad).collect()}
    assert got == {("unique", "pickup_date"): 1, ("not_null", "pickup_date"): 1, ("not_null", "total_trips"): 1}


def test_nan_distance_passes_rules_and_propagates(spark, edge_rows):
    from trip_rows import make_trips, trip_row

    extra = make_trips(
        spark,
        [trip_row("yellow_tripdata_2023-01.parquet", "2023-01-05 08:00:00", "2023-01-05 08:10:00", 1, float("nan"), 1, 2, 1, 10.0, 1.0, 12.0)],
    )
    mart = _mart_dict(gold.daily_revenue_for_year(_silver(edge_rows.unionByName(extra)), 2023))
    row = mart[date(2023, 1, 5)]
    assert row[0] == 1 and math.isnan(row[4]) and row[2] == 10.0


def test_lineage_columns_and_period_slice(edge_rows):
    from fareline.operators.bronze import lineage_columns, period_slice

    bronze = bronze_from_rows(edge_rows, run_id="r")
    assert lineage_columns(bronze).columns == ["source_file", "ingestion_timestamp", "service_type", "year", "month", "batch_id"]
    assert period_slice(bronze, "2023", "02").count() == 9
    assert period_slice(bronze, "2023", "2").count() == 0


def test_preview_and_key_checks(spark, edge_rows):
    mart = gold.daily_revenue(_silver(edge_rows))
    first = serving.preview(mart, 2, ["pickup_date"]).collect()
    assert [r["pickup_date"] for r in first] == [date(2008, 12, 31), date(2023, 1, 1)]
    assert serving.preview(mart).count() == 5
    doubled = mart.unionByName(mart.limit(1))
    assert quality.check_unique(doubled, ["pickup_date"]).count() == 1
    assert quality.check_unique(mart, ["pickup_date"]).count() == 0
    with_null = mart.unionByName(spark.createDataFrame([(None, None) + (0.0,) * 7], gold.MART_SCHEMA))
    assert quality.check_not_null(with_null, "pickup_date").count() == 1
    assert quality.check_not_null(mart, "total_trips").count() == 0


def test_durations_and_dates_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from fareline.operators.silver import trip_duration_minutes

        df = spark.sql(
            "SELECT timestamp_ntz'2023-03-12 01:50:00' AS pickup_datetime, "
            "timestamp_ntz'2023-03-12 03:10:00' AS dropoff_datetime"
        )
        r = df.select(trip_duration_minutes().alias("m"), F.to_date("pickup_datetime").alias("d")).first()
        assert r["m"] == 80.0 and r["d"] == date(2023, 3, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
