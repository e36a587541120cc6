"""Library queries against their reference SQL in DuckDB, and plan checks."""

from __future__ import annotations

import math
import re

import duckdb
import pytest

from fareline.operators import bronze, gold, profiling, schema
from fareline.plans import jobs
ORDERED = {"mart_latest_first", "mart_top10", "column_presence", "column_mismatches", "rows_per_period"}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ("trip_records", "landing_files", "landing_columns"):
        # Loaded as tables: DuckDB filters NaN wrongly when it scans Parquet directly.
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_and_file_filters_reach_the_scan(spark, tables_dir):
    plan = _plan(gold.daily_revenue_for_year(jobs.silver_rows(spark, tables_dir), 2023))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in pushed
    assert "LessThan(tpep_pickup_datetime,2024-01-01T00:00)" in pushed
    assert "StringStartsWith(source_file,yellow_tripdata_2023-)" in pushed
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "note" not in read and "airport_fee" not in read
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mart_shuffles_once_with_partial_aggregation(spark, tables_dir):
    plan = _plan(gold.daily_revenue_for_year(jobs.silver_rows(spark, tables_dir), 2023))
    assert plan.count("Exchange (") == 1
    assert "partial_sum" in plan and "partial_count" in plan


def test_period_filter_prunes_silver_partitions(spark, edge_rows, scratch):
    from fareline.operators.silver import filter_file_period
    from fareline.plans import pipeline

    bronze, _ = pipeline.build_bronze(spark, edge_rows, f"{scratch}/bronze")
    silver, _ = pipeline.build_silver(spark, bronze, f"{scratch}/silver")
    plan = _plan(filter_file_period(silver, "2023", "02"))
    pruned = [line for line in plan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "year" in pruned and "month" in pruned
    assert filter_file_period(silver, "2023", "02").count() == 9


def test_duplicates_shuffle_hashes_and_broadcast_the_repeats(spark, tables_dir):
    from fareline.operators import profiling

    plan = _plan(profiling.duplicate_trip_rows(jobs.in_scope_rows(spark, tables_dir)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_sample_broadcasts_file_thresholds_and_ranks_candidates_only(spark, tables_dir):
    from fareline.operators import profiling

    plan = _plan(profiling.sample_per_file(jobs.in_scope_rows(spark, tables_dir), 5, 42))
    assert "SortMergeJoin" not in plan
    assert "/snapshots/" in plan and "Window" in plan


def test_silver_derivation_adds_no_shuffle(spark, tables_dir):
    plan = _plan(jobs.silver_rows(spark, tables_dir))
    assert "Exchange" not in plan


DATA_CASES = {
    "build_bronze": (jobs.build_bronze, bronze.BRONZE_DATA_SQL),
    "period_slice": (jobs.period_slice, bronze.PERIOD_SLICE_DATA_SQL),
    "build_silver": (jobs.build_silver, "silver"),
    "staging_valid_trips_2023": (jobs.staging_valid_trips_2023, "staging"),
    "lineage_summary": (jobs.lineage_summary, bronze.LINEAGE_SUMMARY_DATA_SQL),
}


@pytest.mark.parametrize("name", sorted(DATA_CASES))
def test_layer_rows_equal_reference_sql_except_run_lineage(spark, duck, tables_dir, name):
    from fareline.operators import silver

    job, sql = DATA_CASES[name]
    sql = {"silver": silver.SILVER_DATA_SQL, "staging": silver.STAGING_VALID_TRIPS_DATA_SQL}.get(sql, sql)
    df = job(spark, tables_dir)
    assert "batch_id" in df.columns
    df = df.drop("ingestion_timestamp", "batch_id")
    res = duck.execute(sql)
    assert [f.name for f in df.schema.fields] == [d[0] for d in res.description]
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert got == want


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = data_dir / "odd"
    if not (path / "trip_records.parquet").exists():
        pytest.skip("no odd tables beside the scale folders")
    return str(path)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in ("trip_records", "landing_files", "landing_columns"):
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    return con


ODD_CASES = [
    "daily_revenue_all_years", "gold_variant_diff", "payment_mix_daily", "quality_report_by_file",
    "rule_failure_counts", "invalid_trip_audit", "non_null_profile_by_file", "duplicate_trip_rows",
    "headline_kpis", "tip_rate_daily", "zone_daily_revenue",
]


def _nodes(plan: str, name: str) -> int:
    return sum(1 for line in plan.splitlines() if re.match(rf"^\(\d+\) {name}\b", line))


def test_distinct_profile_is_one_scan_and_one_exchange(spark, tables_dir):
    from fareline.operators import profiling

    plan = _plan(profiling.approx_distinct_profile(jobs.bronze_rows(spark, tables_dir)))
    assert _nodes(plan, "Scan parquet") == 1
    assert _nodes(plan, "Exchange") == 1


def test_payment_mix_window_runs_over_aggregated_rows(spark, tables_dir):
    plan = _plan(gold.payment_mix_daily(jobs.silver_rows(spark, tables_dir), 2023))
    assert _nodes(plan, "Scan parquet") == 1
    # One exchange for the (date, code) aggregate, one for the window over its output.
    assert _nodes(plan, "Exchange") == 2
    window_at = plan.index("Window (")
    aggregate_at = plan.index("HashAggregate (")
    assert window_at < aggregate_at
