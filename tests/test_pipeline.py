"""Layer writes, full and incremental jobs, reloads, merges and streams."""

from __future__ import annotations

import os
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from trip_rows import make_trips, trip_row
from pyspark.sql import functions as F

from fareline.__main__ import main
from fareline.operators import gold
from fareline.operators.bronze import bronze_from_rows
from fareline.operators.changes import mart_changes
from fareline.operators.quality import DataTestFailure, raise_on_failures
from fareline.operators.silver import to_silver
from fareline.plans import pipeline
from fareline.sources import layers, releases
from fareline.sources.jdbc import MissingTable, export_jdbc
from fareline.sources.landing import discover_paths, landing_groups, list_landing
from fareline.streaming import trips as streams


def _multiset(df, drop=("ingestion_timestamp", "batch_id")):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_partitioned_round_trip_keeps_string_months(spark, edge_rows, scratch):
    bronze, counts = pipeline.build_bronze(spark, edge_rows, f"{scratch}/bronze", at=datetime(2023, 5, 1))
    silver, report = pipeline.build_silver(spark, bronze, f"{scratch}/silver")
    assert report.total() == {"total_rows": 20, "valid_rows": 9, "invalid_rows": 11}
    assert sorted(os.listdir(f"{scratch}/silver/year=2023")) == ["month=01", "month=02", "month=03"]
    assert dict(silver.dtypes)["month"] == "string"
    assert {r["month"] for r in silver.select("month").distinct().collect()} == {"01", "02", "03"}
    assert _multiset(silver) == _multiset(to_silver(bronze_from_rows(edge_rows, at=datetime(2023, 5, 1))))
    assert {r["source_file"]: r["row_count"] for r in counts.collect()}[None] == 20


def test_rerun_replaces_layers(spark, edge_rows, scratch):
    for _ in range(2):
        bronze, _ = pipeline.build_bronze(spark, edge_rows, f"{scratch}/bronze")
        silver, _ = pipeline.build_silver(spark, bronze, f"{scratch}/silver")
    assert bronze.count() == 20 and silver.count() == 20


def test_failed_data_test_raises(spark, edge_rows):
    mart = gold.daily_revenue_for_year(to_silver(bronze_from_rows(edge_rows)), 2023)
    from fareline.operators.quality import mart_data_tests

    with pytest.raises(DataTestFailure):
        raise_on_failures(mart_data_tests(mart.unionByName(mart)))


def test_overwriting_the_input_is_rejected(spark, edge_rows, scratch):
    edge_rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    with pytest.raises(layers.SamePathError):
        pipeline.build_bronze(spark, rows, f"{scratch}/rows")


def test_served_mart_missing_is_empty_and_export_fails(spark):
    df = layers.load_mart(spark, "no_such_mart", gold.MART_SCHEMA)
    assert df.count() == 0 and df.columns == gold.MART_COLUMNS
    with pytest.raises(MissingTable):
        export_jdbc(spark, "no_such_mart", "jdbc:none://nowhere", "t", {})


def test_materialized_mart_is_a_named_table(spark, edge_rows, scratch):
    mart = gold.daily_revenue_for_year(to_silver(bronze_from_rows(edge_rows)), 2023)
    pipeline.materialize_mart(spark, mart, f"{scratch}/gold", "test_mart")
    pipeline.materialize_mart(spark, mart, f"{scratch}/gold", "test_mart")
    served = layers.load_mart(spark, "test_mart", gold.MART_SCHEMA)
    assert served.count() == 4 and served.is_cached
    served.unpersist()


def test_incremental_append_is_exactly_once_across_stops(spark, edge_rows, scratch):
    bronze_path, ledger = f"{scratch}/bronze", f"{scratch}/ledger"
    first = pipeline.append_new_files(spark, edge_rows, bronze_path, ledger, files=["yellow_tripdata_2023-01.parquet"])
    assert first == ["yellow_tripdata_2023-01.parquet"]
    cols = bronze_from_rows(edge_rows).columns
    before = {r["batch_id"] for r in pipeline.read_incremental_bronze(spark, bronze_path, cols).collect()}
    # A run that recorded its start for February and stopped before writing.
    pipeline._record(spark, ledger, "yellow_tripdata_2023-02.parquet", "feb-batch", datetime(2023, 6, 1), "started")
    assert pipeline.append_new_files(spark, edge_rows, bronze_path, ledger, stop_after=1) == ["yellow_tripdata_2023-02.parquet"]
    assert pipeline.append_new_files(spark, edge_rows, bronze_path, ledger) == ["yellow_tripdata_2023-03.parquet"]
    assert pipeline.append_new_files(spark, edge_rows, bronze_path, ledger) == []
    final = pipeline.read_incremental_bronze(spark, bronze_path, cols)
    assert final.count() == 20
    ids = {r["source_file"]: r["batch_id"] for r in final.select("source_file", "batch_id").distinct().collect()}
    assert len(ids) == 3 and ids["yellow_tripdata_2023-02.parquet"] == "feb-batch"
    assert ids["yellow_tripdata_2023-01.parquet"] in before
    assert _multiset(final) == _multiset(bronze_from_rows(edge_rows))


def test_new_period_refresh_writes_only_new_partitions(spark, edge_rows, scratch):
    bronze_path, ledger, silver_path = f"{scratch}/bronze", f"{scratch}/ledger", f"{scratch}/silver"
    cols = bronze_from_rows(edge_rows).columns
    pipeline.append_new_files(spark, edge_rows, bronze_path, ledger, files=["yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-02.parquet"])
    assert pipeline.refresh_new_periods(spark, pipeline.read_incremental_bronze(spark, bronze_path, cols), silver_path) == [("2023", "01"), ("2023", "02")]
    jan_files = sorted(os.listdir(f"{silver_path}/year=2023/month=01"))
    pipeline.append_new_files(spark, edge_rows, bronze_path, ledger)
    bronze = pipeline.read_incremental_bronze(spark, bronze_path, cols)
    assert pipeline.refresh_new_periods(spark, bronze, silver_path) == [("2023", "03")]
    assert pipeline.refresh_new_periods(spark, bronze, silver_path) == []
    assert sorted(os.listdir(f"{silver_path}/year=2023/month=01")) == jan_files
    assert pipeline.read_silver(spark, silver_path).count() == 20


def test_reload_replaces_only_its_partition(spark, edge_rows, scratch):
    bronze, _ = pipeline.build_bronze(spark, edge_rows, f"{scratch}/bronze")
    pipeline.build_silver(spark, bronze, f"{scratch}/silver")
    jan = sorted(os.listdir(f"{scratch}/silver/year=2023/month=01"))
    final = pipeline.reload_file_period(spark, edge_rows, f"{scratch}/silver", "yellow_tripdata_2023-02.parquet")
    assert sorted(os.listdir(f"{scratch}/silver/year=2023/month=01")) == jan
    assert final.count() == 20
    assert _multiset(final) == _multiset(to_silver(bronze_from_rows(edge_rows)))


def test_merge_recomputes_touched_dates_only(spark, edge_rows, scratch):
    silver = to_silver(bronze_from_rows(edge_rows))
    first = silver.where(F.col("source_file") != "yellow_tripdata_2023-03.parquet")
    new = silver.where(F.col("source_file") == "yellow_tripdata_2023-03.parquet")
    before = gold.daily_revenue_for_year(first, 2023)
    merged = pipeline.merge_daily_revenue(spark, before, silver, new, f"{scratch}/v2", 2023, "merge_test_mart")
    assert sorted(merged.collect()) == sorted(gold.daily_revenue_for_year(silver, 2023).collect())
    changes = {r["pickup_date"]: r["change_type"] for r in mart_changes(before, merged).collect()}
    assert changes == {date(2023, 3, 12): "added", date(2023, 4, 1): "added"}


def test_streams_restart_without_loss_or_repeats(spark, edge_rows, scratch):
    src = f"{scratch}/arriving"
    edge_rows.where(F.col("source_file") == "yellow_tripdata_2023-01.parquet").repartition(2).write.parquet(src)

    def run(start):
        return start(streams.trip_stream(spark, src, edge_rows.schema, max_files_per_trigger=1)).awaitTermination()

    starts = {
        "bronze": lambda rows: streams.start_bronze_stream(rows, f"{scratch}/b", f"{scratch}/cb"),
        "quarantine": lambda rows: streams.start_quarantine_stream(rows, f"{scratch}/q", f"{scratch}/cq"),
        "counts": lambda rows: streams.start_quality_counts_stream(rows, f"{scratch}/n", f"{scratch}/cn"),
        "mart": lambda rows: streams.start_daily_revenue_stream(rows, f"{scratch}/m", f"{scratch}/cm"),
    }
    for s in starts.values():
        run(s)
        run(s)
    edge_rows.where(F.col("source_file") != "yellow_tripdata_2023-01.parquet").repartition(3).write.mode("append").parquet(src)
    for s in starts.values():
        run(s)
        run(s)
    assert spark.read.parquet(f"{scratch}/b").count() == 20
    batch_ids = spark.read.parquet(f"{scratch}/b").groupBy("source_file").agg(F.count_distinct("batch_id").alias("n")).collect()
    assert all(r["n"] == 1 for r in batch_ids)
    assert spark.read.parquet(f"{scratch}/q").count() == 11
    counts = {r["source_file"]: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/n").collect()}
    assert counts["yellow_tripdata_2023-02.parquet"] == (9, 1, 8, 88.89)
    mart = sorted(spark.read.parquet(f"{scratch}/m").collect())
    assert mart == sorted(gold.daily_revenue_for_year(to_silver(bronze_from_rows(edge_rows)), 2023).collect())


def test_rows_of_other_files_never_enter_bronze(spark, scratch):
    rows = make_trips(spark, [
        trip_row("yellow_tripdata_2022-12.parquet", "2022-12-31 08:00:00", "2022-12-31 08:10:00", 1, 1.0, 1, 2, 1, 5.0, 1.0, 7.0),
        trip_row("yellow_tripdata_2023-01.parquet", "2022-12-31 23:00:00", "2022-12-31 23:10:00", 1, 1.0, 1, 2, 1, 5.0, 1.0, 7.0),
    ])
    bronze, _ = pipeline.build_bronze(spark, rows, f"{scratch}/bronze")
    assert [r["source_file"] for r in bronze.collect()] == ["yellow_tripdata_2023-01.parquet"]


def test_incremental_append_writes_all_new_files_in_one_job(spark, edge_rows, scratch):
    bronze_path, ledger = f"{scratch}/bronze", f"{scratch}/ledger"
    loaded = pipeline.append_new_files(spark, edge_rows, bronze_path, ledger)
    assert loaded == [f"yellow_tripdata_2023-0{m}.parquet" for m in (1, 2, 3)]
    assert pipeline.append_new_files(spark, edge_rows, bronze_path, ledger) == []
    cols = bronze_from_rows(edge_rows).columns
    final = pipeline.read_incremental_bronze(spark, bronze_path, cols)
    assert _multiset(final) == _multiset(bronze_from_rows(edge_rows))
    assert final.select("source_file", "batch_id").distinct().count() == 3
    assert final.select("ingestion_timestamp").distinct().count() == 1


# Column types of the edge-case trips in three drifted monthly files.
DRIFTED_TYPES = {
    "01": {"PULocationID": "bigint", "DOLocationID": "bigint", "passenger_count": "double", "extra": "double"},
    "02": {"PULocationID": "int", "DOLocationID": "int", "passenger_count": "bigint", "Extra": "float"},
    "03": {"PULocationID": "int", "DOLocationID": "int", "passenger_count": "bigint", "Extra": "float", "note": "string"},
}


def _write_monthly_files(spark, edge_rows, landing_dir):
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for month, types in DRIFTED_TYPES.items():
        name = f"yellow_tripdata_2023-{month}.parquet"
        cols = []
        for c in edge_rows.columns:
            if c in ("source_file", "note", "extra"):
                continue
            cols.append(F.col(c).cast(types[c]).alias(c) if c in types else F.col(c))
        extra_name = "extra" if "extra" in types else "Extra"
        cols.append(F.col("extra").cast(types[extra_name]).alias(extra_name))
        if "note" in types:
            cols.append(F.col("note"))
        staging = f"{landing_dir}/_staging/{month}"
        edge_rows.where(F.col("source_file") == name).select(*cols).coalesce(1).write.parquet(staging)
        path = jvm.org.apache.hadoop.fs.Path(staging)
        fs = path.getFileSystem(conf)
        part = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")][0]
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{landing_dir}/{name}"))


def test_landing_command_writes_layers_and_reports_rows(spark, edge_rows, scratch, capsys):
    _write_monthly_files(spark, edge_rows, f"{scratch}/landing")
    assert main(["load_landing", f"{scratch}/landing", f"{scratch}/out"], spark=spark) == 0
    lines = capsys.readouterr().out.splitlines()
    assert "yellow_tripdata_2023-01.parquet: 7 rows, 3 invalid" in lines
    assert "total: 20 rows, 9 valid, 11 invalid" in lines
    assert releases.current(spark, f"{scratch}/out", pipeline.MART_TABLE).count() == 4
    assert {p.name for p in Path(f"{scratch}/out/silver").glob("*/year=2023/*")} == {"month=01", "month=02", "month=03"}


def test_a_file_with_a_schema_of_its_own_has_constant_lineage(spark, edge_rows, scratch):
    _write_monthly_files(spark, edge_rows, f"{scratch}/landing")
    paths = discover_paths(list_landing(spark, f"{scratch}/landing"))
    groups = landing_groups(spark, paths)
    assert [g.select("source_file", "year", "month").distinct().collect() for g in groups] == [
        [(f"yellow_tripdata_2023-{m}.parquet", "2023", m)] for m in ("01", "02", "03")
    ]
    assert not any("regexp_extract" in g._jdf.queryExecution().optimizedPlan().toString() for g in groups)


def test_files_that_share_a_schema_keep_their_names(spark, edge_rows, scratch):
    names = [f"yellow_tripdata_2023-{m}.parquet" for m in ("01", "02")]
    for name in names:
        edge_rows.where(F.col("source_file") == name).drop("source_file").write.parquet(f"{scratch}/landing/{name}")
    paths = [f"{scratch}/landing/{name}" for name in names]
    (group,) = landing_groups(spark, paths)
    assert not re.search(r"regexp_extract\([^,]*file_path", group._jdf.queryExecution().optimizedPlan().toString())
    bronze = pipeline.ingest_landing_files(spark, paths, f"{scratch}/bronze")
    assert sorted(bronze.groupBy("source_file", "month").count().collect()) == [(names[0], "01", 7), (names[1], "02", 9)]


def test_sql_over_the_staging_view_becomes_a_table(spark, edge_rows, scratch):
    layers.staging_view(to_silver(bronze_from_rows(edge_rows)), "stg_trips_test")
    sql = "SELECT pickup_date, count(*) AS trips FROM stg_trips_test WHERE is_valid_trip GROUP BY pickup_date"
    table = layers.materialize_sql(spark, sql, "trips_by_date_test", f"{scratch}/t")
    assert dict((r["pickup_date"], r["trips"]) for r in table.collect())[date(2023, 1, 1)] == 3
    assert spark.catalog.tableExists("trips_by_date_test")


def test_append_keeps_the_tables_spelling(spark, scratch):
    layers.append_evolving(spark.createDataFrame([(1, 1.25)], "id int, airport_fee double"), f"{scratch}/t")
    layers.append_evolving(spark.createDataFrame([(2, 0.0, "x")], "id int, Airport_fee double, note string"), f"{scratch}/t")
    table = spark.read.option("mergeSchema", "true").parquet(f"{scratch}/t")
    assert sorted(table.columns) == ["airport_fee", "id", "note"]
    assert sorted((r["id"], r["airport_fee"], r["note"]) for r in table.collect()) == [(1, 1.25, None), (2, 0.0, "x")]


def test_rerun_changes_only_lineage_and_partitioning_changes_nothing(spark, edge_rows, scratch):
    first, _ = pipeline.build_bronze(spark, edge_rows, f"{scratch}/b1")
    second, _ = pipeline.build_bronze(spark, edge_rows, f"{scratch}/b2")
    assert _multiset(first) == _multiset(second)
    assert {r[0] for r in first.select("batch_id").distinct().collect()}.isdisjoint(
        {r[0] for r in second.select("batch_id").distinct().collect()}
    )
    base = sorted(gold.daily_revenue(to_silver(bronze_from_rows(edge_rows))).collect())
    for n in (1, 3, 7):
        spread = edge_rows.repartition(n)
        assert sorted(gold.daily_revenue(to_silver(bronze_from_rows(spread))).collect()) == base


def test_reload_keeps_other_files_of_the_same_period(spark, edge_rows, scratch):
    # A second in-scope file of the February period, made up for the test.
    extra_name = "yellow_tripdata_2023-x_2023-02.parquet"
    other = edge_rows.where(F.col("source_file") == "yellow_tripdata_2023-02.parquet").limit(2).withColumn(
        "source_file", F.lit(extra_name)
    )
    rows = edge_rows.unionByName(other)
    bronze, _ = pipeline.build_bronze(spark, rows, f"{scratch}/bronze")
    assert bronze.where(F.col("source_file") == extra_name).select("month").distinct().collect()[0][0] == "02"
    pipeline.build_silver(spark, bronze, f"{scratch}/silver")
    final = pipeline.reload_file_period(spark, rows, f"{scratch}/silver", "yellow_tripdata_2023-02.parquet")
    assert final.count() == 22
    assert final.where(F.col("source_file") == extra_name).count() == 2


def test_upsert_and_change_report_treat_null_and_nan_as_equal(spark):
    from fareline.operators.changes import upsert

    schema = "pickup_date date, total_trips bigint, total_revenue double, avg_tip double"
    before = spark.createDataFrame(
        [(date(2023, 1, 1), 3, 10.0, None), (date(2023, 1, 2), 1, float("nan"), 1.0), (date(2023, 1, 3), 2, 5.0, 1.0)],
        schema,
    )
    updates = spark.createDataFrame([(date(2023, 1, 3), 4, 9.0, 1.0), (date(2023, 1, 4), 1, 2.0, None)], schema)
    after = upsert(before, updates, ["pickup_date"])
    assert sorted((r["pickup_date"].day, r["total_trips"]) for r in after.collect()) == [(1, 3), (2, 1), (3, 4), (4, 1)]
    changes = {r["pickup_date"].day: r["change_type"] for r in mart_changes(before, after).collect()}
    assert changes == {3: "changed", 4: "added"}
    removed = {r["pickup_date"].day: r["change_type"] for r in mart_changes(after, before).collect()}
    assert removed == {3: "changed", 4: "removed"}
