"""Schema reports, landing checks, footer inventory and drifted-file loads."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareline.operators import schema
from fareline.sources import footers
from fareline.sources.landing import discover_paths, list_landing, load_landing_files

# The three drifted monthly files: (file month, column, Spark type).
DRIFTED = {
    "01": [("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
           ("passenger_count", "double"), ("payment_type", "bigint"), ("fare_amount", "double"), ("extra_fee", "double")],
    "02": [("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "int"), ("DOLocationID", "int"),
           ("passenger_count", "bigint"), ("payment_type", "bigint"), ("fare_amount", "double"), ("Extra_fee", "float")],
    "03": [("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "int"), ("DOLocationID", "int"),
           ("passenger_count", "bigint"), ("payment_type", "bigint"), ("fare_amount", "double"), ("Extra_fee", "float"),
           ("note", "string")],
}


def _inventory(spark):
    rows = [
        (f"yellow_tripdata_2023-{m}.parquet", i, c, t)
        for m, cols in DRIFTED.items()
        for i, (c, t) in enumerate(cols, 1)
    ]
    return spark.createDataFrame(rows, "file_name string, ordinal int, column_name string, physical_type string")


def test_drift_lists_changed_and_missing_columns(spark):
    drift = {r["column_name"]: (r["files_present"], r["types"]) for r in schema.schema_drift(_inventory(spark)).collect()}
    assert set(drift) == {"PULocationID", "DOLocationID", "passenger_count", "extra_fee", "Extra_fee", "note"}
    assert drift["PULocationID"] == (3, ["bigint", "int"])
    assert drift["note"] == (1, ["string"])
    detail = schema.drift_detail(_inventory(spark)).collect()
    assert len(detail) == 6 * 3
    assert {(r["file_name"], r["physical_type"]) for r in detail if r["column_name"] == "note"} == {
        ("yellow_tripdata_2023-01.parquet", None), ("yellow_tripdata_2023-02.parquet", None),
        ("yellow_tripdata_2023-03.parquet", "string")}


def test_merged_schema_and_widening(spark):
    merged = {r["column_name"]: r for r in schema.merged_schema(_inventory(spark)).collect()}
    assert "Extra_fee" not in merged and merged["extra_fee"]["files_present"] == 3
    assert merged["extra_fee"]["bronze_type"] == "double"
    assert merged["tpep_pickup_datetime"]["bronze_type"] == "timestamp_ntz"
    assert merged["note"]["first_file"] == "yellow_tripdata_2023-03.parquet"
    widened = schema.widening_report(_inventory(spark)).collect()
    assert len(widened) == 3 + 5 + 5


def test_raw_to_bronze_name_comparison(spark):
    raw = schema.names_frame(spark, [c for c, _ in DRIFTED["03"]])
    bronze = schema.names_frame(spark, ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "passenger_count",
                                        "payment_type", "fare_amount", "extra_fee", "note", "source_file"])
    sides = {r["side"]: r["column_names"] for r in schema.column_set_diff(raw, bronze).collect()}
    assert sides["solo_en_raw"] == ["Extra_fee"]
    assert sides["solo_en_bronze"] == ["extra_fee", "source_file"]
    presence = schema.column_presence(raw, bronze).collect()
    assert [r["estado"] for r in presence][:7] == ["común"] * 7
    assert [tuple(r) for r in schema.column_mismatches(raw, bronze).collect()] == [
        ("extra_fee", False, True, "solo_en_bronze"), ("source_file", False, True, "solo_en_bronze"),
        ("Extra_fee", True, False, "solo_en_raw")]
    assert [tuple(r) for r in schema.case_mismatches(raw, bronze).collect()] == [("Extra_fee", "extra_fee")]


def _listing(spark):
    rows = [
        ("yellow_tripdata_2023-01.parquet", 1001), ("yellow_tripdata_2023-02.parquet", 1000),
        ("yellow_tripdata_2023-03.parquet", 0), ("Yellow_tripdata_2023-04.parquet", 5000),
        ("yellow_tripdata_2023-05.parquet.part", 5000), ("green_tripdata_2023-01.parquet", 5000),
        ("yellow_tripdata_2022-12.parquet", 5000), ("_SUCCESS", 0),
    ]
    return spark.createDataFrame([(n, s, datetime(2023, 5, 1)) for n, s in rows], "file_name string, size_bytes bigint, modified_at timestamp_ntz")


def _write_drifted(spark, landing_dir: str) -> None:
    """Three single-file monthly Parquet files with the drifted column types."""
    values = {"tpep_pickup_datetime": "timestamp'2023-01-01 08:00:00'", "PULocationID": "161", "DOLocationID": "7",
              "passenger_count": "1", "payment_type": "1", "fare_amount": "12.5", "extra_fee": "1.25",
              "Extra_fee": "1.25", "note": "'  Nota  '"}
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for m, cols in DRIFTED.items():
        exprs = [f"CAST({values[c]} AS {t}) AS `{c}`" for c, t in cols]
        staging = f"{landing_dir}/_staging/{m}"
        spark.range(3).selectExpr(*exprs).coalesce(1).write.parquet(staging)
        path = jvm.org.apache.hadoop.fs.Path(staging)
        fs = path.getFileSystem(conf)
        part = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")][0]
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{landing_dir}/yellow_tripdata_2023-{m}.parquet"))


def test_footer_inventory_reads_declared_types(spark, scratch):
    _write_drifted(spark, scratch)
    paths = discover_paths(list_landing(spark, scratch))
    inv = footers.schema_inventory(spark, paths)
    got = sorted((r["file_name"][-10:-8], r["ordinal"], r["column_name"], r["physical_type"]) for r in inv.collect())
    expected = sorted((m, i, c, t) for m, cols in DRIFTED.items() for i, (c, t) in enumerate(cols, 1))
    assert got == expected


def test_drifted_files_load_as_one_bronze_table(spark, scratch):
    _write_drifted(spark, scratch)
    paths = discover_paths(list_landing(spark, scratch))
    bronze = load_landing_files(spark, paths, at=datetime(2023, 6, 1), run_id="r")
    types = dict(bronze.dtypes)
    assert types["PULocationID"] == "double" and types["passenger_count"] == "double"
    assert types["extra_fee"] == "double" and "Extra_fee" not in types
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["note"] == "string"
    rows = bronze.collect()
    assert len(rows) == 9
    assert {r["source_file"] for r in rows} == {f"yellow_tripdata_2023-{m}.parquet" for m in DRIFTED}
    assert all(r["extra_fee"] == 1.25 for r in rows)
    assert sum(r["note"] is None for r in rows) == 6
    assert bronze.where(F.col("month") == "02").select("batch_id").distinct().count() == 1


def test_drifted_files_append_into_one_table(spark, scratch):
    from fareline.plans.pipeline import ingest_landing_files

    landing_dir = f"{scratch}/landing"
    _write_drifted(spark, landing_dir)
    paths = discover_paths(list_landing(spark, landing_dir))
    for _ in range(2):
        bronze = ingest_landing_files(spark, paths, f"{scratch}/bronze", run_id="r")
    types = dict(bronze.dtypes)
    assert types["extra_fee"] == "double" and "Extra_fee" not in types and types["PULocationID"] == "double"
    rows = bronze.collect()
    assert len(rows) == 9
    assert all(r["extra_fee"] == 1.25 for r in rows)
    assert sum(r["note"] is None for r in rows) == 6


def test_file_shapes_from_footers(spark, scratch):
    _write_drifted(spark, scratch)
    paths = discover_paths(list_landing(spark, scratch))
    shapes = {r["file_name"][-10:-8]: (r["n_rows"], r["n_columns"]) for r in footers.file_shapes(spark, paths).collect()}
    assert shapes == {"01": (3, 7), "02": (3, 7), "03": (3, 8)}


def test_inventory_and_load_of_files_written_outside_spark(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # A small monthly file made up for the test, written by pyarrow as
    # publishers of landing files do.
    table = pa.table({
        "VendorID": pa.array([1, 2], pa.int32()),
        "tpep_pickup_datetime": pa.array([datetime(2023, 1, 1, 8), datetime(2023, 1, 2, 9)], pa.timestamp("us")),
        "PULocationID": pa.array([161, 7], pa.int64()),
        "Airport_fee": pa.array([1.25, 0.0], pa.float32()),
        "note": pa.array(["  Nota  ", None], pa.string()),
    })
    pq.write_table(table, f"{scratch}/yellow_tripdata_2023-01.parquet")
    paths = discover_paths(list_landing(spark, scratch))
    inv = sorted((r["ordinal"], r["column_name"], r["physical_type"]) for r in footers.schema_inventory(spark, paths).collect())
    assert inv == [(1, "VendorID", "int"), (2, "tpep_pickup_datetime", "timestamp_ntz"), (3, "PULocationID", "bigint"),
                   (4, "Airport_fee", "float"), (5, "note", "string")]
    bronze = load_landing_files(spark, paths, run_id="r")
    types = dict(bronze.dtypes)
    assert types["VendorID"] == "double" and types["PULocationID"] == "double" and types["Airport_fee"] == "double"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"
    assert sorted(r["PULocationID"] for r in bronze.collect()) == [7.0, 161.0]
    assert [tuple(r) for r in footers.file_shapes(spark, paths).collect()] == [("yellow_tripdata_2023-01.parquet", 2, 5)]
