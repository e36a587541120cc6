"""Partitioned layers are written without sorting, so that a task's memory doesn't grow with its rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fareline.operators.bronze import bronze_from_rows
from fareline.plans import jobs, pipeline


@pytest.fixture
def write_plans(spark, scratch, monkeypatch):
    """How Spark plans a partitioned write under the settings that hold at each save of partitions."""
    spark.sql(f"CREATE TABLE plan_by_month (a BIGINT, month STRING) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/plan'")
    plans, writer = [], type(spark.range(1).write)
    save, partition_by = writer.save, writer.partitionBy

    def marked(self, *cols):
        self.by_partition = True
        return partition_by(self, *cols)

    def explained(self, *args, **options):
        if getattr(self, "by_partition", False):
            plans.append(spark.sql("EXPLAIN INSERT INTO plan_by_month SELECT id, string(id % 3) FROM range(9)").first()[0])
        return save(self, *args, **options)

    assert issubclass(writer, DataFrameWriter)
    monkeypatch.setattr(writer, "partitionBy", marked)
    monkeypatch.setattr(writer, "save", explained)
    yield plans
    spark.sql("DROP TABLE plan_by_month")


def _unsorted(plans: list[str]) -> bool:
    return bool(plans) and not any("Sort" in plan for plan in plans)


def test_appended_files_are_not_sorted(spark, edge_rows, scratch, write_plans):
    pipeline.append_new_files(spark, edge_rows, f"{scratch}/bronze", f"{scratch}/ledger")
    assert _unsorted(write_plans)


def test_new_periods_are_not_sorted(spark, edge_rows, scratch, write_plans):
    assert len(pipeline.refresh_new_periods(spark, bronze_from_rows(edge_rows), f"{scratch}/silver")) == 3
    assert _unsorted(write_plans)


def test_a_reloaded_period_is_not_sorted(spark, edge_rows, scratch, write_plans):
    reloaded = pipeline.reload_file_period(spark, edge_rows, f"{scratch}/silver", "yellow_tripdata_2023-02.parquet")
    assert reloaded.count() == 9
    assert _unsorted(write_plans)


def test_silver_is_not_sorted(spark, edge_rows, scratch, write_plans):
    silver, counts = pipeline.build_silver(spark, bronze_from_rows(edge_rows), f"{scratch}/silver")
    assert silver.count() == counts.total()["total_rows"] == 20
    assert _unsorted(write_plans)


@pytest.mark.parametrize("job", [jobs.layer_row_reconciliation, jobs.monthly_refresh, jobs.silver_partition_counts])
def test_jobs_that_build_silver_do_not_sort_it(spark, edge_rows, scratch, write_plans, job):
    edge_rows.write.parquet(f"{scratch}/trip_records.parquet")
    listing = edge_rows.select(F.col("source_file").alias("file_name"), F.lit(2**20).alias("size_bytes")).distinct()
    listing.write.parquet(f"{scratch}/landing_files.parquet")
    assert job(spark, scratch).count() > 0
    assert _unsorted(write_plans)
