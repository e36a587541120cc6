"""The command-line runner."""

from __future__ import annotations

import pytest

from fareline.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_revenue_2023" in names and "trip_rows" not in names
    assert names == [*job_names(), "load_landing"]


def test_runs_a_job_and_writes_its_result(spark, data_dir, scratch):
    out = f"{scratch}/quality"
    assert main(["quality_report", str(data_dir / "sf0.001"), out], spark=spark) == 0
    row = spark.read.parquet(out).first()
    assert row["total_rows"] == row["valid_rows"] + row["invalid_rows"]


def test_rejects_unknown_jobs(spark):
    with pytest.raises(SystemExit):
        main(["no_such_job", "/x", "/y"], spark=spark)
