"""Published layers, the mart from stored sums, and its versions, on hand-built trips."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from trip_rows import make_trips, trip_row

from fareline.operators import gold
from fareline.operators.bronze import bronze_from_rows
from fareline.operators.load_report import LoadCounts
from fareline.operators.quality import DataTestFailure
from fareline.operators.silver import to_silver
from fareline.operators.versions import mart_as_of, mart_versions
from fareline.plans import mart_updates, pipeline
from fareline.sources import releases

JAN, FEB, MAR = (f"yellow_tripdata_2023-0{m}.parquet" for m in (1, 2, 3))


def bag(df) -> list:
    return sorted((tuple("nan" if v != v else v for v in row) for row in df.collect()), key=repr)


def mart_of(rows):
    return gold.daily_revenue_for_year(to_silver(bronze_from_rows(rows)), 2023)


def trip(file: str, day: str, total: float, fare: float = 5.0):
    return trip_row(file, f"{day} 08:00:00", f"{day} 08:10:00", 1, 1.0, 10, 20, 1, fare, 1.0, total)


def test_a_failed_load_leaves_the_layers_and_a_held_result_survives_the_next(spark, edge_rows, scratch, monkeypatch):
    names = pipeline.landing_names(edge_rows)
    first = pipeline.publish_layers(spark, bronze_from_rows(edge_rows), scratch, names)
    held, before = first.mart, bag(first.mart)

    def fail(_tests):
        raise DataTestFailure("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, "raise_on_failures", fail)
        with pytest.raises(DataTestFailure):
            pipeline.publish_layers(spark, bronze_from_rows(edge_rows.limit(3)), scratch, names)
    assert bag(releases.current(spark, scratch, pipeline.MART_TABLE)) == before
    assert releases.current(spark, scratch, "bronze").count() == 20
    assert bag(spark.table(pipeline.MART_TABLE)) == before
    january = edge_rows.where(F.col("source_file") == JAN)
    pipeline.publish_layers(spark, bronze_from_rows(january), scratch, [JAN])
    assert bag(held) == before
    assert bag(releases.current(spark, scratch, pipeline.MART_TABLE)) == bag(spark.table(pipeline.MART_TABLE)) == bag(mart_of(january))
    assert releases.current(spark, scratch, "silver").select("month").distinct().collect()[0][0] == "01"
    assert releases.history(spark, scratch).groupBy("is_current").count().orderBy("is_current").collect() == [(False, 3), (True, 3)]


def test_unpublished_tables_and_changed_inputs_are_told(spark, scratch):
    with pytest.raises(releases.NotReleased):
        releases.current(spark, scratch, "bronze")
    spark.range(3).write.parquet(f"{scratch}/in")
    state = releases.input_state(spark, f"{scratch}/in")
    assert state == releases.input_state(spark, f"{scratch}/in")
    release = releases.Release(spark, scratch)
    spark.range(3).write.parquet(release.folder("t"))
    release.publish({"t": spark.range(3)}, state)
    assert releases.current(spark, scratch, "t", state).count() == 3
    spark.range(1).write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(releases.NotReleased):
        releases.current(spark, scratch, "t", releases.input_state(spark, f"{scratch}/in"))


def test_rows_are_counted_per_file_while_they_are_written(spark, edge_rows):
    counts = LoadCounts([MAR, JAN, FEB, "yellow_tripdata_2023-09.parquet"])
    counts.watch(to_silver(bronze_from_rows(edge_rows))).write.format("noop").mode("overwrite").save()
    assert counts.total() == {"total_rows": 20, "valid_rows": 9, "invalid_rows": 11}
    assert bag(counts.per_file(spark)) == [(JAN, 7, 4, 3, 42.86), (FEB, 9, 1, 8, 88.89), (MAR, 4, 4, 0, 0.0)]


def test_a_re_sent_file_takes_back_all_that_it_had_brought(spark, edge_rows, scratch):
    nan = float("nan")
    first = make_trips(spark, [trip(FEB, "2023-02-02", 10.0), trip(FEB, "2023-02-03", nan, nan), trip(FEB, "2023-01-01", 1e13)])
    again = make_trips(spark, [trip(FEB, "2023-02-03", 4.25), trip(FEB, "2023-02-03", 4.0)])
    others = edge_rows.where(F.col("source_file") != FEB)
    built = mart_updates.build_mart(spark, others.union(first), scratch)
    assert bag(built) == bag(mart_of(others.union(first)))
    for _ in range(2):
        updated = mart_updates.load_file(spark, again, FEB, scratch)
        assert bag(updated) == bag(mart_of(others.union(again)))
        assert releases.history(spark, scratch).where("table = 'day_sums'").count() == 2
    assert {r.pickup_date: r.total_revenue for r in updated.collect()}[date(2023, 2, 3)] == 8.25


def test_versions_keep_every_mart_also_when_values_return_or_a_date_goes(spark, scratch):
    loads = [(JAN, [(1, 5.0), (2, float("nan"))]), (FEB, [(1, 2.0)]), (FEB, []), (MAR, [(3, 1.0)]), (JAN, [(1, 5.0)])]
    files, marts = {}, []
    for file, trips in loads:
        files[file] = make_trips(spark, [trip(file, f"2023-01-0{day}", total) for day, total in trips])
        changes = mart_updates.load_file_with_history(spark, files[file], file, scratch)
        # Repeating a load adds no version.
        changes = mart_updates.load_file_with_history(spark, files[file], file, scratch)
        rows = list(files.values())
        whole = rows[0]
        for more in rows[1:]:
            whole = whole.union(more)
        marts.append(bag(mart_of(whole)))
    assert [bag(mart_as_of(changes, k)) for k in range(1, 6)] == marts
    versions = {(r.pickup_date.day, r.valid_from_file, r.valid_to_file, r.total_trips) for r in mart_versions(changes).collect()}
    assert {v for v in versions if v[0] == 1} == {(1, JAN, FEB, 1), (1, FEB, FEB, 2), (1, FEB, None, 1)}
    assert {(day, end) for day, _, end, _ in versions if day != 1} == {(2, JAN), (3, None)}
