"""Job entry points: each takes a session and a folder of input tables.

The folder holds ``trip_records.parquet`` (raw landing rows, each naming its
landing file), ``landing_files.parquet`` (the landing folder listing) and
``landing_columns.parquet`` (the column footers of the landing files). Jobs
that write publish their tables at a fixed place (``fareline.session``); a
rerun, also by another application, replaces them.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.names import DEFAULT_GLOB
from fareline.operators import bronze as B
from fareline.operators import gold as G
from fareline.operators import landing as L
from fareline.operators import profiling as P
from fareline.operators import quality as Q
from fareline.operators import schema as S
from fareline.operators import serving as V
from fareline.operators import trips as T
from fareline.operators.anomaly import score_trips
from fareline.operators.date_layout import by_pickup_date, stored_files
from fareline.operators.demand import zone_demand_forecast as zone_forecast
from fareline.operators.silver import invalid_trip_audit as audit_rows
from fareline.operators.silver import staging_valid_trips, to_silver
from fareline.operators.value_drift import value_drift as drift_of
from fareline.operators.value_drift import value_sketches
from fareline.plans import pipeline
from fareline.session import fresh_dir, tables_root
from fareline.sources import layers
from fareline.sources.landing import table
from fareline.sources.releases import NotReleased, Release, current, input_state

RAW_FILE = "yellow_tripdata_2023-03.parquet"
STAGING_VIEW = "stg_yellow_taxi_trips"
# Loads report here what they wrote.
LOG = logging.getLogger("fareline")


# Inputs ------------------------------------------------------------------


def trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw trip rows, each with its landing file name."""
    return table(spark, tables_dir, "trip_records")


def in_scope_rows(spark: SparkSession, tables_dir: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Raw rows of the files the monthly load takes."""
    return B.in_scope(trip_rows(spark, tables_dir), glob)


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows as a plan over the raw rows (nothing written)."""
    return B.bronze_from_rows(trip_rows(spark, tables_dir))


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows as a plan over the raw rows (nothing written)."""
    return to_silver(bronze_rows(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Footer columns of the in-scope landing files."""
    return S.in_scope_files(table(spark, tables_dir, "landing_columns"), glob)


def _raw_and_bronze_names(spark: SparkSession, tables_dir: str, raw_file: str):
    raw = (
        table(spark, tables_dir, "landing_columns")
        .where(F.col("file_name") == F.lit(raw_file))
        .select(F.col("column_name").alias("name"))
    )
    bronze = S.names_frame(spark, bronze_rows(spark, tables_dir).columns)
    return raw, bronze


def _trips_state(spark: SparkSession, tables_dir: str) -> str:
    return input_state(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")


def _published(spark: SparkSession, df: DataFrame, name: str, source: str = "", check=None) -> DataFrame:
    """``df`` stored and published as the table ``name``, once ``check`` passed it; a read of it."""
    release = Release(spark, tables_root(spark))
    layers.full_refresh(df, release.folder(name))
    stored = spark.read.schema(df.schema).parquet(release.folder(name))
    if check:
        check(stored)
    release.publish({name: stored}, source)
    layers.name_table(spark, name, release.folder(name), df.schema)
    return stored


def _stored(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """The published table ``name`` if it was made from the trips as they are now, else built anew."""
    try:
        return current(spark, tables_root(spark), name, _trips_state(spark, tables_dir))
    except NotReleased:
        return build(spark, tables_dir)


# Gold --------------------------------------------------------------------


def daily_revenue_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served mart for 2023, materialized as a table and tested."""
    mart = G.daily_revenue_for_year(silver_rows(spark, tables_dir), 2023)
    tested = lambda stored: Q.raise_on_failures(Q.mart_data_tests(stored))
    return _published(spark, mart, pipeline.MART_TABLE, _trips_state(spark, tables_dir), tested)


def daily_revenue_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart over valid trips of every pickup year, replaced on each run."""
    mart = G.daily_revenue(silver_rows(spark, tables_dir))
    return _published(spark, mart, pipeline.ALL_YEARS_TABLE, _trips_state(spark, tables_dir))


def gold_variant_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates the year filter removes from the mart, with trips and revenue."""
    return G.gold_variant_diff(silver_rows(spark, tables_dir), 2023)


def payment_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each 2023 day's valid trips per payment code."""
    return G.payment_mix_daily(silver_rows(spark, tables_dir), 2023)


def zero_distance_high_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 2023 trips of zero miles and fares of $100 or more, per day."""
    return G.zero_distance_high_fare(silver_rows(spark, tables_dir), 2023)


def zone_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and average fare per 2023 day and pickup zone."""
    return G.zone_daily_revenue(silver_rows(spark, tables_dir), 2023)


def tip_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips as a percent of fares over valid 2023 card trips, per day."""
    return G.tip_rate_daily(silver_rows(spark, tables_dir), 2023)


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 2023 trips by weekday and pickup hour, with average fare and duration."""
    return G.hourly_demand(silver_rows(spark, tables_dir), 2023)


def approx_trip_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily fare and duration quantiles of valid 2023 trips."""
    return G.approx_trip_quantiles_daily(silver_rows(spark, tables_dir), 2023)


def approx_distinct_zones_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pickup and dropoff zones per 2023 day."""
    return G.approx_distinct_zones_daily(silver_rows(spark, tables_dir), 2023)


def mart_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three data tests of the materialized 2023 mart, with failure counts."""
    return Q.mart_data_tests(_stored(spark, tables_dir, pipeline.MART_TABLE, daily_revenue_2023))


def staging_valid_trips_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid silver rows with 2023 pickup dates, through a named SQL view."""
    layers.staging_view(silver_rows(spark, tables_dir), STAGING_VIEW)
    return staging_valid_trips(spark.table(STAGING_VIEW), 2023)


def _mart(spark: SparkSession, tables_dir: str, mart: str | None) -> DataFrame:
    """The stored table named ``mart``, or the published one of these trips."""
    return spark.table(mart) if mart else _stored(spark, tables_dir, pipeline.MART_TABLE, daily_revenue_2023)


def headline_kpis(spark: SparkSession, tables_dir: str, mart: str | None = None) -> DataFrame:
    """Dashboard headline figures over the 2023 mart."""
    return V.headline_kpis(_mart(spark, tables_dir, mart))


def revenue_series(spark: SparkSession, tables_dir: str, mart: str | None = None) -> DataFrame:
    """Daily revenue with each date as a midnight timestamp."""
    return V.revenue_series(_mart(spark, tables_dir, mart))


def payment_share_series(spark: SparkSession, tables_dir: str, mart: str | None = None) -> DataFrame:
    """Card and cash shares per date in long form."""
    return V.payment_share_series(_mart(spark, tables_dir, mart))


def mart_latest_first(spark: SparkSession, tables_dir: str, mart: str | None = None) -> DataFrame:
    """Every 2023 mart row, latest date first."""
    return V.latest_first(_mart(spark, tables_dir, mart))


def mart_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest dates of the all-years mart."""
    return V.earliest(_stored(spark, tables_dir, pipeline.ALL_YEARS_TABLE, daily_revenue_all_years), 10)


def load_served_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The materialized 2023 mart, read whole and cached for the dashboard."""
    return _mart(spark, tables_dir, None).cache()


def monthly_revenue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 2023 month's revenue by component, with the part none explains."""
    return T.monthly_revenue_breakdown(silver_rows(spark, tables_dir), 2023)


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median travel time and speed between each pair of zones in 2023."""
    return T.zone_pair_travel_times(silver_rows(spark, tables_dir), 2023)


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups of every zone and hour of March 2023, forecast from the two months before."""
    return zone_forecast(silver_rows(spark, tables_dir), date(2023, 1, 1), date(2023, 3, 1), date(2023, 4, 1))


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds with the charges they reverse and the revenue overstated by them."""
    return T.refund_matching(in_scope_rows(spark, tables_dir))


# Landing and bronze ------------------------------------------------------


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected yellow 2023 files, months 01 to 09: ok, too_small or missing."""
    months = [f"{m:02d}" for m in range(1, 10)]
    return L.landing_audit(spark, table(spark, tables_dir, "landing_files"), "yellow", "2023", months)


def discover_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing entries the monthly load ingests, in ingestion order."""
    return L.discover_files(table(spark, tables_dir, "landing_files"))


def landing_file_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each monthly landing file can be loaded, and what is wrong."""
    return L.landing_file_gate(table(spark, tables_dir, "landing_files"), table(spark, tables_dir, "landing_columns"))


def late_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, rows picked up two or more months before its month."""
    return T.late_file_rows(in_scope_rows(spark, tables_dir))


def build_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the bronze table from the in-scope landing rows, report them per file and return it."""
    release = Release(spark, tables_root(spark))
    bronze, counts = pipeline.build_bronze(spark, trip_rows(spark, tables_dir), release.folder("bronze"))
    release.publish({"bronze": bronze}, tables_dir)
    for row in counts.collect():
        LOG.info("bronze, %s: %d rows", row["source_file"] or "total", row["row_count"])
    return bronze


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per loaded file and in total."""
    return B.ingest_counts(bronze_rows(spark, tables_dir))


def rows_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per file period, ordered."""
    return B.rows_per_period(bronze_rows(spark, tables_dir))


def period_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of file period 2023-02."""
    return B.period_slice(bronze_rows(spark, tables_dir), "2023", "02")


def lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded file with its lineage values and row count."""
    counts = in_scope_rows(spark, tables_dir).groupBy("source_file").agg(F.count("*").alias("row_count"))
    return B.with_lineage(counts).select("source_file", "batch_id", "service_type", "year", "month", "row_count")


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact non-NULL and approximate distinct counts per bronze column."""
    return P.approx_distinct_profile(bronze_rows(spark, tables_dir))


def non_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing values per trip column over the in-scope rows."""
    return P.non_null_profile(in_scope_rows(spark, tables_dir))


def non_null_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing values per landing file and trip column."""
    return P.non_null_profile_by_file(in_scope_rows(spark, tables_dir))


def sample_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five repeatable sample rows of each landing file (seed 42)."""
    return P.sample_per_file(in_scope_rows(spark, tables_dir), 5, 42)


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical in-scope rows with their number of copies."""
    return P.duplicate_trip_rows(in_scope_rows(spark, tables_dir))


def file_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and footer columns of each in-scope landing file."""
    return P.file_shapes(in_scope_rows(spark, tables_dir), table(spark, tables_dir, "landing_columns"))


# Silver and quality ------------------------------------------------------


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze, then silver partitioned by file period; report valid and invalid rows and return silver."""
    bronze = build_bronze(spark, tables_dir)
    release = Release(spark, tables_root(spark))
    silver, counts = pipeline.build_silver(spark, bronze, release.folder("silver"))
    release.publish({"silver": silver}, tables_dir)
    LOG.info("silver: %(total_rows)d rows, %(valid_rows)d valid, %(invalid_rows)d invalid", counts.total())
    return silver


def silver_date_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver so that a query for one date reads few files; return what each file holds."""
    release = Release(spark, tables_root(spark))
    silver = by_pickup_date(silver_rows(spark, tables_dir))
    layers.write_partitioned(silver, release.folder("silver_by_date"))
    release.publish({"silver_by_date": silver}, tables_dir)
    return stored_files(pipeline.read_silver(spark, release.folder("silver_by_date"), schema=silver.schema))


def value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose values shift between one monthly file and the next."""
    return drift_of(value_sketches(in_scope_rows(spark, tables_dir)))


def silver_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and valid rows per partition of the written silver table."""
    silver = build_silver(spark, tables_dir)
    return silver.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("is_valid_trip")).alias("valid_rows")
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and invalid rows and the invalid percentage."""
    return Q.quality_report(silver_rows(spark, tables_dir))


def quality_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report per landing file."""
    return Q.quality_report_by_file(silver_rows(spark, tables_dir))


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each validity rule."""
    return Q.rule_failure_counts(silver_rows(spark, tables_dir))


def invalid_trip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the audit table of invalid rows with their failed rules; return it."""
    return _published(spark, audit_rows(silver_rows(spark, tables_dir)), "invalid_trips")


def out_of_period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month."""
    return Q.out_of_period_trips(silver_rows(spark, tables_dir))


def layer_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of landing, written bronze and silver, valid silver and mart trips."""
    silver = build_silver(spark, tables_dir)
    mart = _published(spark, G.daily_revenue(silver), pipeline.ALL_YEARS_TABLE, _trips_state(spark, tables_dir))
    layers_ = {
        "landing": in_scope_rows(spark, tables_dir),
        "bronze": current(spark, tables_root(spark), "bronze"),
        "silver": silver,
        "silver_valid": silver.where(F.col("is_valid_trip")),
    }
    return Q.layer_row_counts(layers_, mart)


def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full monthly rebuild; returns the tested 2023 mart."""
    listing = table(spark, tables_dir, "landing_files")
    loaded = pipeline.monthly_refresh(spark, trip_rows(spark, tables_dir), listing, f"{tables_root(spark)}/monthly")
    LOG.info("loaded %(total_rows)d rows, %(valid_rows)d valid, %(invalid_rows)d invalid", loaded.total)
    return loaded.mart


def reload_file_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, then reload the re-sent February file into its partition only."""
    path = fresh_dir(spark, "silver")
    pipeline.build_silver(spark, bronze_rows(spark, tables_dir), path)
    return pipeline.reload_file_period(spark, in_scope_rows(spark, tables_dir), path, "yellow_tripdata_2023-02.parquet")


# Schema reports ----------------------------------------------------------


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose type differs between the in-scope files, or that some lack."""
    return S.schema_drift(landing_inventory(spark, tables_dir))


def drift_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drifting column's type in every in-scope file."""
    return S.drift_detail(landing_inventory(spark, tables_dir))


def widening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns the load widens to double, per file."""
    return S.widening_report(landing_inventory(spark, tables_dir))


def bronze_merged_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data columns bronze ends with after appending the files in name order."""
    return S.merged_schema(landing_inventory(spark, tables_dir))


def column_set_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names only in the March file, only in bronze, and in both."""
    return S.column_set_diff(*_raw_and_bronze_names(spark, tables_dir, RAW_FILE))


def column_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of each name in the March file and in bronze, with status."""
    return S.column_presence(*_raw_and_bronze_names(spark, tables_dir, RAW_FILE))


def column_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names in only one of the March file and bronze."""
    return S.column_mismatches(*_raw_and_bronze_names(spark, tables_dir, RAW_FILE))


def case_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March-file and bronze names equal only when lower-cased."""
    return S.case_mismatches(*_raw_and_bronze_names(spark, tables_dir, RAW_FILE))


# Anomalies ---------------------------------------------------------------


def trip_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every in-scope trip against per-rate-code norms learned from valid trips."""
    return score_trips(silver_rows(spark, tables_dir))
