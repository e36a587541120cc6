"""Composed jobs: landing to bronze, silver and the mart, full or incremental.

Each layer is written and read back before the next is built, which cuts the
lineage at every layer: a lost executor recomputes from the last written
table, not from the landing files.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.functions.names import DEFAULT_GLOB, PERIOD_PATTERN, file_month, file_year
from fareline.operators.bronze import bronze_from_rows, in_scope, widen_numeric, with_lineage
from fareline.operators.changes import upsert
from fareline.operators.gold import daily_revenue_for_year
from fareline.operators.joins import join_small
from fareline.operators.landing import NoLandingFiles, discover_files
from fareline.operators.load_report import LoadCounts
from fareline.operators.quality import mart_data_tests, raise_on_failures
from fareline.operators.silver import filter_event_year, to_silver, valid_trips
from fareline.sources import layers
from fareline.sources.landing import discover_paths, list_landing, load_landing_files
from fareline.sources.releases import Release

MART_TABLE = "gold_daily_revenue"
ALL_YEARS_TABLE = "gold_daily_revenue_all_years"


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class Loaded:
    """The layers that one load published, and its rows per landing file."""

    bronze: DataFrame
    silver: DataFrame
    mart: DataFrame
    report: DataFrame
    total: dict[str, int]


def landing_names(rows: DataFrame, glob: str = DEFAULT_GLOB) -> list[str]:
    """The in-scope landing files that have rows; raises before any write when there is none.

    One small column is read; the list is as long as the landing folder.
    """
    names = sorted(r[0] for r in in_scope(rows, glob).select("source_file").distinct().collect())
    if not names:
        raise NoLandingFiles(f"no landing rows from files matching {glob!r}")
    return names


def build_bronze(
    spark: SparkSession,
    rows: DataFrame,
    bronze_path: str,
    glob: str = DEFAULT_GLOB,
    service: str = "yellow",
    at: datetime | None = None,
    run_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Replace the table at ``bronze_path`` with the in-scope landing rows.

    Checks the input first, so an empty landing zone leaves bronze intact.
    Returns the written table and its rows per file with a total.
    """
    counts = LoadCounts(landing_names(rows, glob))
    layers.check_not_reading(rows, bronze_path)
    bronze = bronze_from_rows(rows, glob, service, at or _now(), run_id)
    layers.full_refresh(counts.watch(bronze), bronze_path)
    total = spark.createDataFrame([(None, counts.total()["total_rows"])], "source_file string, row_count bigint")
    per_file = counts.per_file(spark).select("source_file", F.col("total_rows").alias("row_count"))
    return spark.read.schema(bronze.schema).parquet(bronze_path), per_file.union(total)


def ingest_landing_files(
    spark: SparkSession,
    paths: list[str],
    bronze_path: str,
    service: str = "yellow",
    at: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load drifting landing files into one bronze table, replacing it.

    Each footer schema's files are one scan, widened and renamed to the table's
    spellings. All scans are written by one job, so a stop leaves no table of
    which files are missing. A column a file lacks is NULL for its rows.
    """
    bronze = load_landing_files(spark, paths, service, at or _now(), run_id)
    layers.full_refresh(bronze, bronze_path)
    return spark.read.schema(bronze.schema).parquet(bronze_path)


def read_silver(
    spark: SparkSession, silver_path: str, columns: list[str] | None = None, schema: StructType | None = None
) -> DataFrame:
    """The written silver table with string partition values, in column order; ``schema`` saves reading the footers."""
    df = layers.read_layer(spark, silver_path, schema=schema)
    return df.select(*columns) if columns else df


def build_silver(
    spark: SparkSession, bronze: DataFrame, silver_path: str, rules=None, files: list[str] | None = None
) -> tuple[DataFrame, LoadCounts]:
    """Replace silver with flagged bronze rows, partitioned by file period.

    The quality counts are observed during the write itself, so the report
    costs no second pass. Returns the written table and the counts, in total
    and for each of the ``files``.
    """
    layers.check_not_reading(bronze, silver_path)
    silver, counts = to_silver(bronze, rules), LoadCounts(files or [])
    layers.write_partitioned(counts.watch(silver), silver_path)
    return read_silver(spark, silver_path, silver.columns, silver.schema), counts


def _tested(mart: DataFrame) -> None:
    raise_on_failures(mart_data_tests(mart))


def materialize_mart(
    spark: SparkSession, mart: DataFrame, path: str, name: str = MART_TABLE, run_tests: bool = True
) -> DataFrame:
    """Store the mart below ``path``, run its data tests and make it the named table.

    Raises DataTestFailure when a test fails; the table then stays what it was.
    """
    return layers.materialize_table(mart, name, path, check=_tested if run_tests else None)


def publish_layers(
    spark: SparkSession, bronze: DataFrame, out_dir: str, files: list[str], year: int = 2023, source: str = ""
) -> Loaded:
    """Write bronze, silver and the year's mart below ``out_dir`` and publish them together once the mart's tests pass.

    A run that fails at any point leaves the layers published before.
    """
    release = Release(spark, out_dir)
    layers.full_refresh(bronze, release.folder("bronze"))
    stored = spark.read.schema(bronze.schema).parquet(release.folder("bronze"))
    silver, counts = build_silver(spark, stored, release.folder("silver"), files=files)
    mart = daily_revenue_for_year(silver, year)
    layers.full_refresh(mart, release.folder(MART_TABLE))
    served = spark.read.schema(mart.schema).parquet(release.folder(MART_TABLE))
    _tested(served)
    release.publish({"bronze": stored, "silver": silver, MART_TABLE: served}, source)
    layers.name_table(spark, MART_TABLE, release.folder(MART_TABLE), mart.schema)
    return Loaded(stored, silver, served, counts.per_file(spark), counts.total())


def monthly_refresh(
    spark: SparkSession,
    rows: DataFrame,
    listing: DataFrame,
    out_dir: str,
    year: int = 2023,
    glob: str = DEFAULT_GLOB,
) -> Loaded:
    """The scheduled full rebuild: landing check, bronze, silver, mart, tests.

    Any failed step or data test raises. When no landing entry matches, the
    run stops before any output is touched.
    """
    discover_files(listing, glob)
    return publish_layers(spark, bronze_from_rows(rows, glob, at=_now()), out_dir, landing_names(rows, glob), year)


def load_landing(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    year: int = 2023,
    glob: str = DEFAULT_GLOB,
) -> Loaded:
    """The monthly rebuild from a folder of landing Parquet files.

    Lists the folder and selects the files the load takes (raising before
    any write when none match), loads them into bronze each under its own
    schema, then builds silver and the tested mart for ``year``.
    """
    paths = discover_paths(list_landing(spark, landing_dir), glob)
    bronze = load_landing_files(spark, paths, at=_now())
    return publish_layers(spark, bronze, out_dir, [p.rsplit("/", 1)[-1] for p in paths], year, landing_dir)


# Incremental loads -------------------------------------------------------

LEDGER_SCHEMA = "source_file string, batch_id string, ingestion_timestamp timestamp, state string"


def _ledger(spark: SparkSession, ledger_path: str) -> dict[str, dict]:
    """Loaded-file records: file -> {batch_id, ingestion_timestamp, done}.

    One row per file and state, so the ledger is bounded by the file count.
    """
    try:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    out: dict[str, dict] = {}
    for r in rows:
        rec = out.setdefault(r["source_file"], {"done": False})
        if r["state"] == "started":
            rec["batch_id"], rec["ingestion_timestamp"] = r["batch_id"], r["ingestion_timestamp"]
        if r["state"] == "done":
            rec["done"] = True
    return out


def _record(spark: SparkSession, ledger_path: str, file: str, batch_id: str, at: datetime, state: str) -> None:
    _record_many(spark, ledger_path, [(file, batch_id, at)], state)


def _record_many(spark: SparkSession, ledger_path: str, entries: list[tuple[str, str, datetime]], state: str) -> None:
    rows = [(f, b, at, state) for f, b, at in entries]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)


def append_new_files(
    spark: SparkSession,
    rows: DataFrame,
    bronze_path: str,
    ledger_path: str,
    glob: str = DEFAULT_GLOB,
    files: list[str] | None = None,
    service: str = "yellow",
    stop_after: int | None = None,
    files_per_write: int | None = None,
) -> list[str]:
    """Append to bronze the in-scope files not loaded yet; returns those loaded.

    A durable ledger records each file before (with its batch id and load
    time) and after its rows are written. Each file's rows go to their own
    partition of bronze, written with dynamic overwrite, so a file whose run
    stopped half-way is rewritten whole, with the same lineage values, on
    the next run; finished files are never touched again. Files first loaded
    by one run share its load time.

    By default all new files are written by one job, in one scan of the
    landing rows; ``files_per_write`` commits them in smaller steps, so a
    stopped run keeps the steps it finished. ``files`` limits the run to some
    file names; ``stop_after`` ends it after that many files.
    """
    scoped = in_scope(rows, glob)
    # Distinct file names: one small column, combined map-side.
    names = sorted(r[0] for r in scoped.select("source_file").distinct().collect())
    if files is not None:
        wanted = set(files)
        names = [n for n in names if n in wanted]
    ledger = _ledger(spark, ledger_path)
    todo = [n for n in names if not (ledger.get(n) or {}).get("done")]
    if stop_after is not None:
        todo = todo[:stop_after]
    step = files_per_write or max(1, len(todo))
    run_at = _now()
    loaded: list[str] = []
    for start in range(0, len(todo), step):
        chunk = todo[start : start + step]
        fresh = [(n, str(uuid.uuid4()), run_at) for n in chunk if "batch_id" not in (ledger.get(n) or {})]
        if fresh:
            _record_many(spark, ledger_path, fresh, "started")
        lineage = {n: (ledger[n]["batch_id"], ledger[n]["ingestion_timestamp"]) for n in chunk if n in ledger and "batch_id" in ledger[n]}
        lineage.update({n: (b, at) for n, b, at in fresh})
        # One literal map entry per file of this step: bounded by the file list.
        batch_of = F.create_map(*[x for n in chunk for x in (F.lit(n), F.lit(lineage[n][0]))])
        at_of = F.create_map(*[x for n in chunk for x in (F.lit(n), F.lit(lineage[n][1]).cast("timestamp"))])
        file_rows = widen_numeric(scoped.where(F.col("source_file").isin(*chunk)))
        bronze = file_rows.select(
            "*",
            at_of[F.col("source_file")].alias("ingestion_timestamp"),
            F.lit(service).alias("service_type"),
            file_year("source_file").alias("year"),
            file_month("source_file").alias("month"),
            batch_of[F.col("source_file")].alias("batch_id"),
            F.col("source_file").alias("landing_file"),
        )
        layers.replace_partitions(bronze, bronze_path, by=("landing_file",))
        _record_many(spark, ledger_path, [(n, *lineage[n]) for n in chunk], "done")
        loaded.extend(chunk)
    return loaded


def read_incremental_bronze(spark: SparkSession, bronze_path: str, columns: list[str]) -> DataFrame:
    """The bronze table written by ``append_new_files``, in bronze column order."""
    return spark.read.option("mergeSchema", "true").parquet(bronze_path).select(*columns)


def refresh_new_periods(spark: SparkSession, bronze: DataFrame, silver_path: str, rules=None) -> list[tuple[str, str]]:
    """Write to silver the file periods bronze has and silver lacks.

    Only those partitions are written, each rebuilt from all bronze rows of
    its period with dynamic overwrite, so a stopped run is simply rerun.
    Returns the periods written.
    """
    have: set[tuple[str, str]] = set()
    try:
        existing = read_silver(spark, silver_path).select("year", "month").distinct().collect()
        have = {(r["year"], r["month"]) for r in existing}
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    periods = {(r["year"], r["month"]) for r in bronze.select("year", "month").distinct().collect()}
    new = sorted(periods - have)
    if new:
        cond = F.lit(False)
        for y, m in new:
            cond = cond | ((F.col("year") == y) & (F.col("month") == m))
        layers.replace_partitions(to_silver(bronze.where(cond), rules), silver_path)
    return new


def reload_file_period(
    spark: SparkSession,
    rows: DataFrame,
    silver_path: str,
    file_name: str,
    service: str = "yellow",
    rules=None,
    glob: str = DEFAULT_GLOB,
) -> DataFrame:
    """Reload one re-sent landing file: replace only its silver partition.

    The partition is rebuilt from every in-scope file of the same period, so
    another file sharing the period keeps its rows. The rows get fresh
    lineage; other partitions keep their files.
    """
    match = re.search(PERIOD_PATTERN, file_name)
    year, month = (match.group(1), match.group(2)) if match else ("", "")
    scoped = in_scope(rows, glob)
    period_rows = scoped.where((file_year("source_file") == F.lit(year)) & (file_month("source_file") == F.lit(month)))
    silver = to_silver(with_lineage(widen_numeric(period_rows), service, _now()), rules)
    layers.replace_partitions(silver, silver_path)
    return read_silver(spark, silver_path, silver.columns)


def touched_dates(new_silver: DataFrame, year: int = 2023) -> DataFrame:
    """Distinct 2023 pickup dates of the valid rows of newly arrived data."""
    return filter_event_year(valid_trips(new_silver), year).select("pickup_date").distinct()


def merge_daily_revenue(
    spark: SparkSession,
    mart: DataFrame,
    silver_all: DataFrame,
    new_silver: DataFrame,
    out_path: str,
    year: int = 2023,
    name: str = MART_TABLE,
) -> DataFrame:
    """Upsert the mart by date for the dates new data touches.

    Only touched dates are recomputed, from the rows of every loaded file
    (a semi-join against the small set of touched dates); other dates keep
    their rows. The merged mart, one row per date, is written to
    ``out_path`` and becomes the named table.
    """
    dates = touched_dates(new_silver, year)
    recomputed = daily_revenue_for_year(join_small(silver_all, dates, "pickup_date", "left_semi"), year)
    merged = upsert(mart, recomputed, ["pickup_date"])
    return materialize_mart(spark, merged, out_path, name)
