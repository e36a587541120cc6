"""The landing zone: folder listings, raw trip rows and drifting monthly files."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.names import DEFAULT_GLOB, file_name_of, landing_path, matches_glob
from fareline.operators.bronze import union_by_name, widen_numeric, with_lineage, with_source_file
from fareline.operators.landing import NoLandingFiles
from fareline.operators.schema import canonical_names
from fareline.sources.footers import read_footers


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _same_uri(path):
    # The file index spells local files file:///x and the binary source file:/x.
    return F.regexp_replace(path, r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``(file_name, size_bytes, modified_at, path)`` of each landing file in a folder.

    A folder named ``*.parquet`` counts as one file with the size of its parts.
    File contents are not read. Zero-byte files yield no binary row, so the
    file index's list adds them with size 0.
    """
    binary = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
    listed = binary.select(
        _same_uri(F.col("path")).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    # The folder's file list: metadata held by the file index already.
    all_paths = spark.createDataFrame([(p,) for p in binary.inputFiles()], "path string").select(
        _same_uri(F.col("path")).alias("path")
    )
    return (
        all_paths.join(listed, "path", "left")
        .groupBy(landing_path("path").alias("path"))
        .agg(F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"), F.max("modified_at").alias("modified_at"))
        .select(file_name_of("path").alias("file_name"), "size_bytes", "modified_at", "path")
    )


def discover_paths(listing: DataFrame, glob: str = DEFAULT_GLOB) -> list[str]:
    """Paths of matching files in name order; raises when none match.

    A listing holds one row per file, so the path list is metadata.
    """
    rows = listing.where(matches_glob("file_name", glob)).select("file_name", "path").orderBy("file_name").collect()
    if not rows:
        raise NoLandingFiles(f"no landing file matches {glob!r}")
    return [r["path"] for r in rows]


def landing_groups(
    spark: SparkSession,
    paths: list[str],
    service: str = "yellow",
    at: datetime | Column | None = None,
    run_id: str | None = None,
) -> list[DataFrame]:
    """Bronze rows of drifting monthly files, one DataFrame per footer schema.

    Files are grouped by their footer schema and each group is one scan, in
    file-name order of the groups' first files. Numeric columns widen to
    double and names equal when lower-cased take the spelling of the first
    file in name order. ``source_file`` is the file's name.
    """
    if not paths:
        raise NoLandingFiles("no landing files given")
    inventory = read_footers(spark, paths).cache()
    # Spellings and schema signatures: one row per column spelling and per
    # file, bounded by the landing zone's metadata.
    canon = {r["column_name"]: r["canonical"] for r in canonical_names(inventory).collect()}
    sigs = (
        inventory.groupBy("path", "file_name")
        .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "physical_type"))).alias("sig"))
        .select("path", "file_name", F.to_json("sig").alias("sig"))
        .collect()
    )
    inventory.unpersist()
    groups: dict[str, list[tuple[str, str]]] = {}
    for r in sigs:
        groups.setdefault(r["sig"], []).append((r["file_name"], r["path"]))
    run_id = run_id or uuid.uuid4().hex
    at = at if at is not None else datetime.now(timezone.utc)
    parts = []
    for files in sorted(groups.values(), key=min):
        df = spark.read.parquet(*[p for _, p in sorted(files)])
        renamed = df.select(*[F.col(f"`{c}`").alias(canon.get(c, c)) for c in df.columns])
        only = files[0][0] if len(files) == 1 else None
        parts.append(with_lineage(widen_numeric(with_source_file(renamed, only)), service, at, run_id))
    return parts


def load_landing_files(
    spark: SparkSession,
    paths: list[str],
    service: str = "yellow",
    at: datetime | Column | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Bronze rows of drifting monthly files as one DataFrame.

    The per-schema scans of ``landing_groups`` are unioned by name; a column a
    file lacks reads as NULL there.
    """
    return union_by_name(landing_groups(spark, paths, service, at, run_id))
