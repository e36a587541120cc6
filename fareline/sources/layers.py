"""Reading and writing the bronze, silver and gold layers.

Formats are a parameter; Parquet is the default, as no table format such as
Delta is assumed to be installed. Writes replace or append through Spark's own
writer modes; nothing here deletes files by hand. Loads that others read from
write to new folders and publish them (see ``fareline.sources.releases``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PARTITION_COLUMNS = ("year", "month")
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that a task writes side by side: the months of a year.
OPEN_FILES = 12


class SamePathError(ValueError):
    """Raised when a job would overwrite the table it reads."""


def _plain(path: str) -> str:
    return path.rstrip("/").replace("file:", "").replace("///", "/").replace("//", "/")


def check_not_reading(df: DataFrame, out_path: str) -> None:
    """Reject writing to a folder that holds files ``df`` reads.

    Overwriting the input would delete it before it is read.
    """
    out = _plain(out_path)
    for f in df.inputFiles():
        if _plain(f) == out or _plain(f).startswith(out + "/"):
            raise SamePathError(f"output {out_path} holds input file {f}")


def read_layer(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    string_partitions: tuple[str, ...] = PARTITION_COLUMNS,
    merge_schema: bool = True,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a layer, keeping partition values such as month '01' as strings.

    Pass the ``schema`` where it is known, such as after a write. Otherwise the
    one found in the files is read first, from the footers of all of them.
    """
    found = schema
    if found is None:
        reader = spark.read.format(fmt)
        if fmt == "parquet" and merge_schema:
            reader = reader.option("mergeSchema", "true")
        found = reader.load(path).schema
    fields = [
        StructField(f.name, StringType(), True) if f.name in string_partitions else f for f in found.fields
    ]
    df = spark.read.format(fmt).schema(StructType(fields)).load(path)
    # An empty partition value is stored under the name that stands for NULL.
    periods = [c for c in df.columns if c in string_partitions]
    return df.withColumns({c: F.coalesce(c, F.lit("")) for c in periods}) if periods else df


def full_refresh(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path``: earlier rows and schema are discarded."""
    w = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        w = w.option("overwriteSchema", "true")
    w.save(path)


@contextmanager
def _without_sorting(spark: SparkSession) -> Iterator[None]:
    """Let each task keep a file open per partition, instead of sorting all its rows by partition first.

    A sort holds a task's rows in memory, while a few open files hold what they
    have not yet written. Only a task that meets more than ``OPEN_FILES``
    partitions sorts the rest. A session's own setting is left as it is.
    """
    before = spark.conf.get(OPEN_FILES_SETTING, "0")
    if int(before) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = PARTITION_COLUMNS, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``, laid out by the ``by`` columns.

    Rows are not reshuffled: each task writes the periods it holds, and a
    landing file's rows share one period, so tasks write few files.
    """
    with _without_sorting(df.sparkSession):
        df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).save(path)


def replace_partitions(df: DataFrame, path: str, by: tuple[str, ...] = PARTITION_COLUMNS, fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched.

    Dynamic overwrite stages the new files and swaps partitions at commit, so
    a stopped job leaves the old partition and a rerun replaces it again.
    """
    with _without_sorting(df.sparkSession):
        df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).save(path)


def _existing_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    try:
        return spark.read.format(fmt).option("mergeSchema", "true").load(path).columns
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise


def align_spelling(df: DataFrame, existing: list[str]) -> DataFrame:
    """Rename columns equal to an existing column up to case to its spelling."""
    by_lower = {c.lower(): c for c in existing}
    renames = {c: by_lower[c.lower()] for c in df.columns if c.lower() in by_lower and by_lower[c.lower()] != c}
    return df.withColumnsRenamed(renames) if renames else df


def append_evolving(
    df: DataFrame, path: str, fmt: str = "parquet", by: tuple[str, ...] | None = None, existing: list[str] | None = None
) -> None:
    """Append a batch; new columns extend the table (merged on read).

    Columns spelled like an existing column up to case take the table's
    spelling first, so one column never splits into two. Pass the table's
    ``existing`` columns where they are known; else all footers are read.
    """
    df = align_spelling(df, _existing_columns(df.sparkSession, path, fmt) if existing is None else existing)
    w = df.write.format(fmt).mode("append")
    if fmt == "delta":
        w = w.option("mergeSchema", "true")
    if by:
        w = w.partitionBy(*by)
    w.save(path)


def staging_view(df: DataFrame, name: str) -> DataFrame:
    """Expose rows to SQL unchanged under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def name_table(spark: SparkSession, name: str, path: str, schema: StructType, fmt: str = "parquet") -> None:
    """Let the catalog's table ``name`` stand for the files at ``path``.

    A table of the same schema is switched in one step, so readers always find
    it; it is made anew only where the schema changed.
    """
    if spark.catalog.tableExists(name):
        known = [(f.name, f.dataType) for f in spark.table(name).schema]
        if known == [(f.name, f.dataType) for f in schema]:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
            spark.catalog.refreshTable(f"`{name}`")
            return
        spark.sql(f"DROP TABLE `{name}`")
    spark.catalog.createTable(name, path=path, source=fmt)


def materialize_table(
    df: DataFrame, name: str, path: str, fmt: str = "parquet", check: Callable[[DataFrame], object] | None = None
) -> DataFrame:
    """Store ``df`` in a new folder below ``path`` and make it the named table; return a read of it.

    The name is switched once the rows are written and ``check``, if given, has
    passed them without raising. What was read from the table before keeps its
    files, so ``df`` may read the table it replaces.
    """
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(folder)
    stored = spark.read.format(fmt).schema(df.schema).load(folder)
    if check:
        check(stored)
    name_table(spark, name, folder, df.schema, fmt)
    return stored


def materialize_sql(spark: SparkSession, sql: str, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Store the result of a SQL query (over views such as the staging view) as a named table."""
    return materialize_table(spark.sql(sql), name, path, fmt)


def load_mart(spark: SparkSession, name: str, schema: str, cache: bool = True) -> DataFrame:
    """The whole named table, cached; an empty frame of ``schema`` if absent."""
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], schema)
    df = spark.table(name)
    return df.cache() if cache else df
