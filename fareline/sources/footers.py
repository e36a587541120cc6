"""Columns and shapes of landing files, as Spark reads them from the footers.

Each landing file is one Parquet file, or a folder named like one that holds its
parts. Spark's own reader opens them, so they may lie in any store that Spark
knows. The inventory has one row per column of each landing file: ``(path,
file_name, ordinal, column_name, physical_type)`` with Spark type names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.functions.names import landing_name

INVENTORY_SCHEMA = "path string, file_name string, ordinal int, column_name string, physical_type string"
# Footers asked for at the same time.
AT_ONCE = 16


def file_schemas(spark: SparkSession, paths: list[str]) -> dict[str, StructType]:
    """Each landing file's own schema, from one footer of it."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(zip(paths, pool.map(lambda path: spark.read.parquet(path).schema, paths), strict=True))


def read_footers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The column inventory of the given landing files: a few rows per file."""
    rows = [
        (path, path.rstrip("/").rsplit("/", 1)[-1], i, field.name, field.dataType.simpleString())
        for path, schema in file_schemas(spark, paths).items()
        for i, field in enumerate(schema.fields, 1)
    ]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def schema_inventory(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_name, ordinal, column_name, physical_type)`` of each file's columns."""
    return read_footers(spark, paths).select("file_name", "ordinal", "column_name", "physical_type")


def file_shapes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_name, n_rows, n_columns)`` of each landing file; no column is read for the row counts."""
    columns = read_footers(spark, paths).groupBy("file_name").agg(F.count("*").alias("n_columns"))
    rows = spark.read.parquet(*paths).groupBy(landing_name().alias("file_name")).agg(F.count("*").alias("n_rows"))
    return columns.join(rows, "file_name", "left").select("file_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_columns")
