"""Copying a table into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class MissingTable(RuntimeError):
    """Raised when the table to export does not exist."""


def export_jdbc(
    spark: SparkSession,
    source_table: str,
    url: str,
    target_table: str,
    properties: dict[str, str],
) -> DataFrame:
    """Drop and recreate ``target_table`` from ``source_table``; return a read of it.

    The URL, credentials and driver class come from the caller. When the
    source table is missing, nothing is sent and the target is left as it
    was. Spark's overwrite mode drops the target and creates it with the
    source's columns only, so a rerun never doubles the rows.
    """
    if not spark.catalog.tableExists(source_table):
        raise MissingTable(f"table {source_table!r} does not exist; nothing exported")
    src = spark.table(source_table)
    src.write.jdbc(url, target_table, mode="overwrite", properties=properties)
    return spark.read.jdbc(url, target_table, properties=properties)
