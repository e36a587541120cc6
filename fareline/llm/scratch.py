"""Intermediate tables of a job, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareline.session import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    The written table cuts the lineage: later jobs neither repeat the work nor
    depend on the executors that did it.
    """
    path = fresh_dir(df.sparkSession, "llm", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
