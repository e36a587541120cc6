"""Layers at fixed places that can be read at any time, also while a load runs or after one failed.

A load writes each table into a new folder below the table's place. When all of
them are written and tested, one entry in the ``releases`` folder makes them
current together. Readers look up the latest entry, so they see either the
tables before a load or those after it, never a mixture and never half a table.
What was read before keeps its files.

Nothing is deleted here. Folders that no current entry names can be removed by
the storage's own retention rules once no reader needs them; ``history`` lists
them.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.sources.layers import read_layer

ENTRY = "number long, table string, folder string, schema string, source string, published_at timestamp"


class NotReleased(LookupError):
    """Raised when no load has published the table yet."""


class Release:
    """The tables that one load writes below ``root`` and then publishes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def folder(self, table: str) -> str:
        """Where this load writes ``table``; no other load uses it."""
        return f"{self.root}/{table}/{self.name}"

    def publish(self, tables: dict[str, DataFrame], source: str = "") -> None:
        """Make the written tables current, all at once.

        The frames give the schemas; ``source`` may name the input that they
        were made from. Tables that this load doesn't name stay as they are.
        """
        latest = _entries(self.spark, self.root).agg(F.max("number")).first()[0] or 0
        now = datetime.now(timezone.utc)
        rows = [(latest + 1, name, self.folder(name), df.schema.json(), source, now) for name, df in tables.items()]
        # One file, which appears as a whole.
        self.spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").json(f"{self.root}/releases")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(ENTRY).json(f"{root.rstrip('/')}/releases")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRY)


def history(spark: SparkSession, root: str) -> DataFrame:
    """Every published table with its folder, source and time, and whether it is current."""
    entries = _entries(spark, root)
    latest = entries.groupBy("table").agg(F.max_by("folder", F.struct("number", "folder")).alias("folder")).withColumn("is_current", F.lit(True))
    return entries.drop("schema").join(latest, ["table", "folder"], "left").fillna(False, ["is_current"])


def current(spark: SparkSession, root: str, table: str, source: str | None = None) -> DataFrame:
    """The table as last published; with ``source``, only if it was made from that input."""
    entry = _entries(spark, root).where(F.col("table") == table).orderBy(F.desc("number"), F.desc("folder")).first()
    if entry is None or source not in (None, entry["source"]):
        raise NotReleased(f"{table} has not been published below {root}" + (f" from {source}" if source else ""))
    schema = StructType.fromJson(json.loads(entry["schema"]))
    return read_layer(spark, entry["folder"], schema=schema).select(*[f"`{c}`" for c in schema.names])


def input_state(spark: SparkSession, *paths: str) -> str:
    """A name for the files at ``paths`` as they are now; it changes when one is added, removed or rewritten.

    Only the list of files is read, not what they hold.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()
    return f"{','.join(paths)} ({state[0]} files, {state[1] & (2**64 - 1):016x})"
