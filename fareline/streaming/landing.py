"""Monthly landing files as a stream: each is loaded into bronze once, under its own schema.

What streams are the files' names. Each micro-batch reads the files it names and
writes each to its own partition of bronze, so a batch that is repeated after a
stop writes the same rows to the same place. The checkpoint knows which files
have been loaded.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fareline.functions.names import DEFAULT_GLOB, landing_path
from fareline.operators.bronze import with_lineage, with_source_file
from fareline.sources.layers import replace_partitions

FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
PARTITION = "landing_file"


def conformed(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` with its spellings and types, NULL where ``df`` lacks one, and then any others of ``df``."""
    own = {c.lower(): c for c in df.columns}
    known = [
        (F.col(f"`{own.pop(f.name.lower())}`") if f.name.lower() in own else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*known, *[f"`{c}`" for c in own.values()])


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    schema: StructType,
    glob: str = DEFAULT_GLOB,
    service: str = "yellow",
    files_per_batch: int = 64,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load the landing files that match ``glob`` as they arrive.

    ``schema`` has bronze's data columns, ``source_file`` first. A file's
    batch id depends on its name and the bronze table only, so it outlasts
    restarts. By default the stream takes what is there and ends.
    """
    # Only the names are read: the column with the contents is never asked for.
    names = (
        spark.readStream.format("binaryFile").schema(FILES_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch))
        .load(f"{landing_dir.rstrip('/')}/{glob}").select("path")
    )

    def load(batch: DataFrame, _batch_id: int) -> None:
        # At most files_per_batch names.
        paths = [r[0] for r in batch.select(landing_path("path")).distinct().collect()]
        now = datetime.now(timezone.utc)
        for path in sorted(paths):
            name = path.rstrip("/").rsplit("/", 1)[-1]
            rows = conformed(with_source_file(batch.sparkSession.read.parquet(path), name), schema)
            bronze = with_lineage(rows, service, now, bronze_path)
            replace_partitions(bronze.withColumn(PARTITION, F.col("source_file")), bronze_path, by=(PARTITION,))

    writer = names.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_landed(spark: SparkSession, bronze_path: str, columns: StructType) -> DataFrame:
    """The bronze table that the stream wrote, with the given columns."""
    return spark.read.schema(columns).parquet(bronze_path).select(*columns.names)
