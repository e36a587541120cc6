"""Structured Streaming jobs over trip rows arriving as Parquet files.

Each job is the batch operator applied to a streaming DataFrame, so stream and
batch results agree by construction:

- bronze and quarantine are appends to a file sink, whose commit log makes
  each micro-batch land exactly once across stops and restarts;
- per-file quality counts and the daily mart are streaming aggregations. No
  watermark is set, because late and misdated rows must still count; the state
  is one row per file or per date, so it stays small. Each micro-batch's
  complete result overwrites the output table, which makes a replayed batch
  harmless.

Runs use the available-now trigger: they take what has arrived, in
micro-batches, and stop; the next start resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.names import DEFAULT_GLOB
from fareline.operators.bronze import in_scope, widen_numeric, with_lineage
from fareline.operators.gold import daily_revenue_for_year
from fareline.operators.quality import quality_report_by_file
from fareline.operators.silver import invalid_trip_audit, to_silver


def trip_stream(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = 64
) -> DataFrame:
    """Trip rows of the Parquet files arriving in ``source_dir``.

    ``max_files_per_trigger`` bounds each micro-batch, so a backlog of many
    files is taken in steps of bounded size rather than in one batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _silver(rows: DataFrame, glob: str) -> DataFrame:
    return to_silver(widen_numeric(in_scope(rows, glob)))


def start_bronze_stream(
    rows: DataFrame,
    bronze_path: str,
    checkpoint: str,
    glob: str = DEFAULT_GLOB,
    service: str = "yellow",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append in-scope rows to bronze with lineage, one file-sink commit per batch.

    The batch id of a file derives from the bronze path and the file name, so
    it is the same in every micro-batch and every restart; the load time is
    that of the row's micro-batch.
    """
    bronze = with_lineage(widen_numeric(in_scope(rows, glob)), service, run_id=bronze_path)
    writer = (
        bronze.writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_quarantine_stream(
    rows: DataFrame, quarantine_path: str, checkpoint: str, glob: str = DEFAULT_GLOB, trigger: dict | None = None
) -> StreamingQuery:
    """Append each invalid in-scope row, with its failed rules, to the quarantine."""
    bad = invalid_trip_audit(_silver(rows, glob))
    writer = (
        bad.writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_aggregate_stream(
    result: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain a streaming aggregate's complete result at ``out_path``."""
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_sink(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_quality_counts_stream(
    rows: DataFrame, out_path: str, checkpoint: str, glob: str = DEFAULT_GLOB, trigger: dict | None = None
) -> StreamingQuery:
    """Running per-file total, valid and invalid counts with the invalid percent."""
    return start_aggregate_stream(quality_report_by_file(_silver(rows, glob)), out_path, checkpoint, trigger)


def start_daily_revenue_stream(
    rows: DataFrame,
    out_path: str,
    checkpoint: str,
    year: int = 2023,
    glob: str = DEFAULT_GLOB,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The year's daily mart, updated per micro-batch from exact running sums."""
    return start_aggregate_stream(daily_revenue_for_year(_silver(rows, glob), year), out_path, checkpoint, trigger)
