"""What a load wrote, counted while it was written.

The names of the files are known before a load starts, so each gets counters of
its own that Spark observes on the rows as they pass to the writer. The report
needs no second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.functions.exact import share_pct

SCHEMA = "source_file string, total_rows bigint, valid_rows bigint"


class LoadCounts:
    """Counters of rows per landing file and in total, and of the valid ones if rows are flagged."""

    def __init__(self, files: list[str]) -> None:
        self.files, self.seen = sorted(set(files)), Observation()

    def watch(self, rows: DataFrame, file_col: str = "source_file") -> DataFrame:
        """``rows`` unchanged, but counted as they are written."""
        valid = F.col("is_valid_trip") if "is_valid_trip" in rows.columns else F.lit(True)
        counters = [F.count("*").alias("rows"), F.count_if(valid).alias("valid")]
        for i, name in enumerate(self.files):
            own = F.col(file_col) == F.lit(name)
            counters += [F.count_if(own).alias(f"rows_{i}"), F.count_if(own & valid).alias(f"valid_{i}")]
        return rows.observe(self.seen, *counters)

    def total(self) -> dict[str, int]:
        """Total, valid and invalid rows, once the write is over."""
        rows, valid = int(self.seen.get["rows"] or 0), int(self.seen.get["valid"] or 0)
        return {"total_rows": rows, "valid_rows": valid, "invalid_rows": rows - valid}

    def per_file(self, spark: SparkSession) -> DataFrame:
        """source_file, total_rows, valid_rows, invalid_rows and invalid_pct of each file that had rows."""
        seen = self.seen.get
        rows = [(name, int(seen[f"rows_{i}"] or 0), int(seen[f"valid_{i}"] or 0)) for i, name in enumerate(self.files)]
        report = spark.createDataFrame([r for r in rows if r[1]], SCHEMA)
        invalid = F.col("total_rows") - F.col("valid_rows")
        return report.select("*", invalid.alias("invalid_rows"), share_pct(invalid, F.col("total_rows")).alias("invalid_pct"))
