"""Columns whose values shift from one monthly file to the next.

Each file's columns are summed up in quantile sketches, which are small however
large the file, combine map-side and can be stored: a new file is then compared
with the sketches of the one before it, whose rows are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fareline.functions.exact import share_pct

# Items a sketch keeps: ranks are off by some 0.2 %. Quantiles by which two files are compared.
SKETCH_ITEMS, POINTS = 2000, 250
# Distance from which values count as shifted.
SHIFTED = 0.1


def value_sketches(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per landing file and numeric column its rows, its values (neither NULL nor NaN) and their quantile sketch."""
    names = [f.name for f in rows.schema if isinstance(f.dataType, NumericType)]
    values = {c: F.when(~F.isnan(F.col(f"`{c}`").cast("double")), F.col(f"`{c}`").cast("double")) for c in names}
    found = rows.groupBy(file_col).agg(
        F.count("*").alias("total"),
        *[F.struct(F.count(v).alias("present"), F.kll_sketch_agg_double(v, F.lit(SKETCH_ITEMS)).alias("sketch")).alias(f"column_{i}")
          for i, v in enumerate(values.values())],
    )
    columns = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"column_{i}.present"), F.col(f"column_{i}.sketch")) for i, c in enumerate(names)]))
    return found.select(F.col(file_col).alias("source_file"), "total", columns)


def _distance(one: str, other: str) -> Column:
    """The largest difference between the shares of values up to any number, in two sorted lists of quantiles."""
    def share(quantiles: str, x: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= x)) / POINTS

    return F.array_max(F.transform(F.array_union(one, other), lambda x: F.abs(share(one, x) - share(other, x))))


def value_drift(sketches: DataFrame) -> DataFrame:
    """Each file's columns compared with the file before it, in order of name.

    ``distance`` is 0 for values alike and 1 for values wholly apart, and NULL
    if either file has none; a column then drifted if only one of them has.
    """
    order = Window.partitionBy("column_name").orderBy("source_file")
    pairs = sketches.withColumn("before", F.lag(F.struct("source_file", "total", "present", "sketch")).over(order)).where("before is not null")
    both = (F.col("present") > 0) & (F.col("before.present") > 0)
    steps = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    for name, sketch in (("new", "sketch"), ("old", "before.sketch")):
        pairs = pairs.withColumn(name, F.when(both, F.kll_sketch_get_quantile_double(sketch, steps)))
    return pairs.select(
        "source_file",
        F.col("before.source_file").alias("previous_file"),
        "column_name",
        share_pct(F.col("total") - F.col("present"), F.col("total")).alias("missing_pct"),
        share_pct(F.col("before.total") - F.col("before.present"), F.col("before.total")).alias("previous_missing_pct"),
        F.when(both, _distance("new", "old")).alias("distance"),
        ((F.col("present") > 0) != (F.col("before.present") > 0)).alias("appeared"),
    ).select("*", F.coalesce(F.col("distance") > SHIFTED, "appeared").alias("drifted")).drop("appeared")
