"""Profiles of raw and bronze rows: presence, distinct values, samples, copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fareline.functions.sketch import LG_CONFIG_K, approx_distinct
from fareline.operators.joins import join_small, snapshot


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _present(df: DataFrame, name: str) -> Column:
    """Neither NULL nor NaN; blank strings are present."""
    c = _q(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def non_null_profile(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-missing count per column, omitting columns with none, in one pass."""
    columns = columns or rows.columns
    wide = rows.agg(*[F.count_if(_present(rows, c)).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_missing")) for i, c in enumerate(columns)])
    return wide.select(F.inline(pairs)).where(F.col("non_missing") > 0)


def non_null_profile_by_file(rows: DataFrame, columns: list[str] | None = None, file_col: str = "source_file") -> DataFrame:
    """Non-missing count per file and column; absent pairs omitted."""
    columns = columns or [c for c in rows.columns]
    wide = rows.groupBy(file_col).agg(*[F.count_if(_present(rows, c)).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_missing")) for i, c in enumerate(columns)])
    return wide.select(file_col, F.inline(pairs)).where(F.col("non_missing") > 0)


def approx_distinct_profile(df: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Per column: exact non-NULL count and approximate distinct count.

    One pass with one HyperLogLog sketch per column (DataSketches, 2^12
    buckets, relative error about 1.6 %); sketches merge map-side, so the
    shuffle carries one small sketch per column and task.
    """
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(_q(c)).alias(f"n{i}"))
        aggs.append(approx_distinct(df, c, lg_config_k).alias(f"d{i}"))
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null"),
                F.col(f"d{i}").alias("approx_distinct"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(pairs))


def _normalized(df: DataFrame, cols: list[str]) -> list[Column]:
    """Columns as grouping compares them: -0.0 as 0.0 (NaN hashes alike)."""
    out = []
    for c in cols:
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            out.append(F.when(_q(c) == 0, F.lit(0.0).cast(df.schema[c].dataType)).otherwise(_q(c)))
        else:
            out.append(_q(c))
    return out


def duplicate_trip_rows(rows: DataFrame) -> DataFrame:
    """Groups of two or more identical rows with their number of copies.

    NULL equals NULL and NaN equals NaN, as in grouping. A first pass
    shuffles only 64-bit row hashes (combined map-side) to find hashes seen
    twice. A semi-join on them leaves the candidate rows, and only those are
    grouped exactly. Hash collisions only add candidates; the exact grouping
    and its count filter decide.
    """
    cols = rows.columns
    h = F.xxhash64(*_normalized(rows, cols)).alias("_h")
    repeated = rows.select(h).groupBy("_h").count().where(F.col("count") > 1).select("_h")
    candidates = join_small(rows.select("*", h), repeated, "_h", "left_semi").drop("_h")
    grouped = candidates.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1)


def _uniform(seed: int, cols: list[Column]) -> Column:
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sample_per_file(rows: DataFrame, n: int = 5, seed: int = 42, file_col: str = "source_file") -> DataFrame:
    """Exactly min(n, rows of the file) repeatable rows per file, without replacement.

    Each row gets a seeded hash-uniform key; the sample is the n smallest keys
    per file. A per-file threshold keeps only a few times n candidates, so
    the final ranking window holds a bounded number of rows per file. If a
    file ends up with fewer candidates than it needs, its threshold is
    raised and the pass repeated, so the result is exact.
    """
    cols = rows.columns
    keyed = rows.select("*", _uniform(seed, _normalized(rows, cols)).alias("_u"))
    sizes = snapshot(rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("_size")))
    want = max(3 * n, n + 30)
    factor = 1.0
    while True:
        thresholds = sizes.select(
            file_col,
            "_size",
            F.least(F.lit(1.0), F.lit(want * factor) / F.col("_size")).alias("_t"),
        )
        candidates = snapshot(
            join_small(keyed, thresholds, file_col).where((F.col("_u") < F.col("_t")) | (F.col("_t") >= 1.0))
        )
        got = candidates.groupBy(file_col).agg(F.count(F.lit(1)).alias("_got"))
        short = sizes.join(got, file_col, "left").where(
            F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_size"), F.lit(n))
        )
        if short.isEmpty():
            break
        factor *= 4.0
    order = [F.col("_u")] + [_q(c).asc_nulls_first() for c in cols]
    ranked = candidates.select(*cols, "_u", F.row_number().over(Window.partitionBy(file_col).orderBy(*order)).alias("_rn"))
    return ranked.where(F.col("_rn") <= n).select(*cols)


def file_shapes(rows: DataFrame, columns: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows per file, with the number of columns its footer lists."""
    n_rows = rows.groupBy(F.col(file_col).alias("file_name")).agg(F.count(F.lit(1)).alias("n_rows"))
    n_cols = columns.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_columns"))
    return n_rows.join(n_cols, "file_name", "left").select(
        "file_name", "n_rows", F.coalesce("n_columns", F.lit(0)).cast("bigint").alias("n_columns")
    )


# Reference SQL (DuckDB) of the profiles over the raw rows of the in-scope
# files. Columns of the trip table and whether they are floating point.
TRIP_COLUMNS_SQL = [
    ("source_file", False), ("VendorID", False), ("tpep_pickup_datetime", False),
    ("tpep_dropoff_datetime", False), ("passenger_count", True), ("trip_distance", True),
    ("RatecodeID", True), ("store_and_fwd_flag", False), ("PULocationID", False),
    ("DOLocationID", False), ("payment_type", False), ("fare_amount", True), ("extra", True),
    ("mta_tax", True), ("tip_amount", True), ("tolls_amount", True),
    ("improvement_surcharge", True), ("total_amount", True), ("congestion_surcharge", True),
    ("airport_fee", True), ("note", False),
]
_IN_SCOPE = "source_file GLOB 'yellow_tripdata_2023-*.parquet'"


def _present_sql(col: str, floating: bool) -> str:
    return f"{col} IS NOT NULL AND NOT isnan({col})" if floating else f"{col} IS NOT NULL"


NON_NULL_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_present_sql(c, fl)}) AS BIGINT) AS non_missing "
    f"FROM trip_records WHERE {_IN_SCOPE}"
    for c, fl in TRIP_COLUMNS_SQL
) + "\n) WHERE non_missing > 0"

NON_NULL_PROFILE_BY_FILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_present_sql(c, fl)}) AS BIGINT) AS non_missing "
    f"FROM trip_records WHERE {_IN_SCOPE} GROUP BY source_file"
    for c, fl in TRIP_COLUMNS_SQL
) + "\n) WHERE non_missing > 0"

DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {", ".join(c for c, _ in TRIP_COLUMNS_SQL)}, CAST(count(*) AS BIGINT) AS copies
FROM trip_records WHERE {_IN_SCOPE}
GROUP BY ALL
HAVING count(*) > 1
"""

FILE_SHAPES_SQL = f"""
SELECT r.source_file AS file_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(COALESCE(max(c.n), 0) AS BIGINT) AS n_columns
FROM trip_records r
LEFT JOIN (SELECT file_name, count(*) AS n FROM landing_columns GROUP BY file_name) c ON c.file_name = r.source_file
WHERE r.{_IN_SCOPE}
GROUP BY r.source_file
"""
