"""Schema reports over a ``(file_name, ordinal, column_name, physical_type)`` inventory.

The inventory has one row per column of each landing file, read from the
footers (see ``fareline.sources.footers``). Reports are jobs over that table,
so they scale to landing zones with many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.names import DEFAULT_GLOB, matches_glob

NUMERIC_WIDENED = ["int", "bigint", "float"]
NUMERIC_ALL = NUMERIC_WIDENED + ["double"]

# Status labels of the raw-to-bronze column comparison, in Spanish as the
# exploration notebook shows them.
COMMON, ONLY_RAW, ONLY_BRONZE = "común", "solo_en_raw", "solo_en_bronze"
COMMON_SIDE = "comunes"


def in_scope_files(inventory: DataFrame, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Inventory rows of files whose name matches the glob."""
    return inventory.where(matches_glob("file_name", glob))


def _file_names(inventory: DataFrame) -> list[str]:
    # File names only: bounded by the number of landing files, not by data.
    return [r[0] for r in inventory.select("file_name").distinct().orderBy("file_name").collect()]


def schema_drift(inventory: DataFrame) -> DataFrame:
    """Columns missing from some file or declared with two or more types.

    Names are case-sensitive; absence counts as drift.
    """
    n_files = len(_file_names(inventory))
    per_col = inventory.groupBy("column_name").agg(
        F.count_distinct("file_name").alias("files_present"),
        F.array_sort(F.collect_set("physical_type")).alias("types"),
    )
    return per_col.where((F.col("files_present") < F.lit(n_files)) | (F.size("types") > 1))


def drift_detail(inventory: DataFrame) -> DataFrame:
    """Each drifting column's type in every file, NULL where the file lacks it."""
    files = _file_names(inventory)
    drifting = schema_drift(inventory).select("column_name")
    grid = drifting.select("column_name", F.explode(F.array(*[F.lit(f) for f in files])).alias("file_name"))
    return grid.join(
        inventory.select("column_name", "file_name", "physical_type"), ["column_name", "file_name"], "left"
    )


def widening_report(inventory: DataFrame) -> DataFrame:
    """Columns the bronze load widens to double, per file, with their type."""
    return inventory.where(F.col("physical_type").isin(*NUMERIC_WIDENED)).select(
        "file_name", "column_name", "physical_type", F.lit("double").alias("bronze_type")
    )


def merged_schema(inventory: DataFrame) -> DataFrame:
    """Bronze data columns after appending the files in name order.

    Names equal when lower-cased form one column, spelled as in the first
    file having it. Numeric types widen to double; otherwise the one
    declared type (types joined by '|' when they conflict).
    """
    types = F.array_sort(F.collect_set("physical_type"))
    all_numeric = F.forall("_types", lambda t: t.isin(*NUMERIC_ALL))
    first = F.min_by(F.struct("ordinal", "column_name"), "file_name")
    agg = inventory.groupBy(F.lower("column_name").alias("_key")).agg(
        first.alias("_first"),
        F.min("file_name").alias("first_file"),
        F.count_distinct("file_name").alias("files_present"),
        types.alias("_types"),
    )
    return agg.select(
        F.col("_first.column_name").alias("column_name"),
        F.when(all_numeric, F.lit("double")).otherwise(F.array_join("_types", "|")).alias("bronze_type"),
        "first_file",
        "files_present",
    )


def canonical_names(inventory: DataFrame) -> DataFrame:
    """(column_name, canonical) for every spelling: the first file's spelling wins."""
    merged = merged_schema(inventory).select(F.lower("column_name").alias("_key"), F.col("column_name").alias("canonical"))
    return inventory.select("column_name", F.lower("column_name").alias("_key")).distinct().join(merged, "_key").drop("_key")


def names_frame(spark, names: list[str]) -> DataFrame:
    """A one-column DataFrame of column names (schema metadata, not data)."""
    return spark.createDataFrame([(n,) for n in names], "name string")


def column_set_diff(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Names only in raw, only in bronze, and in both; each list sorted.

    ``raw`` and ``bronze`` have one column ``name``. Comparison is
    case-sensitive; sorting is by code point.
    """
    r = raw.select("name").distinct()
    b = bronze.select("name").distinct()
    sides = [
        (ONLY_RAW, r.subtract(b)),
        (ONLY_BRONZE, b.subtract(r)),
        (COMMON_SIDE, r.intersect(b)),
    ]
    out = None
    for label, names in sides:
        part = names.agg(F.array_sort(F.collect_list("name")).alias("column_names")).select(
            F.lit(label).alias("side"), "column_names"
        )
        out = part if out is None else out.unionByName(part)
    return out


def column_presence(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Presence of each name in raw and bronze with its status, sorted."""
    r = raw.select(F.col("name").alias("columna")).distinct().withColumn("en_raw", F.lit(True))
    b = bronze.select(F.col("name").alias("columna")).distinct().withColumn("en_bronze", F.lit(True))
    joined = r.join(b, "columna", "full")
    en_raw = F.coalesce("en_raw", F.lit(False))
    en_bronze = F.coalesce("en_bronze", F.lit(False))
    estado = F.when(en_raw & en_bronze, F.lit(COMMON)).when(en_raw, F.lit(ONLY_RAW)).otherwise(F.lit(ONLY_BRONZE))
    return joined.select(
        "columna", en_raw.alias("en_raw"), en_bronze.alias("en_bronze"), estado.alias("estado")
    ).orderBy("estado", "columna")


def column_mismatches(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Column presence rows other than the common ones, same order."""
    return column_presence(raw, bronze).where(F.col("estado") != F.lit(COMMON)).orderBy("estado", "columna")


def case_mismatches(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Pairs of raw and bronze names equal only when lower-cased."""
    r = raw.select(F.col("name").alias("raw_name")).distinct()
    b = bronze.select(F.col("name").alias("bronze_name")).distinct()
    return r.join(b, F.lower("raw_name") == F.lower("bronze_name")).where(F.col("raw_name") != F.col("bronze_name"))


# Reference SQL (DuckDB) of the schema reports, over the footer table.
_INVENTORY_SQL = "inv AS (SELECT * FROM landing_columns WHERE file_name GLOB 'yellow_tripdata_2023-*.parquet')"
_DRIFT_SQL = """drift AS (
    SELECT column_name, CAST(count(DISTINCT file_name) AS BIGINT) AS files_present,
        list_sort(list_distinct(list(physical_type))) AS types
    FROM inv GROUP BY column_name
    HAVING count(DISTINCT file_name) < (SELECT count(DISTINCT file_name) FROM inv)
        OR count(DISTINCT physical_type) > 1
)"""

SCHEMA_DRIFT_SQL = f"WITH {_INVENTORY_SQL}, {_DRIFT_SQL}\nSELECT * FROM drift"

DRIFT_DETAIL_SQL = f"""
WITH {_INVENTORY_SQL}, {_DRIFT_SQL}, files AS (SELECT DISTINCT file_name FROM inv)
SELECT d.column_name, f.file_name, i.physical_type
FROM drift d CROSS JOIN files f
LEFT JOIN inv i ON i.column_name = d.column_name AND i.file_name = f.file_name
"""

WIDENING_REPORT_SQL = f"""
WITH {_INVENTORY_SQL}
SELECT file_name, column_name, physical_type, 'double' AS bronze_type
FROM inv WHERE physical_type IN ('int', 'bigint', 'float')
"""

BRONZE_MERGED_SCHEMA_SQL = f"""
WITH {_INVENTORY_SQL}
SELECT arg_min(column_name, file_name) AS column_name,
    CASE WHEN bool_and(physical_type IN ('int', 'bigint', 'float', 'double')) THEN 'double'
         ELSE array_to_string(list_sort(list_distinct(list(physical_type))), '|') END AS bronze_type,
    min(file_name) AS first_file,
    CAST(count(DISTINCT file_name) AS BIGINT) AS files_present
FROM inv GROUP BY lower(column_name)
"""

_NAMES_SQL = """raw AS (
    SELECT DISTINCT column_name AS name FROM landing_columns WHERE file_name = 'yellow_tripdata_2023-03.parquet'
), bronze AS (
    SELECT column_name AS name FROM (DESCRIBE trip_records)
    UNION SELECT unnest(['ingestion_timestamp', 'service_type', 'year', 'month', 'batch_id'])
)"""

COLUMN_SET_DIFF_SQL = f"""
WITH {_NAMES_SQL}
SELECT 'solo_en_raw' AS side, COALESCE(list_sort(list(name)), []) AS column_names
FROM (SELECT name FROM raw EXCEPT SELECT name FROM bronze)
UNION ALL
SELECT 'solo_en_bronze', COALESCE(list_sort(list(name)), []) FROM (SELECT name FROM bronze EXCEPT SELECT name FROM raw)
UNION ALL
SELECT 'comunes', COALESCE(list_sort(list(name)), []) FROM (SELECT name FROM raw INTERSECT SELECT name FROM bronze)
"""

COLUMN_PRESENCE_SQL = f"""
WITH {_NAMES_SQL}
SELECT COALESCE(r.name, b.name) AS columna, r.name IS NOT NULL AS en_raw, b.name IS NOT NULL AS en_bronze,
    CASE WHEN r.name IS NOT NULL AND b.name IS NOT NULL THEN 'común'
         WHEN r.name IS NOT NULL THEN 'solo_en_raw' ELSE 'solo_en_bronze' END AS estado
FROM raw r FULL OUTER JOIN bronze b ON r.name = b.name
ORDER BY estado, columna
"""

COLUMN_MISMATCHES_SQL = f"SELECT * FROM ({COLUMN_PRESENCE_SQL}) WHERE estado <> 'común' ORDER BY estado, columna"

CASE_MISMATCHES_SQL = f"""
WITH {_NAMES_SQL}
SELECT r.name AS raw_name, b.name AS bronze_name
FROM raw r JOIN bronze b ON lower(r.name) = lower(b.name) AND r.name <> b.name
"""
