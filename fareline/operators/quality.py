"""Data-quality reports and checks over silver rows and the mart.

Checks return their failures as rows, so an empty result is a pass; the
report variants count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.exact import share_pct
from fareline.functions.names import PERIOD_PATTERN
from fareline.functions.rules import RULE_NAMES, rule_holds
from fareline.functions.sql_exact import sql_pct
from fareline.operators.silver import SILVER_ROWS_SQL


class DataTestFailure(RuntimeError):
    """Raised when a data test of a built table finds failures."""


def _report(grouped_or_df, keys: list[str]) -> DataFrame:
    agg = grouped_or_df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_valid_trip")).alias("valid_rows"),
    )
    invalid = F.col("total_rows") - F.col("valid_rows")
    return agg.select(
        *keys,
        "total_rows",
        "valid_rows",
        invalid.alias("invalid_rows"),
        F.coalesce(share_pct(invalid, F.col("total_rows")), F.lit(0.0)).alias("invalid_pct"),
    )


def quality_report(silver: DataFrame) -> DataFrame:
    """One row: total, valid, invalid rows and invalid percent (0 when empty)."""
    return _report(silver, [])


def quality_report_by_file(silver: DataFrame) -> DataFrame:
    """The quality report per source file."""
    return _report(silver.groupBy("source_file"), ["source_file"])


def rule_failure_counts(silver: DataFrame, rules=None) -> DataFrame:
    """Rows failing each validity rule (false or NULL), in one pass."""
    names = [n for n, _ in rules] if rules else RULE_NAMES
    wide = silver.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~rule_holds(n, rules)).alias(n) for n in names],
    )
    long = wide.unpivot("_rows", names, "rule", "failing_rows")
    return long.select(
        "rule",
        "failing_rows",
        F.coalesce(share_pct(F.col("failing_rows"), F.col("_rows")), F.lit(0.0)).alias("pct_of_rows"),
    )


def out_of_period_trips(silver: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month, by both."""
    file_month = F.concat_ws(
        "-",
        F.regexp_extract("source_file", PERIOD_PATTERN, 1),
        F.regexp_extract("source_file", PERIOD_PATTERN, 2),
    )
    file_month = F.when(F.regexp_extract("source_file", PERIOD_PATTERN, 1) != "", file_month).otherwise("")
    pickup_month = F.date_format("pickup_datetime", "yyyy-MM")
    rows = silver.where(F.col("pickup_datetime").isNotNull()).select(
        "source_file", pickup_month.alias("pickup_month"), file_month.alias("_file_month"), "is_valid_trip"
    )
    return (
        rows.where(F.col("pickup_month") != F.col("_file_month"))
        .groupBy("source_file", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("is_valid_trip")).alias("valid_trips"))
    )


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values occurring more than once; NULL keys are left to not-null checks."""
    return df.dropna(subset=cols).groupBy(*cols).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows with NULL in ``col``."""
    return df.where(F.col(col).isNull())


def mart_data_tests(mart: DataFrame, key: str = "pickup_date", counted: str = "total_trips") -> DataFrame:
    """The mart's three tests with failure counts, from one pass over the mart.

    unique(key): distinct non-NULL keys seen more than once;
    not_null(key), not_null(counted): rows with NULL there.
    """
    per_key = mart.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(counted).isNull()).alias("_null_counted")
    )
    totals = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("u"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nk"),
        F.coalesce(F.sum("_null_counted"), F.lit(0)).cast("bigint").alias("nc"),
    )
    def test_row(test: str, column: str, failures: str):
        return F.struct(F.lit(test).alias("test"), F.lit(column).alias("column_name"), F.col(failures).alias("failures"))

    rows = totals.select(
        F.inline(F.array(test_row("unique", key, "u"), test_row("not_null", key, "nk"), test_row("not_null", counted, "nc")))
    )
    return rows.select("test", "column_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def raise_on_failures(tests: DataFrame) -> DataFrame:
    """Raise DataTestFailure if any test row has passed = false; else return it.

    The test table has one row per test, so collecting it is bounded.
    """
    results = tests.collect()
    failed = [r for r in results if not r["passed"]]
    if failed:
        desc = ", ".join(f"{r['test']}({r['column_name']})={r['failures']}" for r in failed)
        raise DataTestFailure(f"data tests failed: {desc}")
    return tests


def layer_row_counts(layers: dict[str, DataFrame], mart: DataFrame | None = None) -> DataFrame:
    """Row count of each named layer, plus the mart's summed trips."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count") for name, df in layers.items()]
    if mart is not None:
        parts.append(
            mart.agg(F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("row_count")).select(
                F.lit("mart_trips").alias("layer"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of the reports, over the silver rows of the in-scope
# files. Each validity rule as a SQL predicate, in rule order.
RULES_SQL = [
    ("pickup_not_null", "pickup_datetime IS NOT NULL"),
    ("dropoff_not_null", "dropoff_datetime IS NOT NULL"),
    ("dropoff_after_pickup", "dropoff_datetime > pickup_datetime"),
    ("distance_non_negative", "trip_distance >= 0"),
    ("fare_non_negative", "fare_amount >= 0"),
    ("total_non_negative", "total_amount >= 0"),
    ("passengers_non_negative", "passenger_count >= 0"),
    ("pickup_zone_not_null", "pickup_location_id IS NOT NULL"),
    ("dropoff_zone_not_null", "dropoff_location_id IS NOT NULL"),
]

_REPORT_COLUMNS_SQL = f"""
    CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE is_valid_trip) AS BIGINT) AS valid_rows,
    CAST(count(*) FILTER (WHERE NOT is_valid_trip) AS BIGINT) AS invalid_rows,
    COALESCE({sql_pct("count(*) FILTER (WHERE NOT is_valid_trip)", "count(*)")}, 0.0) AS invalid_pct"""

QUALITY_REPORT_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT {_REPORT_COLUMNS_SQL}
FROM silver
"""

QUALITY_REPORT_BY_FILE_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT source_file, {_REPORT_COLUMNS_SQL}
FROM silver
GROUP BY source_file
"""

RULE_FAILURE_COUNTS_SQL = (
    f"WITH {SILVER_ROWS_SQL},\ncounts AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE NOT COALESCE({p}, FALSE)) AS {name}" for name, p in RULES_SQL)
    + " FROM silver)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, CAST({name} AS BIGINT) AS failing_rows, "
        f"COALESCE({sql_pct(name, 'n')}, 0.0) AS pct_of_rows FROM counts"
        for name, _ in RULES_SQL
    )
)

INVALID_TRIP_AUDIT_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT source_file, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pickup_location_id, dropoff_location_id, fare_amount, total_amount,
    list_filter([{", ".join(f"CASE WHEN NOT COALESCE({p}, FALSE) THEN '{name}' END" for name, p in RULES_SQL)}],
        lambda x: x IS NOT NULL) AS failed_rules
FROM silver
WHERE NOT is_valid_trip
"""

OUT_OF_PERIOD_TRIPS_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT source_file, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
    CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE is_valid_trip) AS BIGINT) AS valid_trips
FROM silver
WHERE pickup_datetime IS NOT NULL
  AND strftime(pickup_datetime, '%Y-%m') <> CASE WHEN year <> '' THEN year || '-' || month ELSE '' END
GROUP BY 1, 2
"""

MART_DATA_TESTS_TEMPLATE_SQL = """
WITH mart AS ({mart}),
per_key AS (SELECT pickup_date, count(*) AS n, count(*) FILTER (WHERE total_trips IS NULL) AS null_trips
            FROM mart GROUP BY pickup_date),
totals AS (
    SELECT CAST(count(*) FILTER (WHERE pickup_date IS NOT NULL AND n > 1) AS BIGINT) AS u,
        CAST(COALESCE(sum(n) FILTER (WHERE pickup_date IS NULL), 0) AS BIGINT) AS nk,
        CAST(COALESCE(sum(null_trips), 0) AS BIGINT) AS nc
    FROM per_key
)
SELECT 'unique' AS test, 'pickup_date' AS column_name, u AS failures, u = 0 AS passed FROM totals
UNION ALL SELECT 'not_null', 'pickup_date', nk, nk = 0 FROM totals
UNION ALL SELECT 'not_null', 'total_trips', nc, nc = 0 FROM totals
"""

LAYER_ROW_RECONCILIATION_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT 'landing' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM silver
UNION ALL SELECT 'bronze', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'silver_valid', CAST(count(*) FILTER (WHERE is_valid_trip) AS BIGINT) FROM silver
UNION ALL SELECT 'mart_trips', CAST(count(*) FILTER (WHERE is_valid_trip AND pickup_date IS NOT NULL) AS BIGINT) FROM silver
"""

SILVER_PARTITION_COUNTS_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT year, month, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE is_valid_trip) AS BIGINT) AS valid_rows
FROM silver GROUP BY year, month
"""
