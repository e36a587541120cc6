"""Dashboard queries over the mart: headline figures, series and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.exact import as_decimal, fits_decimal
from fareline.operators.gold import DAILY_REVENUE_2023_SQL, DAILY_REVENUE_ALL_YEARS_SQL

# Share column -> chart label of the payment-mix series.
PAYMENT_LABELS = {"card_payment_share_pct": "Tarjeta", "cash_payment_share_pct": "Efectivo"}


# Decimal places of the mart's figures, which the headline sums exactly.
MART_PLACES = 2


def _plain_mean(c: str):
    """Mean over days of a daily figure, skipping NULL and NaN days.

    The days' two-decimal values are summed exactly, then divided as doubles.
    A finite value beyond the decimal range (or an infinity) makes it a
    plain double mean.
    """
    exact = as_decimal(c, MART_PLACES)
    n = F.count(exact)
    mean = F.when(n > 0, F.sum(exact).cast("double") / n.cast("double"))
    beyond = F.count_if(~F.isnan(c) & ~fits_decimal(c))
    return F.when(beyond > 0, F.avg(F.when(~F.isnan(c), F.col(c)))).otherwise(mean)


def _plain_total(c: str):
    """Exact sum of a daily figure; a plain double sum when a value has no decimal form."""
    beyond = F.count_if(~fits_decimal(c))
    return F.when(beyond > 0, F.sum(c)).otherwise(F.sum(as_decimal(c, MART_PLACES)).cast("double"))


def headline_kpis(mart: DataFrame) -> DataFrame:
    """Total revenue and trips, and unweighted means of daily fare and distance.

    Means are over days, not trips, and skip NULL and NaN days. Nothing is
    rounded further. An empty mart gives no row.
    """
    revenue = _plain_total("total_revenue")
    agg = mart.agg(
        F.count(F.lit(1)).alias("_days"),
        revenue.alias("total_revenue"),
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        _plain_mean("avg_fare").alias("avg_fare"),
        _plain_mean("avg_trip_distance").alias("avg_trip_distance"),
    )
    return agg.where(F.col("_days") > 0).drop("_days")


def revenue_series(mart: DataFrame) -> DataFrame:
    """Each mart date as a midnight timestamp with its revenue."""
    return mart.select(F.col("pickup_date").cast("timestamp_ntz").alias("pickup_date"), "total_revenue")


def payment_share_series(mart: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Card and cash shares in long form, one labelled row per share and date.

    ``unpivot`` keeps NULL shares as rows.
    """
    labels = labels or PAYMENT_LABELS
    long = mart.unpivot("pickup_date", list(labels), "_share", "Porcentaje")
    lookup = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return long.select("pickup_date", F.try_element_at(lookup, F.col("_share")).alias("Metodo_Pago"), "Porcentaje")


def chronological(mart: DataFrame) -> DataFrame:
    """The mart by date, oldest first."""
    return mart.orderBy(F.col("pickup_date").asc_nulls_last())


def latest_first(mart: DataFrame) -> DataFrame:
    """The mart by date, latest first."""
    return mart.orderBy(F.col("pickup_date").desc_nulls_last())


def earliest(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest dates, ascending: a top-k, not a full sort."""
    return chronological(mart).limit(n)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in the given order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# Reference SQL (DuckDB) of the dashboard queries, over the 2023 mart.
def _over_mart(select: str, mart_sql: str = DAILY_REVENUE_2023_SQL) -> str:
    return f"WITH mart AS ({mart_sql})\n{select}"


def _sql_day_cents(col: str) -> str:
    return f"sum(CASE WHEN abs({col}) < 1e16 THEN CAST(round({col} * 100) AS BIGINT) END)"


def _sql_plain_mean(col: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE NOT isnan({col}) AND NOT abs({col}) < 1e16) > 0 "
        f"THEN avg(CASE WHEN NOT isnan({col}) THEN {col} END) "
        f"ELSE (CAST({_sql_day_cents(col)} AS DOUBLE) / 100) "
        f"/ CAST(NULLIF(count(*) FILTER (WHERE abs({col}) < 1e16), 0) AS DOUBLE) END"
    )


HEADLINE_KPIS_SQL = _over_mart(f"""
SELECT
    CASE WHEN count(*) FILTER (WHERE NOT abs(total_revenue) < 1e16) > 0 THEN sum(total_revenue)
         ELSE CAST({_sql_day_cents("total_revenue")} AS DOUBLE) / 100 END AS total_revenue,
    CAST(sum(total_trips) AS BIGINT) AS total_trips,
    {_sql_plain_mean("avg_fare")} AS avg_fare,
    {_sql_plain_mean("avg_trip_distance")} AS avg_trip_distance
FROM mart
HAVING count(*) > 0
""")

REVENUE_SERIES_SQL = _over_mart("SELECT CAST(pickup_date AS TIMESTAMP) AS pickup_date, total_revenue FROM mart")

PAYMENT_SHARE_SERIES_SQL = _over_mart("""
SELECT pickup_date, 'Tarjeta' AS Metodo_Pago, card_payment_share_pct AS Porcentaje FROM mart
UNION ALL
SELECT pickup_date, 'Efectivo', cash_payment_share_pct FROM mart
""")

MART_LATEST_FIRST_SQL = _over_mart("SELECT * FROM mart ORDER BY pickup_date DESC")

MART_TOP10_SQL = _over_mart("SELECT * FROM mart ORDER BY pickup_date LIMIT 10", DAILY_REVENUE_ALL_YEARS_SQL)
