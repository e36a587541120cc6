"""Gold: the daily revenue mart and the daily reports built beside it.

Each report is one grouped aggregate over silver rows. Every aggregate is a
count, an exact decimal sum, a flag count or a mergeable sketch, so Spark
combines it map-side and the shuffle carries one small row per group and
task, however skewed the dates or zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.exact import as_units, exact_mean, exact_sum, fits_decimal, round_quotient, share_pct
from fareline.functions.sketch import approx_distinct
from fareline.functions.sql_exact import sql_cents, sql_mean, sql_share, sql_total
from fareline.operators.quality import MART_DATA_TESTS_TEMPLATE_SQL
from fareline.operators.silver import (
    SILVER_ROWS_SQL,
    filter_event_year,
    filter_outside_year,
    valid_trips,
)

MART_COLUMNS = [
    "pickup_date",
    "total_trips",
    "total_revenue",
    "avg_fare",
    "avg_tip",
    "avg_trip_distance",
    "avg_trip_duration_minutes",
    "card_payment_share_pct",
    "cash_payment_share_pct",
]

MART_SCHEMA = (
    "pickup_date date, total_trips bigint, total_revenue double, avg_fare double, "
    "avg_tip double, avg_trip_distance double, avg_trip_duration_minutes double, "
    "card_payment_share_pct double, cash_payment_share_pct double"
)

# Payment codes of the two share columns: 1 card, 2 cash.
CARD, CASH = 1, 2


def payment_shares(codes: dict[str, int] | None = None):
    """Aggregates: percent of the group's rows paid with each code.

    Other and NULL codes stay in the denominator.
    """
    codes = codes or {"card_payment_share_pct": CARD, "cash_payment_share_pct": CASH}
    n = F.count(F.lit(1))
    return [share_pct(F.count_if(F.col("payment_type") == F.lit(code)), n).alias(name) for name, code in codes.items()]


def mart_aggregates():
    """The eight mart figures of a group of valid trips."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("tip_amount").alias("avg_tip"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        exact_mean("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        *payment_shares(),
    ]


def daily_revenue(silver: DataFrame) -> DataFrame:
    """One mart row per pickup date of the valid trips of any year."""
    return valid_trips(silver).groupBy("pickup_date").agg(*mart_aggregates())


def daily_revenue_for_year(silver: DataFrame, year: int = 2023) -> DataFrame:
    """The mart over valid trips whose pickup date lies in ``year``."""
    return filter_event_year(valid_trips(silver), year).groupBy("pickup_date").agg(*mart_aggregates())


def gold_variant_diff(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Dates of valid trips outside ``year``: what the year filter removes.

    Equal to the all-years mart rows whose date the year mart lacks, but
    computed in one pass instead of two marts and a join.
    """
    return (
        filter_outside_year(valid_trips(silver), year)
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("total_trips"), exact_sum("total_amount").alias("total_revenue"))
    )


def payment_mix_daily(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Share of each day's valid trips per payment code, NULL code included.

    The day total comes from a window over the already aggregated
    (date, code) rows, a handful per date.
    """
    by_code = (
        filter_event_year(valid_trips(silver), year)
        .groupBy("pickup_date", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return by_code.select("pickup_date", "payment_type", "trips", share_pct(F.col("trips"), day).alias("share_pct"))


def zero_distance_high_fare(silver: DataFrame, year: int = 2023, min_fare: float = 100.0) -> DataFrame:
    """Per date, valid trips of zero miles with fares of at least ``min_fare``."""
    rows = filter_event_year(valid_trips(silver), year).where(
        (F.col("trip_distance") == F.lit(0.0)) & (F.col("fare_amount") >= F.lit(min_fare))
    )
    return rows.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount").alias("total_fare")
    )


def approx_trip_quantiles_daily(silver: DataFrame, year: int = 2023, accuracy: int = 1000) -> DataFrame:
    """Approximate daily quantiles of fare and duration over valid trips.

    ``percentile_approx`` keeps a bounded sketch per date, with rank error
    about 1/accuracy of the day's count: 0.1 % by default, ten times inside
    a 1 % tolerance, with sketches a tenth the size of the finest setting.
    NaN values are left out.
    """
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    dur = F.when(~F.isnan("trip_duration_minutes"), F.col("trip_duration_minutes"))
    fq = F.percentile_approx(fare, [0.5, 0.9], accuracy)
    dq = F.percentile_approx(dur, [0.5, 0.95], accuracy)
    agg = (
        filter_event_year(valid_trips(silver), year)
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), fq.alias("fq"), dq.alias("dq"))
    )
    return agg.select(
        "pickup_date",
        "trips",
        F.col("fq")[0].alias("fare_p50"),
        F.col("fq")[1].alias("fare_p90"),
        F.col("dq")[0].alias("duration_p50"),
        F.col("dq")[1].alias("duration_p95"),
    )


def approx_distinct_zones_daily(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Approximate distinct pickup and dropoff zones per date (HyperLogLog sketches)."""
    rows = filter_event_year(valid_trips(silver), year)
    return rows.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        approx_distinct(rows, "pickup_location_id").alias("pickup_zones"),
        approx_distinct(rows, "dropoff_location_id").alias("dropoff_zones"),
    )


def zone_daily_revenue(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Per 2023 pickup date and pickup zone: trips, revenue and average fare.

    Zones are very uneven (one can hold a tenth of all trips); the grouped
    counts and sums combine map-side, so a hot zone adds one partial row per
    task, not its rows, to the shuffle.
    """
    return (
        filter_event_year(valid_trips(silver), year)
        .groupBy("pickup_date", "pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_mean("fare_amount").alias("avg_fare"),
        )
    )


def hourly_demand(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Trips, average fare and duration by weekday and pickup hour, over the year.

    ``day_of_week`` is 1 for Sunday to 7 for Saturday; hours are wall-clock.
    """
    return (
        filter_event_year(valid_trips(silver), year)
        .groupBy(
            F.dayofweek("pickup_datetime").alias("day_of_week"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_mean("fare_amount").alias("avg_fare"),
            exact_mean("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        )
    )


def tip_rate_daily(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Per 2023 pickup date, tips as a percent of fares over valid card trips.

    Only card tips are recorded, so cash trips are left out. Both sums are
    exact; the rate is their quotient rounded half away from zero, NULL when
    the fares sum to zero. A value without an exact form (NaN, infinite,
    huge) makes it a rounded double quotient.
    """
    card = filter_event_year(valid_trips(silver), year).where(F.col("payment_type") == F.lit(CARD))
    tips, fares = F.sum(as_units("tip_amount")), F.sum(as_units("fare_amount"))
    beyond = F.count_if(~fits_decimal("tip_amount") | ~fits_decimal("fare_amount"))
    double_rate = F.round(F.lit(100.0) * F.sum("tip_amount") / F.sum("fare_amount"), 2)
    return card.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("card_trips"),
        exact_sum("tip_amount").alias("total_tips"),
        exact_sum("fare_amount").alias("total_fares"),
        F.when(beyond > 0, double_rate).otherwise(round_quotient(tips, fares, factor=100)).alias("tip_rate_pct"),
    )


# Reference SQL (DuckDB) of the mart and the daily reports.
_MART_SELECT_SQL = f"""
    pickup_date,
    CAST(count(*) AS BIGINT) AS total_trips,
    {sql_total("total_amount")} AS total_revenue,
    {sql_mean("fare_amount")} AS avg_fare,
    {sql_mean("tip_amount")} AS avg_tip,
    {sql_mean("trip_distance")} AS avg_trip_distance,
    {sql_mean("trip_duration_minutes")} AS avg_trip_duration_minutes,
    {sql_share("payment_type = 1")} AS card_payment_share_pct,
    {sql_share("payment_type = 2")} AS cash_payment_share_pct"""

DAILY_REVENUE_2023_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT {_MART_SELECT_SQL}
FROM silver
WHERE is_valid_trip AND pickup_date >= DATE '2023-01-01' AND pickup_date < DATE '2024-01-01'
GROUP BY pickup_date
"""

DAILY_REVENUE_ALL_YEARS_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT {_MART_SELECT_SQL}
FROM silver
WHERE is_valid_trip
GROUP BY pickup_date
"""

GOLD_VARIANT_DIFF_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT pickup_date, CAST(count(*) AS BIGINT) AS total_trips, {sql_total("total_amount")} AS total_revenue
FROM silver
WHERE is_valid_trip AND (pickup_date < DATE '2023-01-01' OR pickup_date >= DATE '2024-01-01')
GROUP BY pickup_date
"""

PAYMENT_MIX_DAILY_SQL = f"""
WITH {SILVER_ROWS_SQL},
by_code AS (
    SELECT pickup_date, payment_type, CAST(count(*) AS BIGINT) AS trips
    FROM silver
    WHERE is_valid_trip AND pickup_date >= DATE '2023-01-01' AND pickup_date < DATE '2024-01-01'
    GROUP BY pickup_date, payment_type
)
SELECT pickup_date, payment_type, trips,
    CAST((2 * 10000 * trips + sum(trips) OVER (PARTITION BY pickup_date))
         // (2 * sum(trips) OVER (PARTITION BY pickup_date)) AS DOUBLE) / 100 AS share_pct
FROM by_code
"""

ZERO_DISTANCE_HIGH_FARE_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips, {sql_total("fare_amount")} AS total_fare
FROM silver
WHERE is_valid_trip AND pickup_date >= DATE '2023-01-01' AND pickup_date < DATE '2024-01-01'
  AND trip_distance = 0 AND fare_amount >= 100
GROUP BY pickup_date
"""

# The mart's three data tests, over the 2023 mart.
MART_DATA_TESTS_SQL = MART_DATA_TESTS_TEMPLATE_SQL.format(mart=DAILY_REVENUE_2023_SQL)

ZONE_DAILY_REVENUE_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT pickup_date, pickup_location_id, CAST(count(*) AS BIGINT) AS trips,
    {sql_total("total_amount")} AS total_revenue, {sql_mean("fare_amount")} AS avg_fare
FROM silver
WHERE is_valid_trip AND pickup_date >= DATE '2023-01-01' AND pickup_date < DATE '2024-01-01'
GROUP BY pickup_date, pickup_location_id
"""

HOURLY_DEMAND_SQL = f"""
WITH {SILVER_ROWS_SQL}
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(count(*) AS BIGINT) AS trips,
    {sql_mean("fare_amount")} AS avg_fare,
    {sql_mean("trip_duration_minutes")} AS avg_trip_duration_minutes
FROM silver
WHERE is_valid_trip AND pickup_date >= DATE '2023-01-01' AND pickup_date < DATE '2024-01-01'
GROUP BY 1, 2
"""

TIP_RATE_DAILY_SQL = f"""
WITH {SILVER_ROWS_SQL},
sums AS (
    SELECT pickup_date, CAST(count(*) AS BIGINT) AS card_trips,
        {sql_total("tip_amount")} AS total_tips, {sql_total("fare_amount")} AS total_fares,
        {sql_cents("tip_amount")} AS t, {sql_cents("fare_amount")} AS f
    FROM silver
    WHERE is_valid_trip AND payment_type = 1
      AND pickup_date >= DATE '2023-01-01' AND pickup_date < DATE '2024-01-01'
    GROUP BY pickup_date
)
SELECT pickup_date, card_trips, total_tips, total_fares,
    CAST(sign(t) * sign(f) * ((2 * 10000 * abs(t) + abs(f)) // NULLIF(2 * abs(f), 0)) AS DOUBLE) / 100 AS tip_rate_pct
FROM sums
"""
