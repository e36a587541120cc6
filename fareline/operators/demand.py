"""Hourly pickups per zone, forecast from a period of past trips.

A zone's hour of the week is expected to bring what the zone brings at that hour
of any day, or that times how the weekday changes the hour in the whole city.
What the zone's own weekdays brought corrects this, more so the more it can be
trusted. Which of these to follow, and how far, is chosen by forecasting the last
weeks of the past from those before. Trips are only counted per zone, date and hour; all else works on
one row per zone and hour of the week.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.joins import snapshot
from fareline.operators.silver import valid_trips

ZONE = "pickup_location_id"
CELL = [ZONE, "weekday", "hour"]
# Days at the end of the past that the forecast is tried on, and the choices tried: whether the city's
# weekdays count, and how many days what is expected weighs against the days that were counted.
TRIED_DAYS = 14
CHOICES = [(weekdays, weight) for weekdays in (False, True) for weight in (1e6, 512.0, 128.0, 32.0, 8.0, 2.0, 0.0)]


def hourly_pickups(silver: DataFrame) -> DataFrame:
    """Valid trips per pickup zone, date and hour that has any."""
    return valid_trips(silver).groupBy(ZONE, "pickup_date", F.hour("pickup_datetime").alias("hour")).agg(F.count("*").alias("trips"))


def _between(counts: DataFrame, first: date, end: date) -> DataFrame:
    return counts.where((F.col("pickup_date") >= F.lit(first)) & (F.col("pickup_date") < F.lit(end)))


def _cells(counts: DataFrame, zones: DataFrame, first: date, end: date) -> DataFrame:
    """For every zone and hour of the week, the days with that weekday in the period and the trips on them."""
    days = [sum((first + timedelta(i)).weekday() == w for i in range((end - first).days)) for w in range(7)]
    weekdays = F.explode(F.array(*[F.struct(F.lit(w).alias("weekday"), F.lit(n).alias("days")) for w, n in enumerate(days)]))
    grid = zones.select(ZONE, weekdays.alias("w"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(ZONE, "w.*", "hour")
    sums = _between(counts, first, end).groupBy(ZONE, F.weekday("pickup_date").alias("weekday"), "hour").agg(F.sum("trips").alias("trips"))
    return grid.join(sums, CELL, "left").fillna(0, ["trips"])


def _expected(cells: DataFrame) -> DataFrame:
    """Each cell with its zone's mean at that hour of any day, and how the weekday changes the hour in the whole city."""
    zone_hours = cells.groupBy(ZONE, "hour").agg((F.sum("trips") / F.sum("days")).alias("zone_mean"))
    # Each zone has the same days, so sums over zones keep the ratio.
    city = cells.groupBy("weekday", "hour").agg(F.sum("trips").alias("t"), F.sum("days").alias("d"))
    city_hours = city.groupBy("hour").agg((F.sum("t") / F.sum("d")).alias("city_mean"))
    change = city.join(city_hours, "hour").select(
        "weekday", "hour", F.when((F.col("city_mean") > 0) & (F.col("d") > 0), F.col("t") / F.col("d") / F.col("city_mean")).otherwise(1.0).alias("change")
    )
    return cells.join(zone_hours, [ZONE, "hour"]).join(change, ["weekday", "hour"])


def _forecast(weekdays: bool, weight: float) -> Column:
    """A day's trips of a cell, with ``weight`` days' worth of what is expected."""
    expected = F.col("zone_mean") * F.col("change") if weekdays else F.col("zone_mean")
    total = F.col("days") + F.lit(weight)
    return F.when(total > 0, (F.col("trips") + F.lit(weight) * expected) / total).otherwise(expected)


def _best_choice(counts: DataFrame, zones: DataFrame, first: date, end: date) -> tuple[bool, float]:
    """The choice whose forecast of the last days has the least squared error; the first of equal ones."""
    split = end - timedelta(TRIED_DAYS)
    if split <= first:
        return CHOICES[0]
    after = _cells(counts, zones, split, end).select(*CELL, F.col("days").alias("later_days"), F.col("trips").alias("later_trips"))
    tried = _expected(_cells(counts, zones, first, split)).join(after, CELL)
    # The squares of the actual counts are the same for every choice.
    errors = [F.sum(F.col("later_days") * f * f - 2 * f * F.col("later_trips")) for f in (_forecast(*c) for c in CHOICES)]
    found = [round(e or 0.0, 6) for e in tried.agg(*errors).first()]
    return CHOICES[found.index(min(found))]


def zone_demand_forecast(silver: DataFrame, first: date, start: date, end: date) -> DataFrame:
    """Forecast and actual pickups of every zone and hour from ``start`` up to, not including, ``end``.

    Learned from valid trips picked up from ``first`` up to, not including,
    ``start``; nothing later has any influence. Zones without such a trip are
    left out, hours without trips are not.
    """
    counts = snapshot(_between(hourly_pickups(silver), first, end))
    zones = snapshot(_between(counts, first, start).select(ZONE).distinct())
    model = _expected(_cells(counts, zones, first, start)).select(*CELL, _forecast(*_best_choice(counts, zones, first, start)).alias("predicted_trips"))
    last = F.lit(f"{end - timedelta(1)} 23:00:00").cast("timestamp_ntz")
    hours = F.sequence(F.lit(f"{start} 00:00:00").cast("timestamp_ntz"), last, F.expr("interval 1 hour"))
    grid = zones.select(ZONE, F.explode(hours).alias("pickup_hour")).select(
        "*", F.to_date("pickup_hour").alias("pickup_date"), F.weekday("pickup_hour").alias("weekday"), F.hour("pickup_hour").alias("hour")
    )
    return (
        grid.join(_between(counts, start, end), [ZONE, "pickup_date", "hour"], "left").join(model, CELL)
        .select(ZONE, "pickup_hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"), "predicted_trips")
    )
