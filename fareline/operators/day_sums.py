"""The daily mart from stored sums that can be taken back.

For each landing file and pickup date the sums and counts behind the mart's
figures are kept exactly. The mart is their total per date, so a file that is
sent again only needs its own sums replaced: no trip of another file is read,
and nothing that only the first delivery held still counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.exact import INPUT_SCALE, as_units, fits_decimal, non_decimal_count, round_ratio, share_pct
from fareline.operators.gold import CARD, CASH, MART_COLUMNS
from fareline.operators.silver import staging_valid_trips

# Mart column -> the trip column it is made from.
TOTALS = {"total_revenue": "total_amount"}
MEANS = {
    "avg_fare": "fare_amount", "avg_tip": "tip_amount", "avg_trip_distance": "trip_distance",
    "avg_trip_duration_minutes": "trip_duration_minutes",
}
SHARES = {"card_payment_share_pct": CARD, "cash_payment_share_pct": CASH}
PARTS = ("units", "values", "inexact", "rough")


def day_sums(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Per landing file and date of ``year``, what the mart's figures are made from.

    Each amount has the exact sum of its values in millionths (``units``), their
    number (``values``), and apart from them the number (``inexact``) and plain
    sum (``rough``) of those without an exact decimal form, such as NaN.
    """
    sums: list[Column] = [F.count("*").alias("trips")]
    for c in [*TOTALS.values(), *MEANS.values()]:
        sums += [
            F.coalesce(F.sum(as_units(c)), F.lit(0)).cast("decimal(38,0)").alias(f"{c}_units"),
            F.count(c).alias(f"{c}_values"),
            non_decimal_count(c).alias(f"{c}_inexact"),
            F.coalesce(F.sum(F.when(~fits_decimal(c), F.col(c))), F.lit(0.0)).alias(f"{c}_rough"),
        ]
    sums += [F.count_if(F.col("payment_type") == code).alias(name) for name, code in SHARES.items()]
    return staging_valid_trips(silver, year).groupBy("source_file", "pickup_date").agg(*sums)


def mart_of_sums(sums: DataFrame) -> DataFrame:
    """The mart of all files' ``day_sums``: equal to the one computed from their trips."""
    figures = [c for c in sums.columns if c not in ("source_file", "pickup_date")]
    days = sums.groupBy("pickup_date").agg(*[F.sum(c).alias(c) for c in figures])

    def figure(c: str, over: Column) -> Column:
        units, inexact = F.col(f"{c}_units"), F.col(f"{c}_inexact")
        rough = F.round((F.col(f"{c}_rough") + units.cast("double") / 10**INPUT_SCALE) / over, 2)
        found = F.when(inexact > 0, rough).otherwise(round_ratio(units, over, 2, INPUT_SCALE))
        return F.when(F.col(f"{c}_values") > 0, found)

    columns = {"pickup_date": F.col("pickup_date"), "total_trips": F.col("trips")}
    columns |= {name: figure(c, F.lit(1).cast("bigint")) for name, c in TOTALS.items()}
    columns |= {name: figure(c, F.col(f"{c}_values")) for name, c in MEANS.items()}
    columns |= {name: share_pct(F.col(name), F.col("trips")) for name in SHARES}
    return days.select(*[columns[name].alias(name) for name in MART_COLUMNS])


def with_file(sums: DataFrame, fresh: DataFrame, file_name: str) -> DataFrame:
    """``sums`` in which ``fresh`` takes the place of whatever the file ``file_name`` had."""
    return sums.where(F.col("source_file") != F.lit(file_name)).unionByName(fresh)
