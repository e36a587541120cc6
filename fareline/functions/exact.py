"""Exact aggregates rounded half away from zero.

Money, distances and durations arrive as doubles holding a few decimal places.
Summing them as doubles makes a total depend on row order, and rounding a
double such as 1.005 can go either way. These helpers sum the values as
decimals and round with integer division on the exact decimal values, so every
rounded figure is the correctly rounded value of the exact one, whatever the
row order or partitioning. All of them are plain Catalyst expressions and take
part in partial (map-side) aggregation.

Each value becomes an integer count of millionths (``rint(x * 10^6)``, exact
for inputs with up to six decimals), summed as a decimal so no sum can
overflow; the scale is applied once per group, in the final integer division.
This avoids Spark's double-to-decimal cast, which goes through a string per
value; values of 10^12 and more, which are rare, do take it. NaN and infinite
values (and those beyond ``MAX_DECIMAL``, which no amount reaches) have no such
form; when one enters a group, the figure is a rounded double, so a NaN input
gives NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places kept from each input value. Trip amounts, miles and minutes
# carry at most two; the extra places keep sums exact for finer inputs too.
INPUT_SCALE = 6
# Largest magnitude whose count of millionths fits 64 bits, and the largest that
# is held as an exact decimal at all.
MAX_LONG_UNITS = 1e12
MAX_DECIMAL = 1e24
# Decimal places of every rounded output figure.
OUTPUT_PLACES = 2


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for numbers other than NaN and +-infinity; NULL stays NULL."""
    c = _col(c)
    return ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def fits_decimal(c: str | Column) -> Column:
    """True when the value has an exact decimal form."""
    return F.abs(_col(c)) < F.lit(MAX_DECIMAL)


def as_decimal(c: str | Column, scale: int = INPUT_SCALE) -> Column:
    """The value as a decimal; NULL for NULL, NaN, infinities and values
    beyond the decimal range."""
    c = _col(c)
    return F.when(fits_decimal(c), c).cast(DecimalType(38, scale))


def as_units(c: str | Column, scale: int = INPUT_SCALE) -> Column:
    """The value as a whole number of 10^-scale units, typed decimal(38,0).

    NULL for NULL, NaN, infinities and values beyond the decimal range.
    """
    c = _col(c)
    small = F.abs(c) < F.lit(MAX_LONG_UNITS)
    units = F.rint(F.when(small, c) * F.lit(float(10**scale))).cast("bigint").cast(DecimalType(38, 0))
    large = as_decimal(F.when(~small, c), scale) * F.lit(10**scale)
    return F.coalesce(units, large.cast(DecimalType(38, 0)))


def round_ratio(num: Column, den: Column, places: int = OUTPUT_PLACES, num_scale: int = 0) -> Column:
    """``(num / 10^num_scale) / den`` rounded half away from zero, as a double.

    ``num`` is a decimal or integral column and ``den`` an integral count.
    With v = |num| / 10^num_scale, floor((2 v 10^places + den) / (2 den)) is
    v / den scaled and rounded half up; ``div`` computes it exactly on
    decimals. NULL when ``den`` is NULL or not positive.
    """
    scale = 10**places
    if num_scale >= places:
        unit = 10 ** (num_scale - places)
        top = F.abs(num) * F.lit(2) + den * F.lit(unit)
        bottom = den * F.lit(2 * unit)
    else:
        top = F.abs(num) * F.lit(2 * 10 ** (places - num_scale)) + den
        bottom = den * F.lit(2)
    q = F.call_function("div", top.cast("decimal(38,0)"), bottom.cast("decimal(38,0)"))
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def non_decimal_count(c: str | Column) -> Column:
    """Aggregate: how many values of the group have no exact decimal form.

    NaN fails the comparison too, since Spark orders NaN above every number.
    """
    return F.count_if(~fits_decimal(c))


def exact_sum(c: str | Column, places: int = OUTPUT_PLACES) -> Column:
    """Aggregate: the sum of ``c`` rounded to ``places``; NULL if all NULL."""
    s = F.sum(as_units(c))
    rounded = round_ratio(s, F.lit(1).cast("bigint"), places, INPUT_SCALE)
    return F.when(non_decimal_count(c) > 0, F.round(F.sum(_col(c)), places)).otherwise(rounded)


def exact_mean(c: str | Column, places: int = OUTPUT_PLACES) -> Column:
    """Aggregate: the mean of the non-NULL values of ``c``, rounded.

    NULL when the group has no value; NaN or infinite when one enters.
    """
    rounded = round_ratio(F.sum(as_units(c)), F.count(_col(c)), places, INPUT_SCALE)
    return F.when(non_decimal_count(c) > 0, F.round(F.avg(_col(c)), places)).otherwise(rounded)


def round_quotient(num: Column, den: Column, places: int = OUTPUT_PLACES, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero, as a double.

    ``num`` and ``den`` are exact sums of the same units (decimals or
    integers). floor((2 |factor num| 10^places + |den|) / (2 |den|)) is the
    rounded magnitude, computed with exact integer division; the sign is that
    of the quotient. NULL when ``den`` is NULL or zero.
    """
    scale = 10**places
    top = F.abs(num) * F.lit(2 * factor * scale) + F.abs(den)
    q = F.call_function("div", top.cast("decimal(38,0)"), (F.abs(den) * F.lit(2)).cast("decimal(38,0)"))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (num != 0), -q).otherwise(q)
    return F.when(den != 0, signed.cast("double") / F.lit(float(scale)))


def share_pct(k: Column, n: Column, places: int = OUTPUT_PLACES) -> Column:
    """100 * k / n rounded half away from zero; ``k`` and ``n`` are counts."""
    return round_ratio(k.cast("decimal(38,0)") * F.lit(100), n, places)
