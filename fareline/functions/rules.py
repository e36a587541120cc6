"""Validity rules of a trip row, over silver column names.

A rule fails when its predicate is false or NULL. NaN passes the ``>= 0``
rules, since Spark orders NaN above every number. Every row is kept; the rules
only flag.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine rules, in reporting order: (rule name, predicate that must hold).
VALIDITY_RULES: list[tuple[str, Callable[[], Column]]] = [
    ("pickup_not_null", lambda: F.col("pickup_datetime").isNotNull()),
    ("dropoff_not_null", lambda: F.col("dropoff_datetime").isNotNull()),
    ("dropoff_after_pickup", lambda: F.col("dropoff_datetime") > F.col("pickup_datetime")),
    ("distance_non_negative", lambda: F.col("trip_distance") >= 0),
    ("fare_non_negative", lambda: F.col("fare_amount") >= 0),
    ("total_non_negative", lambda: F.col("total_amount") >= 0),
    ("passengers_non_negative", lambda: F.col("passenger_count") >= 0),
    ("pickup_zone_not_null", lambda: F.col("pickup_location_id").isNotNull()),
    ("dropoff_zone_not_null", lambda: F.col("dropoff_location_id").isNotNull()),
]

RULE_NAMES = [name for name, _ in VALIDITY_RULES]


def rule_holds(name: str, rules=None) -> Column:
    """True when the named rule holds, false when it fails (never NULL)."""
    for n, pred in rules or VALIDITY_RULES:
        if n == name:
            return F.coalesce(pred(), F.lit(False))
    raise KeyError(name)


def is_valid_trip(rules=None) -> Column:
    """True only when every rule holds; a NULL comparison counts as false."""
    rules = rules or VALIDITY_RULES
    combined = rules[0][1]()
    for _, pred in rules[1:]:
        combined = combined & pred()
    return F.coalesce(combined, F.lit(False))


def failed_rules(rules=None) -> Column:
    """Array of the names of the failing rules, in rule order."""
    rules = rules or VALIDITY_RULES
    flags = [F.when(~F.coalesce(pred(), F.lit(False)), F.lit(name)) for name, pred in rules]
    return F.array_compact(F.array(*flags))
