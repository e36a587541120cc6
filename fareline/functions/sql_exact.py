"""Exact rounding written as DuckDB SQL fragments, for reference queries.

Sums are taken in integer cents, and means and shares are rounded half away
from zero with integer division: the arithmetic of ``fareline.functions.exact``
stated in SQL.
"""

from __future__ import annotations


# Largest magnitude summed exactly, as in fareline.functions.exact.
MAX_EXACT = "1e12"


def _exact(col: str) -> str:
    return f"abs({col}) < {MAX_EXACT}"


def sql_cents(col: str) -> str:
    """Sum of ``col`` in integer cents, over its values with an exact form."""
    return f"sum(CASE WHEN {_exact(col)} THEN CAST(round({col} * 100) AS BIGINT) END)"


def sql_ratio(num: str, den: str) -> str:
    """num / den in cents (num already in cents), rounded half away from zero."""
    return f"CAST(sign({num}) * ((2 * abs({num}) + ({den})) // NULLIF(2 * ({den}), 0)) AS DOUBLE) / 100"


def sql_mean(col: str) -> str:
    """Mean of ``col`` rounded to 2 places; rounded double mean when a value
    without an exact form (NaN, infinite, huge) enters."""
    return (
        f"CASE WHEN count(*) FILTER (WHERE NOT {_exact(col)}) > 0 THEN round(avg({col}), 2) "
        f"WHEN count({col}) = 0 THEN NULL "
        f"ELSE {sql_ratio(sql_cents(col), f'count({col})')} END"
    )


def sql_total(col: str) -> str:
    """Sum of ``col`` rounded to 2 places; rounded double sum when a value
    without an exact form enters."""
    return (
        f"CASE WHEN count(*) FILTER (WHERE NOT {_exact(col)}) > 0 THEN round(sum({col}), 2) "
        f"ELSE CAST({sql_cents(col)} AS DOUBLE) / 100 END"
    )


def sql_pct(k: str, n: str) -> str:
    """100 * k / n rounded half away from zero to 2 places; NULL when n is 0."""
    return f"CAST((2 * 10000 * ({k}) + ({n})) // NULLIF(2 * ({n}), 0) AS DOUBLE) / 100"


def sql_share(cond: str) -> str:
    """Percent of the group's rows meeting ``cond``."""
    return sql_pct(f"count(*) FILTER (WHERE {cond})", "count(*)")
