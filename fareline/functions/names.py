"""File-name expressions: glob selection, period capture, batch ids."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing files the monthly load picks up.
DEFAULT_GLOB = "yellow_tripdata_2023-*.parquet"
# Captures the year and month of a monthly file name, e.g. _2023-01.parquet.
PERIOD_PATTERN = r"_(\d{4})-(\d{2})\.parquet"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def glob_regex(glob: str) -> str:
    """A Java regex equal to a file-name glob: ``*`` any run, ``?`` one char.

    Everything else is literal and case-sensitive.
    """
    out = []
    for part in re.split(r"([*?])", glob):
        if part == "*":
            out.append(".*")
        elif part == "?":
            out.append(".")
        elif part:
            out.append(r"\Q" + part.replace(r"\E", r"\E\\E\Q") + r"\E")
    return "^" + "".join(out) + "$"


def matches_glob(c: str | Column, glob: str = DEFAULT_GLOB) -> Column:
    """True when the name matches ``glob``.

    The literal prefix and suffix are also stated as ``startswith`` and
    ``endswith``, which Parquet scans take as pushed filters.
    """
    c = _col(c)
    pieces = re.split(r"[*?]", glob)
    cond = c.rlike(glob_regex(glob))
    if len(pieces) > 1:
        if pieces[0]:
            cond = c.startswith(pieces[0]) & cond
        if pieces[-1]:
            cond = c.endswith(pieces[-1]) & cond
    return cond


def file_name_of(path: str | Column) -> Column:
    """Last path segment of a file URI or path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def landing_path(path: str | Column) -> Column:
    """The landing file that a stored file belongs to: itself, or the folder named ``*.parquet`` that it is a part of."""
    folder = F.regexp_extract(_col(path), r"^(.*\.parquet)/[^/]*$", 1)
    return F.when(folder != "", folder).otherwise(_col(path))


def landing_name() -> Column:
    """The name of the landing file that a row was read from; for use right after the scan.

    It is worked out for every row, so the path is cut at its slashes: a pattern
    would try each place of a long path, which takes longer than storing the row.
    """
    folder = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1)
    return F.when(folder.endswith(".parquet"), folder).otherwise(F.col("_metadata.file_name"))


def file_year(c: str | Column) -> Column:
    """Year string captured from a monthly file name; '' when none."""
    return F.regexp_extract(_col(c), PERIOD_PATTERN, 1)


def file_month(c: str | Column) -> Column:
    """Zero-padded month string captured from a file name; '' when none."""
    return F.regexp_extract(_col(c), PERIOD_PATTERN, 2)


def batch_uuid(run_id: str, file_col: str | Column) -> Column:
    """A lowercase 8-4-4-4-12 UUID, fixed for one run and one file.

    Derived from the md5 of the run id and file name, so every row of a file
    gets the same id without a per-file action, and files get different ids.
    """
    h = F.md5(F.concat(F.lit(run_id + "/"), _col(file_col)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
