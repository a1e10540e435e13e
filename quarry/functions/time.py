"""Calendar predicates written so that Parquet can prune on them.

``year(ts) = y`` is not pushed to the scan; a half-open range of
timestamp literals is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_range(col: str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a pushable half-open range."""
    lo = dt.datetime(year, 1, 1)
    hi = dt.datetime(year + 1, 1, 1)
    c = F.col(col)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def on_day(col: str, day: dt.date) -> Column:
    """``col`` falls on calendar date ``day``, as a pushable half-open range."""
    lo = dt.datetime(day.year, day.month, day.day)
    hi = lo + dt.timedelta(days=1)
    c = F.col(col)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def before_day(col: str, day: dt.date) -> Column:
    """The calendar date of ``col`` is before ``day``."""
    lo = dt.datetime(day.year, day.month, day.day)
    return F.col(col) < F.lit(lo).cast("timestamp_ntz")


def decade(col: str) -> Column:
    """Year rounded down to a multiple of ten; NULL stays NULL."""
    return (F.floor(F.col(col) / 10) * 10).cast("int")


def century_decade_label(col: str, century: int = 1900) -> Column:
    """'00s' .. '90s' for years of one century, NULL for any other year."""
    c = F.col(col)
    inside = (c >= century) & (c < century + 100)
    label = F.concat(F.floor((c - century) / 10).cast("string"), F.lit("0s"))
    return F.when(inside, label)


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
