"""Exact rounding of means and NULL-safe shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def rounded_mean(total: Column, n: Column, scale_in: int, scale_out: int = 2,
                 precision_out: int = 16) -> Column:
    """``total / n`` rounded to ``scale_out`` decimals, halves away from zero.

    ``total`` is an exact sum with ``scale_in`` decimals (an integer sum has
    scale 0).  The division is done on whole units of the output scale with
    integer arithmetic, so no intermediate rounding can move a value across a
    half: ``round(|t| * 10^k / n) = floor((2 |t| 10^k + n) / (2 n))``.
    NULL when ``n`` is 0.
    """
    if scale_in > scale_out:
        raise ValueError("the sum must not carry more decimals than the result")
    units = (total * F.lit(10 ** scale_out)).cast(DecimalType(38, 0))
    twice = F.abs(units) * 2 + n
    # Only exact multiples are divided: a decimal quotient is itself rounded.
    whole = twice - twice % (n * 2)
    q = (whole / (n * 2)).cast(DecimalType(38, 0))
    signed = F.when(units < 0, -q).otherwise(q)
    out = (signed / F.lit(10 ** scale_out)).cast(DecimalType(precision_out, scale_out))
    return F.when(n > 0, out)


def safe_share(part: Column, whole: Column, scale: float = 100.0) -> Column:
    """``scale * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(scale), whole.cast("double"))
