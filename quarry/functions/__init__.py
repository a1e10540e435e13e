"""Column expressions shared by the analyses (all built-in, JVM-side)."""

from quarry.functions.numeric import rounded_mean, safe_share
from quarry.functions.text import fold, keyword_hit, DEFAULT_KEYWORDS
from quarry.functions.time import century_decade_label, decade, on_day, year_range

__all__ = [
    "DEFAULT_KEYWORDS",
    "century_decade_label",
    "decade",
    "fold",
    "keyword_hit",
    "on_day",
    "rounded_mean",
    "safe_share",
    "year_range",
]
