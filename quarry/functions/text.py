"""Text folding and keyword matching.

``fold(s)`` lower-cases a string and removes accents, keeping blanks, so
'José', 'JOSE' and 'jose' compare equal.  It is a single ``translate`` over
``lower``, which Spark evaluates inside generated code; no Python runs per
row.  The translation table is derived from Unicode decomposition: every
Latin letter whose canonical decomposition is one base letter plus
combining marks maps to that base letter, and stray combining marks are
deleted.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five Portuguese praise words the review analyses look for by default.
DEFAULT_KEYWORDS = ("bom", "otimo", "gostei", "recomendo", "excelente")

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))
_COMBINING = (0x0300, 0x036F)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    source, target = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = "".join(
                c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c)
            )
            if len(base) == 1 and base != ch:
                source.append(ch)
                target.append(base)
    # Characters with no counterpart in the target are deleted by translate.
    marks = [chr(cp) for cp in range(_COMBINING[0], _COMBINING[1] + 1)]
    return "".join(source + marks), "".join(target)


def fold(col: Column | str) -> Column:
    """Lower-case ``col`` and strip accents; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    source, target = _accent_table()
    return F.translate(F.lower(c), source, target)


def fold_sql(expr: str) -> str:
    """The SQL text of ``fold`` applied to the SQL expression ``expr``."""
    source, target = _accent_table()

    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return f"translate(lower({expr}), {quoted(source)}, {quoted(target)})"


def fold_literal(text: str) -> str:
    """The Python-side fold of a parameter, matching ``fold`` on a column."""
    source, target = _accent_table()
    table = {ord(s): (target[i] if i < len(target) else None) for i, s in enumerate(source)}
    return text.lower().translate(table)


def keyword_hit(cols: list[str], keywords=DEFAULT_KEYWORDS) -> Column:
    """True when any column contains any keyword, ignoring case but not accents.

    A plain substring test: 'bomba' and 'não recomendo' match, 'ótimo' does
    not match 'otimo'.  NULL text never matches, so the result is never NULL.
    """
    words = [k.lower() for k in keywords]
    hit = F.lit(False)
    for c in cols:
        lowered = F.lower(F.col(c))
        for w in words:
            hit = hit | F.coalesce(lowered.contains(w), F.lit(False))
    return hit
