"""Reference SQL for the analyses, as DuckDB text over the raw tables.

Each ``sql/<name>.sql`` states what the query ``<name>`` returns in plain,
unrestructured SQL (nested ``IN``, two-pass joins, windows over raw rows),
with the same default parameters as the Spark function.  The tests run both
and compare; the Spark versions are the restructured, scalable forms.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``name -> SQL`` for every analysis that has reference SQL."""
    folder = resources.files("quarry.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
