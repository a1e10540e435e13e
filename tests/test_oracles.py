"""Every analysis with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import data_root, duck, rows_of, same_rows
from quarry.plans import commerce, erasure, film, load, merge, order_table
from quarry.streaming import jobs as streams
from quarry.plans.oracles import oracle_queries

ORACLES = oracle_queries()

FUNCTIONS = {
    name: getattr(mod, name)
    for mod in (commerce, erasure, film, load, merge, order_table, streams)
    for name in ORACLES
    if hasattr(mod, name)
}
ORDERED = {"keyword_top_states", "keyword_largest_lift", "genres_per_movie"}


@pytest.mark.parametrize("name", sorted(FUNCTIONS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, name, folder):
    root = f"{data_root()}/{folder}"
    df = FUNCTIONS[name](spark, root)
    cols, want = duck(root, ORACLES[name])
    assert df.columns == cols
    got = rows_of(df)
    ok, why = same_rows(got, [tuple(map(_n, r)) for r in want], ordered=name in ORDERED)
    assert ok, why
    if folder == "sf0.01" and name not in {"find_namesakes"}:
        assert got, "the default parameters should select something"


def _n(v):
    from compare import _norm

    return _norm(v)
