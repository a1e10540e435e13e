"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from importlib import resources

import pytest

from compare import data_root, duck, rows_of
from quarry.plans import commerce, film

# Exact answers that the estimates approximate, kept beside the analyses.
SQL = resources.files("quarry.plans").joinpath("sql", "exact")


@pytest.mark.parametrize(
    "fn, sql",
    [
        (commerce.approx_distinct_buyers_by_state, "approx_distinct_buyers_by_state.sql"),
        (film.approx_distinct_actors_by_decade, "approx_distinct_actors_by_decade.sql"),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_estimates(spark, fn, sql, folder):
    root = f"{data_root()}/{folder}"
    got = {r[0]: r[1] for r in rows_of(fn(spark, root))}
    _, exact = duck(root, SQL.joinpath(sql).read_text(encoding="utf-8"))
    want = {r[0]: r[1] for r in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


def test_price_quantiles_are_ranks_within_one_percent(spark):
    root = f"{data_root()}/sf0.1"
    got = rows_of(commerce.approx_price_quantiles_by_category(spark, root))
    _, rows = duck(
        root,
        """SELECT p.product_category_name_english, i.price FROM (SELECT DISTINCT * FROM order_items) i
           LEFT JOIN products p USING (product_id)""",
    )
    by_cat: dict = {}
    for cat, price in rows:
        by_cat.setdefault(cat, []).append(float(price))
    assert {g[0] for g in got} == set(by_cat)
    import math

    for cat, n_items, p50, p90 in got:
        prices = sorted(by_cat[cat])
        assert n_items == len(prices)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n_items)
            slack = max(1, 0.01 * n_items)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks, (cat, v)
            assert min(abs(r - target) for r in ranks) <= slack, (cat, q, v)
