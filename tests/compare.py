"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers",
    "products", "geo", "order_handovers", "review_products", "movies", "actors", "directors", "movie_roles",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(got, want, rel=1e-9, ordered=False):
    """True when two row lists agree, floats within ``rel``; order matters if asked."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    a = list(got) if ordered else sorted(got, key=_key)
    b = list(want) if ordered else sorted(want, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""


def steps(found) -> list:
    """The steps of a query that has run, those of its subqueries included; a reused exchange has none."""
    plans, done = [found._jdf.queryExecution().executedPlan()], []
    while plans:
        node = plans.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            plans.append(node.executedPlan())
            continue
        if "QueryStage" in node.nodeName():
            plans.append(node.plan())
        done.append(node)
        for more in (node.children(), node.subqueries()):
            plans += [more.apply(i) for i in range(more.size())]
    return done


def shuffled_rows(found) -> int:
    """How many rows a query that has run wrote to shuffles."""
    written = "shuffleRecordsWritten"
    return sum(s.metrics().apply(written).value() for s in steps(found) if s.nodeName() == "Exchange" and s.metrics().contains(written))


def largest_output(found) -> int:
    """The most rows that any step made of a query that has run."""
    plans, most = [found._jdf.queryExecution().executedPlan()], 0
    while plans:
        node = plans.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            plans.append(node.executedPlan())
            continue
        if "QueryStage" in node.nodeName():
            plans.append(node.plan())
        if node.metrics().contains("numOutputRows"):
            most = max(most, node.metrics().apply("numOutputRows").value())
        plans += [node.children().apply(i) for i in range(node.children().size())]
    return most
