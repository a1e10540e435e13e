"""Co-star graph jobs against brute force on the explicit co-membership graph."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.graph import _Stepper, comembership_rank, component_labels, hop_distances


def _made_up_incidence(seed: int = 3):
    """Made-up memberships: small groups, one very large group, loners and a detached pair."""
    rng = random.Random(seed)
    rows = set()
    for g in range(30):
        for _ in range(rng.randint(1, 4)):
            rows.add((rng.randint(1, 60), g))
    for m in range(40, 75):
        rows.add((m, 100))
    rows.update({(200, 101), (201, 101), (300, 102)})
    return sorted(rows)


def _groups(rows):
    members, groups = {}, {}
    for m, g in rows:
        members.setdefault(m, set()).add(g)
        groups.setdefault(g, set()).add(m)
    return members, groups


def _brute_components(rows):
    members, groups = _groups(rows)
    label = {}
    for start in sorted(members):
        if start in label:
            continue
        queue, comp = deque([start]), {start}
        while queue:
            m = queue.popleft()
            for g in members[m]:
                for other in groups[g]:
                    if other not in comp:
                        comp.add(other)
                        queue.append(other)
        for m in comp:
            label[m] = min(comp)
    return label


def _brute_distances(rows, source):
    members, groups = _groups(rows)
    if source not in members:
        return {}
    dist, queue = {source: 0}, deque([source])
    while queue:
        m = queue.popleft()
        for g in members[m]:
            for other in groups[g]:
                if other not in dist:
                    dist[other] = dist[m] + 1
                    queue.append(other)
    return dist


def _brute_rank(rows, damping=0.85):
    members, groups = _groups(rows)
    ids = sorted(members)
    index = {m: i for i, m in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for ms in groups.values():
        for a in ms:
            for b in ms:
                if a != b:
                    w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += s[i] * w[i] / out[i]
        dangling = s[out == 0].sum()
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - s).sum() < 1e-13:
            s = new
            break
        s = new
    return {m: s[index[m]] for m in ids}


@pytest.fixture(scope="module")
def made_up(spark):
    rows = _made_up_incidence()
    return rows, spark.createDataFrame(rows, "member long, group long")


def test_components_match_brute_force(made_up):
    rows, df = made_up
    got = {r.member: r.label for r in component_labels(df).collect()}
    assert got == _brute_components(rows)


def test_long_chain_is_one_component_with_every_distance(spark):
    # Member i shares group i with member i + 1.
    n = 100
    rows = [(i, i) for i in range(n)] + [(i + 1, i) for i in range(n)]
    chain = spark.createDataFrame(rows, "member long, group long")
    labels = component_labels(chain).collect()
    assert len(labels) == n + 1 and {r.label for r in labels} == {0}


def test_every_hop_of_a_chain_is_found(spark):
    n = 12
    rows = [(i, i) for i in range(n)] + [(i + 1, i) for i in range(n)]
    chain = spark.createDataFrame(rows, "member long, group long")
    assert {r.member: r.distance for r in hop_distances(chain, 0).collect()} == {
        i: i for i in range(n + 1)
    }


def test_members_of_a_large_group_stay_spread_over_tasks(spark, monkeypatch):
    # Made-up memberships: 900 of 1000 members share group 0.
    monkeypatch.setattr(graph, "LARGE_KEY", 100)
    rows = spark.range(0, 1000, 1, 8).selectExpr("id AS member", "if(id < 900, 0, id) AS group")
    found = graph._with_least(rows, "group", "member")
    assert {(r.member, r.least) for r in found.collect()} == {(i, 0 if i < 900 else i) for i in range(1000)}
    assert found.count() == 1000
    tasks = found.filter("group = 0").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) <= 125
    assert {(r.member, r.label) for r in component_labels(rows).collect()} == {(i, 0 if i < 900 else i) for i in range(1000)}


@pytest.mark.parametrize("source", [1, 200, 999])
def test_distances_match_breadth_first_search(made_up, source):
    rows, df = made_up
    got = {r.member: r.distance for r in hop_distances(df, source).collect()}
    assert got == _brute_distances(rows, source)


def test_rank_matches_power_iteration(made_up):
    rows, df = made_up
    got = {r.member: r.score for r in comembership_rank(df).collect()}
    want = _brute_rank(rows)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for m, v in want.items():
        assert got[m] == pytest.approx(v, rel=1e-6, abs=1e-12)


def test_rank_of_parts_without_links_takes_few_steps(spark, monkeypatch):
    # Made-up memberships: two groups that nobody joins, and a member without links.
    rows = [(m, 1) for m in range(3)] + [(m, 2) for m in range(10, 20)] + [(30, 3)]
    steps, advance = [], _Stepper.advance
    monkeypatch.setattr(_Stepper, "advance", lambda self, df: steps.append(1) or advance(self, df))
    got = {r.member: r.score for r in comembership_rank(spark.createDataFrame(rows, "member long, group long")).collect()}
    assert got == pytest.approx(_brute_rank(rows), rel=1e-6)
    assert len(steps) < 50
