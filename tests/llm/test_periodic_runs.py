"""Periodic runs against a comparison of every word with every later one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm.periodic_runs import find_periodic_runs, find_runs

SCHEMA = "doc_id long, text string, id string, runs int"


def _brute(words, min_words):
    periods = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(min_words, 2 * q):
                periods.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, length, q) for (s, length), q in periods.items()), key=lambda r: (r[0], r[2]))


def _made_up_words(rng):
    """Made-up word numbers, parts of which repeat with random periods."""
    n, vocabulary = rng.randint(0, 150), rng.choice([1, 2, 3, 50])
    words = [rng.randrange(vocabulary) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 4 else 0):
        period = rng.randint(1, n // 2)
        start = rng.randrange(n - period)
        for i in range(start + period, min(n, start + period * rng.randint(1, 6))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("min_words", [2, 5, 12, 20])
def test_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    for _ in range(400):
        words = _made_up_words(rng)
        numbers = np.unique(words, return_inverse=True)[1].astype(np.int64)
        assert [tuple(r) for r in find_runs(numbers, min_words).tolist()] == _brute(words, min_words)


def test_texts_keep_the_first_period_only(spark):
    texts = [None, "", " \n", "one", "Spam " * 30, "a b c d e f\n" * 3 + "end", "A a " * 5, "x " + "y z " * 50_000]
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "b " * 12, "x", 0), (1, "b " * 12, "x", 0)], SCHEMA)
    got = sorted(map(tuple, find_periodic_runs(rows).collect()), key=str)
    want = [
        (0, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), (3, 1, [], "one"), (4, 30, [(0, 30, 1)], "Spam"),
        (5, 19, [(0, 18, 6)], "a b c d e f end"), (6, 10, [], "A a A a A a A a A a"),
        (7, 100_001, [(1, 100_000, 2)], "x y z"), (None, 12, [(0, 12, 1)], "b"), (1, 12, [(0, 12, 1)], "b"),
    ]
    assert got == sorted(want, key=str)


def test_empty_table(spark):
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
