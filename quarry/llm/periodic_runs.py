"""Find stretches of a text that repeat the same words over and over.

A run of period ``q`` is a longest stretch whose words equal those ``q`` places
on, with at least two full periods; ``q`` is the smallest such distance.  Its
words therefore match themselves at lag ``q`` over ``length - q`` places, which
guarantees an overlap that grows with the lag.  Lags are searched in bands, each
with an index of the longest word k-grams that every such overlap is sure to
hold whole at a multiple of ``k``.  Equal k-grams at those places are seeds.
Per lag, a seed inside the stretch that the seed before it covers is skipped;
the others are extended both ways, by k-grams of falling length.  Time and
memory grow with ``n log n`` for any text, one endlessly repeated word included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import split_rows

MIN_WORDS = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """The same small number for equal keys."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _gram_levels(words: np.ndarray, shortest: int) -> list[tuple[int, np.ndarray]]:
    """``(k, number of the k-gram at each word)`` for ``shortest`` and its doublings, while any repeats."""
    n, grams = len(words), words
    for k in range(2, min(shortest, n) + 1):
        grams = _numbered(grams[:-1] * (n + 1) + words[k - 1 :])
    levels, k = [], shortest
    while k <= n and grams.max() + 1 < len(grams):
        levels.append((k, grams))
        grams = _numbered(grams[:-k] * (n + 1) + grams[k:])
        k *= 2
    return levels


def _seeds(k: int, grams: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place, lag)`` of equal k-grams, ``low <= lag < high``, the first of each covered stretch."""
    n = len(grams)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order] * (n + 1) + order
    at = np.arange(0, n, k)
    first = np.searchsorted(ranked, grams[at] * (n + 1) + np.minimum(at + low, n))
    count = np.searchsorted(ranked, grams[at] * (n + 1) + np.minimum(at + high, n)) - first
    partner = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
    at = np.repeat(at, count)
    by_lag = np.lexsort((at, partner - at))
    at, lag = at[by_lag], (partner - at)[by_lag]
    covered = np.zeros(len(at), bool)
    covered[1:] = (lag[1:] == lag[:-1]) & (at[1:] == at[:-1] + k)
    return at[~covered], lag[~covered]


def _matching(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``a`` on (or before ``a``) equal those at ``b``, which lies behind ``a``."""
    total = np.zeros(len(a), np.int64)
    for k, grams in levels:
        x, y = (a + total, b + total) if forward else (a - total - k, b - total - k)
        inside = (x >= 0) & (y < len(grams))
        total += k * (inside & (grams[np.where(inside, x, 0)] == grams[np.where(inside, y, 0)]))
    return total


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of ``min_words`` or more, by start, then period.

    ``words`` holds equal numbers from 0 to ``len(words)`` for equal words.
    """
    shortest = ((min_words + 1) // 2 + 1) // 2
    levels = _gram_levels(words, shortest)
    steps = levels[::-1] + [(1, words)] * (shortest - 1)
    found = [np.zeros((0, 3), np.int64)]
    for k, grams in levels:
        at, lag = _seeds(k, grams, 1 if k == shortest else 2 * k, 4 * k)
        start = at - _matching(steps, at, at + lag, forward=False)
        length = at + _matching(steps, at, at + lag, forward=True) + lag - start
        long = length >= np.maximum(min_words, 2 * lag)
        found.append(np.stack([start, length, lag], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also matches at multiples of its period.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Which words stay when every run keeps its first period only."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def find_periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """All periodic runs of every text, and the text without their repeats.

    Returns one row per input row: ``id``, ``n_words``, ``runs`` (structs of
    ``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed`` (the words that stay, joined by single spaces).  Words are
    runs of non-blank characters, compared exactly.  NULL, empty and blank
    texts have no words, no runs and an empty ``collapsed``.  Runs may overlap.
    Repeated rows and ids are treated each on their own; other columns are
    ignored.  Each text is handled whole by one task.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in split_rows(whole)):
            counts, runs, collapsed = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                own = find_runs(numbers, min_words)
                if len(own):
                    words = [words[i] for i in np.flatnonzero(without_repeats(own, len(words)))]
                counts.append(len(numbers))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own.tolist()])
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(
        search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
