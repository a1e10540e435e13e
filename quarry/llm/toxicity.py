"""Toxic texts from subword embeddings, so that altered spellings are still caught.

A word is the mean of the vectors of its character n-grams, a passage of a few
words the mean of its words, and a linear softmax on that mean says how toxic
the passage is.  Vectors and softmax are trained together in numpy.  Labels
are given per document, though often a single word earns them, so training
gives each document's most toxic passage most of the weight, and a document
scores as its most toxic passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.quality import fit_curve
from quarry.llm.samples import labelled_sample
from quarry.llm.words import NOT_ALPHANUMERIC, hash_words, text_buffer

GRAM_BYTES = (3, 6)
TABLE_BITS = 20
DIMENSIONS = 2
PASSAGE_WORDS = 3
TEXTS_PER_CLASS = 1500
STEPS = 30
RATE = 0.2
RARITY_DECAY = 0.03
SLICE_BYTES = 2 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[list(NOT_ALPHANUMERIC)] = 32
_FOLD[65:91] += 32


class Grams(NamedTuple):
    """Subwords of a column: table row and word of each, and the passage of each word."""

    gram: np.ndarray
    word: np.ndarray
    passage: np.ndarray
    passages: np.ndarray  # number of passages before each text, and in all


def subwords(column: pa.Array) -> Grams:
    """Character n-grams of every word, its edges marked by a blank."""
    data, rows = text_buffer(pc.binary_join_element_wise(pc.fill_null(column, "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())))
    data = np.concatenate([[np.uint8(32)], _FOLD[data], np.full(GRAM_BYTES[1], 32, np.uint8)])
    gap = data == 32
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    n = len(data) - GRAM_BYTES[1]
    word_of = np.cumsum(gap[:n] & ~gap[1 : n + 1]) - 1  # of the byte after each position
    value = data[:n].astype(np.uint32)
    inside = np.ones(n, bool)
    grams, words = [], []
    for k in range(1, GRAM_BYTES[1]):
        value = value * np.uint32(0x01000193) + data[k : n + k]
        if k > 1:
            inside &= ~gap[k - 1 : n + k - 1]
        if k + 1 >= GRAM_BYTES[0]:
            at = np.flatnonzero(inside)
            mixed = (value[at] ^ (value[at] >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * k)
            grams.append((mixed >> np.uint32(32 - TABLE_BITS)).astype(np.int32))
            words.append(word_of[at])
    first = np.searchsorted(starts, rows + 1)
    passages = np.append(0, np.cumsum(-(-np.diff(first) // PASSAGE_WORDS)))
    text = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    place = np.arange(len(starts)) - first[text]
    return Grams(np.concatenate(grams), np.concatenate(words), passages[text] + place // PASSAGE_WORDS, passages)


def _means(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(group, values, n) / np.maximum(np.bincount(group, minlength=n), 1)


def _highest(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Highest value of each text's passages; 0 (an average passage) for a text without words."""
    out = np.zeros(len(groups) - 1)
    some = np.diff(groups) > 0
    if some.any():
        out[some] = np.maximum.reduceat(values, groups[:-1][some])
    return out


class _Links:
    """A weighted sparse matrix: ``down`` sums sources into targets, ``up`` goes back."""

    def __init__(self, source: np.ndarray, target: np.ndarray, n_sources: int, n_targets: int):
        self.source, self.target, self.shape = source, target, (n_sources, n_targets)
        self.share = 1 / np.bincount(target, minlength=n_targets)[target]

    def down(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.target, self.share * v[self.source], self.shape[1]) for v in values])

    def up(self, slopes: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.source, self.share * s[self.target], self.shape[0]) for s in slopes])


def train(column: pa.Array, toxic: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Toxicity that each subword adds: its trained vector times the softmax's weights."""
    found = subwords(column)
    text = np.repeat(np.arange(len(toxic)), np.diff(found.passages))
    y = toxic[text].astype(float)
    # Each different word is built from its subwords once, then averaged into passages.
    _, sample, word = np.unique(hash_words(column, NOT_ALPHANUMERIC).hashes, return_index=True, return_inverse=True)
    number = np.full(len(word), -1)
    number[sample] = np.arange(len(sample))
    own = number[found.word] >= 0
    used, gram = np.unique(found.gram[own], return_inverse=True)
    spelling = _Links(gram, number[found.word[own]], len(used), len(sample))
    passages = _Links(word, found.passage, len(sample), len(text))

    # Subwords of a handful of texts could just memorise those texts, so they fade
    # faster the fewer they are in; an insult seen two or three times still counts.
    in_text = np.unique(word * len(toxic) + text[found.passage]) // len(toxic)
    spread = np.bincount(gram, np.bincount(in_text, minlength=len(sample))[spelling.target], len(used))
    keep = spread / (spread + RARITY_DECAY)

    rng = np.random.default_rng(0)
    vectors, softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, len(used))), rng.normal(0, 1, (2, DIMENSIONS)), np.zeros(2)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    balance = np.where(y > 0, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    even = 1 / np.diff(found.passages)[text]
    for step in range(1, steps + 1):
        means = passages.down(spelling.down(vectors))
        logits = softmax @ means + bias[:, None]
        top = logits[1] - logits[0]
        p = 1 / (1 + np.exp(-np.clip(top, -30, 30)))
        weight = even
        if step > steps // 5:
            is_top = top >= _highest(top, found.passages)[text]
            weight = np.where(y > 0, is_top, is_top + even)
        error = balance * weight * (p - y)
        d_logits = np.stack([-error, error])
        slopes = spelling.up(passages.up(softmax.T @ d_logits)), d_logits @ means.T, d_logits.sum(1)
        for (m, v), value, slope in zip(state, (vectors, softmax, bias), slopes):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        vectors *= keep
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[used] = (softmax[1] - softmax[0]) @ vectors
    return table


def strongest_passages(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Logit of each text's most toxic passage, a slice of the column at a time."""
    _, rows = text_buffer(column)
    out, at = [np.zeros(0)], 0
    while at < len(column):
        upto = max(int(np.searchsorted(rows, rows[at] + SLICE_BYTES, "right")) - 1, at + 1)
        found = subwords(column[at:upto])
        words = _means(table[found.gram], found.word, len(found.passage))
        out.append(_highest(_means(words, found.passage, int(found.passages[-1])), found.passages))
        at = upto
    return np.concatenate(out)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", per_class: int = TEXTS_PER_CLASS
) -> DataFrame:
    """Probability that each text is labelled toxic (1), from its text alone.

    Fitted on at most ``per_class`` texts of each label; a quarter of them is
    kept for the curve that turns logits into probabilities.  Returns ``docs``
    with ``toxicity_score`` between 0 and 1 (it replaces a column of that
    name).  Texts without words, NULL included, score as an average passage.
    With labels of one kind only, or none, every text scores their share.
    """
    sample, sizes = labelled_sample(docs, labels, id_col, label_col, per_class)
    toxic = np.array(sample["label"].to_pylist(), float) == 1
    total = sum(sizes.values())
    if min(toxic.sum(), (~toxic).sum()) < 4:
        return docs.withColumn("toxicity_score", F.lit(sizes.get(1, 0) / total if total else 0.0))
    texts = sample["text"].combine_chunks()
    tune = np.arange(len(toxic)) % 4 == 0
    table = train(texts.filter(pa.array(~tune)), toxic[~tune])
    share = np.where(toxic, sizes[1] / toxic.sum(), (total - sizes[1]) / (~toxic).sum())
    x = strongest_passages(texts.filter(pa.array(tune)), table)
    scale = max(float(np.abs(x).max()), 1e-9)
    slope, offset = fit_curve(x / scale, toxic[tune], share[tune])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            x = strongest_passages(column, table) / scale
            yield pa.array(1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))))

    return docs.withColumn("toxicity_score", score("text"))
