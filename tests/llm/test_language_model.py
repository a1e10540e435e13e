"""Text scores against counts made word by word."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import language_model
from quarry.llm.blocks import add_up
from quarry.llm.language_model import SMOOTHING_MASS, score_texts


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def _model(rows):
    """Word counts, and trigram probabilities smoothed with those of the shorter context."""
    runs, contexts, n_words = Counter(), Counter(), Counter()
    for _, text, learn in rows:
        if learn:
            own = ["<start>", *_tokens(text)]
            n_words.update(own[1:])
            for i in range(1, len(own)):
                for j in range(max(i - 2, 0), i):
                    runs[tuple(own[j : i + 1])] += 1
                    contexts[tuple(own[j:i])] += 1
    total, distinct, m = sum(n_words.values()), len(n_words), SMOOTHING_MASS

    def probability(context, word):
        if not context:
            return (n_words[word] + 0.5) / (total + 0.5 * (distinct + 1))
        return (runs[(*context, word)] + m * probability(context[1:], word)) / (contexts[context] + m)

    return n_words, probability


def _brute(rows):
    n_words, probability = _model(rows)
    out = {}
    for i, text, _ in rows:
        own = ["<start>", *_tokens(text)]
        score = sum(math.log10(probability(tuple(own[max(k - 2, 0) : k]), own[k])) for k in range(1, len(own)))
        base = sum(math.log10(probability((), w)) for w in own[1:])
        out[i] = (len(own) - 1, sum(n_words[w] > 0 for w in own[1:]), sum(n_words.values()), base, score)
    return out


@pytest.mark.parametrize("learn_every", [1, 3, 1000])
def test_scores_match_plain_counts(spark, learn_every):
    rng = random.Random(2)
    texts = [None, "", " \t", "One", "one ONE", "x" * 100_000]
    texts += [" ".join(rng.choices("a b c dd EE Ff é É".split(), k=rng.randint(1, 60))) for _ in range(40)]
    rows = [(i, t, (i % learn_every == 1) if learn_every > 1 else True) for i, t in enumerate(texts)]
    if learn_every == 1000:
        rows = [(i, t, None) for i, t, _ in rows]
    got = score_texts(spark.createDataFrame(rows, "id long, text string, learn boolean")).collect()
    want = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:4] == want[r.id][:3]
        assert tuple(r)[4:] == pytest.approx(want[r.id][3:], rel=1e-9)


def test_probabilities_after_two_words_sum_to_one(spark):
    known = [(0, "a b a c a b", True), (1, "a b b", True)]
    asked = [*"abcz", None]
    rows = known + [(i, " ".join(["a", "b", *([w] if w else [])]), False) for i, w in enumerate(asked, 2)]
    score = {r.id: r.score for r in score_texts(spark.createDataFrame(rows, "id long, text string, learn boolean")).collect()}
    _, probability = _model(known)
    start = probability(("<start>",), "a") * probability(("<start>", "a"), "b")
    mass = sum(10 ** score[i] / start / (probability(("b", w), None) if w else 1) for i, w in enumerate(asked, 2))
    assert mass == pytest.approx(1.0)


def test_state_is_carried_between_parts_of_a_long_text(spark, monkeypatch):
    rows = [(0, "a b c a b d " * 5, True), (1, "a b c", True), (2, "b c a x b d", False)]
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", 4)
    batch = pa.RecordBatch.from_pylist([dict(zip(("id", "text", "learn"), r)) for r in rows])
    found, own, learn = language_model._occurrences(batch, language_model.run_mask(100))
    (_, totals), place = add_up(own, learn)
    n_words, _ = _model(rows)
    root = (totals[place[: len(found.words)]] + 0.5) / (sum(n_words.values()) + 0.5 * (len(n_words) + 1))
    scores = language_model._read_texts(found.first, found.pairs, place, totals, 2, root, SMOOTHING_MASS)
    assert list(scores) == pytest.approx([want[4] for want in _brute(rows).values()])


@pytest.mark.parametrize("bits", [0, 3, 6, 9])
def test_texts_are_read_when_runs_share_a_key(bits):
    rng = random.Random(bits)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 40))), i % 3 == 0) for i in range(60)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("id", "text", "learn"), r)) for r in rows])
    found, own, learn = language_model._occurrences(batch, np.uint64((1 << 64) - (1 << (64 - bits)) if bits else 0))
    (_, totals), place = add_up(own, learn)
    root = (totals[place[: len(found.words)]] + 0.5) / (learn.sum() + 0.5)
    scores = language_model._read_texts(found.first, found.pairs, place, totals, 20, root, SMOOTHING_MASS)
    n_word, n_pair, n_triple = (x.tolist() for x in np.split(totals[place], 3))
    for text, (begin, end) in enumerate(zip(found.first[:-1], found.first[1:])):
        want, before, seen_before = 0.0, 20, 0
        for i in range(begin, end):
            seen = n_pair[i] if n_word[i] and before else 0
            chance = (seen + SMOOTHING_MASS * root[i]) / (before + SMOOTHING_MASS)
            three = n_triple[i] if i > begin and seen and seen_before else 0
            want += math.log10((three + SMOOTHING_MASS * chance) / (seen_before + SMOOTHING_MASS))
            before, seen_before = n_word[i], seen
        assert scores[text] == pytest.approx(want)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "id long, text string, learn boolean")).count() == 0
