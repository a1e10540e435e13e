"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm.decontamination import find_passages, word_count

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items, size=10):
    words, hit, ids = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        n = min(size, len(own))
        for i in range(len(own) - n + 1) if n else ():
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit.update(range(j, j + n))
                    ids.add(item_id)
    return len(words), len(hit), sorted(ids - {None})


def _made_up(seed=5):
    """Made-up items and documents that quote parts of them."""
    rng = random.Random(seed)
    vocabulary = [f"v{i}é" for i in range(30)] + ["the", "of", "a"] * 10
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 2, 3, 9, 10, 11, 25, 40, 40])]
    items += [(20, None), (21, " - "), (None, items[7][1]), (22, items[8][1]), (22, items[8][1]), (23, "the the the the")]
    texts = [None, "", "...", "The the THE the, the"]
    for _ in range(60):
        parts = rng.choices(vocabulary[:30], k=rng.randint(0, 30))
        source = _words(rng.choice(items)[1])
        cut = rng.randint(0, max(0, len(source) - 5))
        parts[len(parts) // 2 : len(parts) // 2] = source[cut : cut + rng.choice([5, 9, 10, 12, 40])]
        texts.append(rng.choice([" ", "\n", "; "]).join(parts).upper().replace("É", "é"))
    return items, texts


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_hits_match_a_plain_search(spark, item_bytes):
    items, texts = _made_up()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, items int")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), item_bytes=item_bytes)
    got = sorted((r.id, r.n_words, r.n, r["items"]) for r in found.withColumn("n", word_count("spans")).collect())
    assert got == sorted((i, *_brute(t, items)) for i, t in enumerate(texts) for _ in range(2))


def test_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 2, [], [])]
    assert find_passages(docs.limit(0), items).count() == 0
