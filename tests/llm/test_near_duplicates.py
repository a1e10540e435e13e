"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path

from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.session import shared_dir

SCHEMA = "doc_id long, text string, id string, shingle int"


def _brute(rows, words=5, percent=80):
    sets = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        k = min(words, len(w))
        sets[doc_id] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                label[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in ids}


def _made_up_rows(seed=1):
    """Made-up texts: copies with random edits, a shared passage, short, empty and NULL texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts = [None, "", "  \n", "One", "one", "ONE two", "a b c d", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 150]))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                texts.append(" ".join(copy).upper())
            if rng.random() < 0.4:
                texts.append(" ".join(rng.choices(vocabulary, k=9) + passage))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    rows = _made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicate_groups(docs).collect()}
    assert got == _brute(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(4, text, "x", 0), (4, text, "x", 0), (None, text, "x", 0), (9, text, "x", 0)], SCHEMA)
    got = sorted((r.id or 0, r.component or 0) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (4, 4), (4, 4), (9, 4)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_the_groups_stay_on_disk(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 5, 40)), "", 0) for i in range(50)]
    assert near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).count() == 50
    assert not list(Path(shared_dir(spark).removeprefix("file:"), "quarry", "near_duplicates").glob("*"))
