"""Quality, toxicity and language mixing on made-up texts with known answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import domain_memberships, mixing_rates, repeat_by_rate
from quarry.llm.quality import score_quality
from quarry.llm.toxicity import score_toxicity

SYLLABLES = "ba ko ri tu men sal der vi no pas".split()


def _text(rng, n=60):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def _labelled(spark, texts, label):
    docs = spark.createDataFrame([(i, t, 0.5) for i, (t, _) in enumerate(texts)], f"doc_id long, text string, {label}_score double")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts) if i % 3], f"doc_id long, {label} int")
    return docs, labels


def _held_out_accuracy(scored, texts, column):
    got = {r.doc_id: r[column] for r in scored.collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    return sum((got[i] >= 0.5) == y for i, (_, y) in enumerate(texts) if not i % 3) / len(range(0, len(texts), 3))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    junk = lambda: _text(rng).upper().replace(" ", "!! ")
    texts = [(_text(rng), 1) if rng.random() < 0.7 else (junk(), 0) for _ in range(600)]
    docs, labels = _labelled(spark, texts, "quality")
    assert _held_out_accuracy(score_quality(docs, labels), texts, "quality_score") > 0.95


def test_toxicity_of_unseen_spellings(spark):
    # Made-up insults: a fixed stem with an ending that is new in most texts.
    rng = random.Random(5)

    def insulted():
        words = _text(rng).split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "grumwok" + "".join(rng.choices(SYLLABLES, k=2))
        return " ".join(words)

    texts = [(insulted(), 1) if rng.random() < 0.3 else (_text(rng), 0) for _ in range(600)]
    docs, labels = _labelled(spark, texts, "toxic")
    assert _held_out_accuracy(score_toxicity(docs, labels), texts, "toxicity_score") > 0.95


def test_toxicity_of_rare_insults(spark):
    # Made-up insults, each in three labelled texts only.
    rng = random.Random(7)
    insults = "grumwok flezzig quibjox drayfump hucklyth zorgbit wexnull jimplug cragfyx yubwhig".split()
    vocabulary = _text(rng, 300).split()

    def text(insult):
        words = rng.choices(vocabulary, k=30)
        if insult:
            words[rng.randrange(30)] = insult
        return " ".join(words)

    # The first 330 texts are labelled, 30 of them toxic; the others are new to the model.
    texts = [text(insults[i // 11 % 10] if i % 11 == 0 else None) for i in range(330)]
    texts += [text(insults[i % 10] if i < 100 else None) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 11 == 0)) for i in range(330)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity_score for r in score_toxicity(docs, labels).collect()}
    insulted, clean = [score[i] for i in range(330, 430)], [score[i] for i in range(430, 530)]
    assert sum(a > b for a in insulted for b in clean) > 0.85 * len(insulted) * len(clean)


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_odd_rows_and_missing_classes(spark, score, label):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "x"), (3, ""), (4, "é " * 300_000)], "doc_id long, text string")
    for rows in ([], [(3, 1)], [(None, 1), (3, None)]):
        labels = spark.createDataFrame(rows, f"doc_id long, {label} int")
        scores = [r[-1] for r in score(docs, labels).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)


def test_rates_reach_the_target_shares(spark):
    rng = random.Random(6)
    kinds = {"en": "the of and with".split(), "de": "der und für ist".split()}
    rows = [(i, lang := "en" if i % 4 else "de", " ".join(rng.choices(kinds[lang], k=rng.randint(5, 200)))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    rated = mixing_rates(docs.drop("lang"), docs.select("doc_id", "lang"), {"en": 0.5, "de": 0.5})
    total = dict(map(tuple, rated.join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens"))).collect()))
    assert total["de"] == pytest.approx(total["en"], rel=0.05)
    repeated = repeat_by_rate(rated).groupBy("doc_id").count().collect()
    assert len(repeated) > 380 and max(r["count"] for r in repeated) >= 2


def test_mixing_can_keep_every_document(spark):
    # Half the words are common to both languages, so memberships are soft.
    rng = random.Random(9)
    kinds = {"en": "the of and with".split(), "de": "der und für ist".split(), "nl": "het een van niet".split()}
    rows = []
    for i in range(600):
        lang = "nl" if i % 20 == 0 else "en" if i % 4 else "de"
        words = rng.choices(kinds[lang] + ["radio", "hotel", "taxi", "film"], k=rng.randint(3, 60))
        rows.append((i, lang, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    rated = mixing_rates(docs.drop("lang"), docs.select("doc_id", "lang"), {"en": 0.5, "de": 0.5}, keep_all=True).cache()
    assert rated.agg(F.min("rate")).first()[0] >= 1
    assert repeat_by_rate(rated).select("doc_id").distinct().count() == 600
    tokens = [F.sum(F.col("rate") * F.col("n_tokens") * F.col("membership")[k]) for k in (0, 1)]
    de, en = rated.agg(*tokens).first()
    assert de == pytest.approx(en, rel=0.01)


def test_mixing_without_domains_or_rows(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, lang string")
    assert mixing_rates(docs, none, {"en": 1.0}).first().rate == 1.0
    assert mixing_rates(docs.limit(0), none, {"en": 1.0}).count() == 0


def test_quality_and_mixing_send_no_texts_to_the_driver(spark, monkeypatch):
    texts = ["a calm and careful sentence " * 5, "win win win now " * 9]
    docs = spark.createDataFrame([(i, f"{texts[i % 2]}{i}") for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"), F.when(F.col("doc_id") % 2 == 0, "en").otherwise("xx").alias("lang"))

    def refuse(rows):
        raise AssertionError(f"sent to the driver: {rows.columns}")

    monkeypatch.setattr(type(docs), "toArrow", refuse)
    scored = score_quality(docs, labels)
    assert all((r["quality_score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in scored.collect())
    found, names = domain_memberships(docs, labels, "doc_id", "lang")
    assert names == ["en", "xx"]
    assert all(int(np.argmax(r["membership"])) == r["doc_id"] % 2 for r in found.collect())
