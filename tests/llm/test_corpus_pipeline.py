"""Pipeline stages on stored rows: repeated and missing ids, clashing columns, and all stages in a row."""

from __future__ import annotations

import base64
import random

import corpus_pipeline

# Names that the operators use for columns of their own.
CLASHES = ("row_key", "quality_score", "n_tokens", "rate", "membership", "row", "id", "component", "file", "number")


def _write_tables(spark, root, rows, leaked=()):
    extra = "".join(f", {name} string" for name in CLASHES)
    table = spark.createDataFrame([(*row, *CLASHES) for row in rows], f"doc_id long, text string, lang string{extra}")
    table.repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, text) for i, text in enumerate(leaked)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return spark.read.parquet(f"{root}/documents.parquet")


def test_rows_with_repeated_or_missing_ids(spark, tmp_path):
    # Made-up texts: copies share an id or have none, and one row without an id leaks a benchmark item.
    copied, leaked, other = (" ".join(f"{word}{i}" for i in range(30)) for word in ("copy", "leak", "other"))
    rows = [(7, copied), (7, copied), (None, copied), (3, copied), (None, leaked), (None, other), (5, None)]
    docs = _write_tables(spark, tmp_path, [(*row, "en") for row in rows], [leaked])
    once = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert {tuple(r)[:2] for r in once.collect()} == {(3, copied), (None, leaked), (None, other), (5, None)}
    assert once.count() == 4
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.text or "" for r in clean.collect()) == sorted(["", other] + 4 * [copied])


def test_all_stages_keep_the_callers_columns(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    good, bad = ([f"{kind}{i}" for i in range(300)] for kind in ("fine", "junk"))
    # Made-up texts: good ones, bad ones, a copy and a leaked passage.
    texts = [" ".join(rng.choices(words, k=80)) for words in (good, bad) for _ in range(40)]
    texts += [texts[0], texts[1]]
    rows = [(i, text, "en" if i % 3 else "de") for i, text in enumerate(texts)]
    docs = _write_tables(spark, tmp_path, rows, [" ".join(texts[5].split()[20:40])])
    labels = [(i, int(i < 40)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + f" {b}".encode() for b in range(256)))
    monkeypatch.setattr(corpus_pipeline, "default_tokenizer", lambda: str(ranks))

    stages = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        def watched(spark, docs, root, stage=stage):
            kept = stage(spark, docs, root)
            stages.append((kept.columns, sorted({r.doc_id for r in kept.collect()}), {tuple(r)[3:] for r in kept.collect()}))
            return kept
        monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, watched if n == name else s) for n, s in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    assert all(columns == docs.columns and values == {CLASHES} for columns, _, values in stages)
    expected = list(range(40))
    assert [ids for _, ids, _ in stages] == [
        [*expected, 80, 81], expected, [i for i in expected if i != 5], [i for i in expected if i != 5]
    ]


def test_texts_do_not_move_to_drop_a_few_rows(spark, tmp_path):
    # Made-up texts: a copy and a leaked passage.
    copied, leaked = (" ".join(f"{word}{i}" for i in range(30)) for word in ("copy", "leak"))
    docs = _write_tables(spark, tmp_path, [(1, copied, "en"), (2, copied, "en"), (3, leaked, "en")], [leaked])
    for stage, ids in ((corpus_pipeline.one_of_each_group, [1, 3]), (corpus_pipeline.without_benchmarks, [1, 2])):
        kept = stage(spark, docs, str(tmp_path))
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == ids
