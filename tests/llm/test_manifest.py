"""Manifest roots and proofs against trees hashed in plain Python."""

from __future__ import annotations

import tempfile
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import folded_root, prove_rows, write_manifest

SCHEMA = "doc_id long, source string, text string, leaf int, place string"
FIELDS = ("doc_id", "source", "text")


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def _root(digests):
    while len(digests) > 1:
        digests = [_digest(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
    return digests[0]


def _roots(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, _leaf(row)), _leaf(row)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {source: _root([leaf for _, leaf in sorted(by_source[source])]) for source in order}
    return subroots, _root(list(subroots.values()))


def _made_up_rows():
    """Made-up documents: a hot source, many small ones, NULLs and a repeated row."""
    rows = [(i, "hot", f"text {i}", 0, "x") for i in range(700)] + [(1000 + i, f"s{i % 40}é", "Ä" * i, 0, "x") for i in range(90)]
    return rows + [(5, "hot", "text 5", 0, "x"), (None, "hot", None, 0, "x"), (3, None, "", 0, "x"), (2, "alone", "t" * 200_000, 0, "x")]


@pytest.mark.parametrize("rows", [_made_up_rows(), [(1, "a", "b", 0, "x")], [(i, "a", "b", 0, "x") for i in range(17)]])
def test_every_proof_leads_to_the_root(spark, rows):
    path = tempfile.mkdtemp(prefix="quarry-") + "/manifest"
    write_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), path, fields=FIELDS)
    subroots, root = _roots(rows)
    got = prove_rows(spark, path).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((_leaf(r), subroots[r[1]]) for r in rows)
    assert {r.root for r in got} == {r.folded for r in got} == {root}


def test_some_rows_are_proved_without_the_others(spark):
    rows = _made_up_rows()
    path = tempfile.mkdtemp(prefix="quarry-") + "/manifest"
    write_manifest(spark.createDataFrame(rows, SCHEMA), path, fields=FIELDS, claim=F.upper(F.sha2("text", 256)))
    wanted = spark.createDataFrame([(i,) for i in (5, 16, 17, 699, 1003, 2, 12345)], "id long")
    got = prove_rows(spark, path, wanted).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.id for r in got) == [2, 2, 5, 5, 16, 17, 699, 1003]
    assert {r.folded for r in got} == {_roots(rows)[1]}
    assert all(r.claim != r.leaf for r in got)
    changed = prove_rows(spark, path, wanted).select(folded_root(F.col("claim"), F.col("proof")).alias("x"), "root")
    assert changed.filter("x = root").count() == 0


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="quarry-") + "/manifest"
    write_manifest(spark.createDataFrame([], SCHEMA), path, fields=FIELDS)
    assert prove_rows(spark, path).count() == 0
