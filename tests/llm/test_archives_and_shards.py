"""Round trips: ARC to WARC and back, texts to token shards and back."""

from __future__ import annotations

import glob
import gzip
import tempfile

import numpy as np
import pytest

from quarry.llm.token_shards import (
    END_OF_TEXT, default_tokenizer, feistel_places, load_tokenizer, read_sequences, write_training_order,
)
from quarry.llm.web_archives import convert_archives, iso_date, read_arc, read_archives


def _arc(version, captures):
    """A made-up ARC file of either version."""
    names = f"{version} 0 test\nfields\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 19970101000000 text/plain {len(names)}\n".encode() + names
    for url, date, body in captures:
        middle = "" if version == 1 else "200 - - 0 t.arc "
        out += f"\n{url} 192.0.2.7 {date} text/html {middle}{len(body)}\n".encode() + body
    return out


HTTP = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n"


def test_archives_survive_the_conversion(spark):
    page = "é\r\n\r\nWARC/1.1\n".encode() * 20
    files = [
        ("a.arc", _arc(1, [("http://a/", "20010203040506", HTTP + page), ("http://b/", "2002", HTTP + b"short")])),
        ("b.arc.gz", gzip.compress(_arc(2, [("http://c/", "19990101000000", HTTP + page), ("http://d/", "2003", HTTP + b"short"),
                                           ("http://e/", "2004", HTTP), ("dns:x", "2004", b"192.0.2.7")]))),
    ]
    out = f"{tempfile.mkdtemp(prefix='run-')}/warc"
    convert_archives(spark.createDataFrame(files, "path string, content binary"), out)
    got = {r.url: r for r in read_archives(spark, out).collect()}
    assert len(got) == 6
    assert got["http://c/"].payload == page and got["http://c/"].record_type == "response"
    first = got["http://a/"]
    assert (first.record_type, first.refers_to_url, first.payload_bytes) == ("revisit", "http://c/", len(page))
    assert first.payload_digest == got["http://c/"].payload_digest
    assert got["http://b/"].payload == got["http://d/"].payload == b"short"
    assert got["http://e/"].payload == b"" and got["dns:x"].record_type == "resource"


def test_damaged_archives_are_refused():
    good = _arc(1, [("http://a/", "2001", b"x" * 50)])
    with pytest.raises(ValueError, match="cut short"):
        list(read_arc("t", good[:-1]))
    with pytest.raises(ValueError, match="no ARC header"):
        list(read_arc("t", good + b"\nnot a header\n"))
    assert iso_date("1999") == "1999-01-01T00:00:00Z"


@pytest.mark.parametrize("n", [1, 2, 3, 100, 1000, 4097])
def test_places_are_a_permutation(n):
    places = feistel_places(np.arange(n), n, "k")
    assert sorted(places) == list(range(n))
    if n > 99:
        assert (places != feistel_places(np.arange(n), n, "other")).mean() > 0.9


def test_shards_hold_every_token_in_order(spark):
    texts = [None, "", "One text.", "zwei Texte\n" * 50, "é" * 300]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    out = f"{tempfile.mkdtemp(prefix='run-')}/shards"
    index = write_training_order(docs, out, default_tokenizer(), length=16, shard_sequences=10).collect()
    files = sorted(glob.glob(f"{out}/part-*"))
    assert sorted(r.slot for r in index) == list(range(len(index)))
    rows = {}
    for r in index:
        with open(files[r.shard], "rb") as shard:
            assert r.byte_offset == r.slot % 10 * 33
            rows[r.slot] = next(read_sequences(shard, r.slot % 10, 16))
    order = feistel_places(np.arange(len(index)), len(index), "epoch-0")
    tokens = np.concatenate([rows[slot] for slot in order])
    encode = load_tokenizer(default_tokenizer()).encode_ordinary
    want = [token for t in texts for token in [*encode(t or ""), END_OF_TEXT]]
    assert tokens[: len(want)].tolist() == want and set(tokens[len(want) :]) <= {END_OF_TEXT}


def test_no_documents_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_training_order(docs, f"{tempfile.mkdtemp(prefix='run-')}/none", default_tokenizer()).count() == 0
