"""Find passages of benchmark items inside documents.

Every run of ``window`` consecutive item words is a window (a shorter item is
one window).  A window is contained in a document only if all of its shingles
are, so looking for its rarest one is enough: shingles are ordered by how
often they occur in all documents, and only the first of each window's order
is joined with the documents.  Where it occurs, its place in the window gives
the one position at which the window could start; the document's bounds and
then every word of the window are checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import split_rows
from quarry.llm.words import NOT_ALPHANUMERIC, distinct, hash_words, shingle_hashes

SHINGLE_WORDS = 2
ITEM_BYTES_PER_PASS = 32 << 20


def _windows(items: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of each window (rows padded with 0), its length, and its item's row."""
    hashes, first = hash_words(items["text"], NOT_ALPHANUMERIC)
    rows, lengths, owners = [], [], []
    for item, (a, b) in enumerate(pairwise(first)):
        length = min(size, b - a)
        for start in range(a, b - length + 1 if length else a):
            rows.append(np.pad(hashes[start : start + length], (0, size - length)))
            lengths.append(length)
            owners.append(item)
    table = np.array(rows, np.uint64).reshape(-1, size)
    return table, np.array(lengths, np.int64), np.array(owners, np.int64)


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """Shingle starting at each word; the last words have shorter ones of their own."""
    return np.append(shingle_hashes(hashes, SHINGLE_WORDS), hashes[max(0, len(hashes) - SHINGLE_WORDS + 1) :])


class _PassageIndex:
    """The windows of one pass over the documents, keyed by their rarest shingle."""

    def __init__(self, items: pa.Table, size: int):
        self.words, self.lengths, self.owners = _windows(items, size)
        self.n_shingles = np.maximum(self.lengths - SHINGLE_WORDS + 1, 1)
        self.shingles = [
            _shingles(w[:n])[:k] for w, n, k in zip(self.words, self.lengths, self.n_shingles)
        ]
        self.vocabulary = distinct(np.concatenate(self.shingles)) if self.shingles else np.zeros(0, np.uint64)
        self.short = bool((self.lengths < SHINGLE_WORDS).any())

    def order_by_rarity(self, frequency: dict[int, int]) -> None:
        """Choose each window's prefix; ``frequency`` is by place in ``vocabulary``."""
        counts = np.zeros(len(self.vocabulary), np.int64)
        counts[list(frequency)] = list(frequency.values())
        place = [int(np.argmin(counts[np.searchsorted(self.vocabulary, s)])) for s in self.shingles]
        prefix = np.array([s[i] for s, i in zip(self.shingles, place)], np.uint64)
        order = np.argsort(prefix, kind="stable")
        self.prefix, self.place = prefix[order], np.array(place, np.int64)[order]
        self.words, self.lengths, self.owners = self.words[order], self.lengths[order], self.owners[order]
        del self.shingles

    def positions(self, hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose shingle is among the sorted ``keys``, and the shingle there."""
        kinds = [np.append(shingle_hashes(hashes, SHINGLE_WORDS), np.zeros(min(len(hashes), SHINGLE_WORDS - 1), np.uint64))]
        if self.short:
            kinds.append(hashes)
        at, values = [], []
        for own in kinds:
            hit = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own)
            at.append(hit)
            values.append(own[hit])
        return np.concatenate(at), np.concatenate(values)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(start, end, item row)`` of every window occurrence in a batch of texts."""
        at, values = self.positions(hashes, self.prefix)
        low, high = np.searchsorted(self.prefix, values, "left"), np.searchsorted(self.prefix, values, "right")
        text = np.searchsorted(first, at, "right") - 1
        starts, ends, owners = [], [], []
        for step in range(int((high - low).max(initial=0))):
            live = low + step < high
            window = (low + step)[live]
            start = at[live] - self.place[window]
            end = start + self.lengths[window]
            inside = (start >= first[text[live]]) & (end <= first[text[live] + 1])
            window, start, end = window[inside], start[inside], end[inside]
            for k in range(self.words.shape[1]):
                same = (k >= self.lengths[window]) | (hashes[np.minimum(start + k, len(hashes) - 1)] == self.words[window, k])
                window, start, end = window[same], start[same], end[same]
            starts.append(start)
            ends.append(end)
            owners.append(self.owners[window])
        none = [np.zeros(0, np.int64)]
        return np.concatenate(starts or none), np.concatenate(ends or none), np.concatenate(owners or none)


def _merge(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Disjoint spans that cover the same words."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], reach[last])]


def _search(docs: DataFrame, items: pa.Table, size: int) -> DataFrame:
    """One pass: count the items' shingles in all documents, then look for the windows."""
    index = _PassageIndex(items, size)
    ids = items["item_id"].to_pylist()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.vocabulary), np.int64)
        for batch in (part for whole in batches for part in split_rows(whole)):
            hashes, _ = hash_words(batch.column("text"), NOT_ALPHANUMERIC)
            _, values = index.positions(hashes, index.vocabulary)
            counts += np.bincount(np.searchsorted(index.vocabulary, values), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used]})

    if len(index.vocabulary):
        counted = docs.select("text").mapInArrow(frequencies, "place long, n long").groupBy("place").agg(F.sum("n"))
        index.order_by_rarity({r[0]: r[1] for r in counted.collect()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in split_rows(whole)):
            hashes, first = hash_words(batch.column("text"), NOT_ALPHANUMERIC)
            spans, found = [[]] * len(batch), [[]] * len(batch)
            if len(index.vocabulary):
                starts, ends, owners = index.find(hashes, first)
                order = np.argsort(starts, kind="stable")
                starts, ends, owners = starts[order], ends[order], owners[order]
                cuts = np.searchsorted(starts, first)
                for i in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[i], cuts[i + 1])
                    spans[i] = _merge(starts[own] - first[i], ends[own] - first[i])
                    found[i] = sorted({ids[k] for k in owners[own]} - {None})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(first)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(found, pa.list_(items["item_id"].type)),
                    batch.column("fingerprint"),
                ],
                ["id", "n_words", "spans", "items", "fingerprint"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    item_kind = "string" if pa.types.is_string(items["item_id"].type) else "long"
    return docs.mapInArrow(
        search,
        f"id {kind}, n_words long, spans array<struct<start: long, end: long>>, items array<{item_kind}>, fingerprint long",
    )


def find_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", window: int = 10, item_bytes: int = ITEM_BYTES_PER_PASS
) -> DataFrame:
    """Which words of each document lie in a passage of which benchmark items.

    ``docs`` has ``id_col`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document row:
    ``id``, ``n_words``, ``spans`` (disjoint word ranges, end exclusive) and
    ``items`` (sorted distinct ids).  Words are runs of letters, digits and
    non-ASCII characters, A-Z folded.  NULL texts have no words; items
    without words match nothing, items without an id mark words but are not
    listed.  Items are held by every task, ``item_bytes`` of text at a time:
    a larger set takes further passes over the documents.
    """
    slim = docs.select(F.col(id_col).alias("id"), "text", F.xxhash64("text").alias("fingerprint"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // item_bytes) + 1
    found = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        found.append(_search(slim, part.select("item_id", "text").toArrow(), window))
    result = reduce(DataFrame.unionByName, found)
    if passes > 1:
        # Each document row came back once per pass.
        result = (
            result.groupBy("id", "n_words", "fingerprint")
            .agg(
                F.flatten(F.collect_list("spans")).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                (F.count(F.lit(1)) / passes).cast("int").alias("copies"),
            )
            .withColumn("spans", _disjoint("spans"))
            .select("*", F.explode(F.sequence(F.lit(1), "copies")))
        )
    return result.select("id", "n_words", "spans", "items")


def _disjoint(spans: str):
    """Join overlapping spans of several passes."""
    return F.aggregate(
        F.array_sort(spans),
        F.expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(
                    F.element_at(done, -1)["start"].alias("start"),
                    F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                )),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def word_count(spans: str):
    """Words covered by disjoint spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
