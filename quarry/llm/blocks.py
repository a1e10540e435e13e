"""Blocks of documents, and counts over the whole corpus looked up per block.

A job may need, for every run of words of every document, how often it occurs
in the whole corpus.  One shuffled row per occurrence would be many times the
size of the texts.  Here documents are packed into blocks of some megabytes;
each block sends its distinct 64-bit keys once, with their counts inside the
block, as packed arrays split by key range.  One task per key range adds the
counts up and answers each block in the order it asked.  A key that occurs in
a third of all documents is one entry per block, so no key is hot.  A block
sends a row only to ranges it has keys for: bytes grow with the corpus, and
larger blocks and ranges mean fewer rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_buffer

TEXT_BYTES = 2 << 20
RANGE_BYTES = 8 << 20
_ZSTD = pa.ipc.IpcWriteOptions(compression="zstd")

# Distinct keys of a block in ascending order, and the count of each.
KeyCounts = tuple[np.ndarray, np.ndarray]


def pack(batch: pa.RecordBatch) -> bytes:
    """The rows as one compressed binary value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=_ZSTD) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def split_rows(batch: pa.RecordBatch, text_bytes: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``text_bytes`` of text; a longer text stays whole."""
    _, rows = text_buffer(batch.column("text"))
    at = 0
    while at < len(batch):
        upto = max(int(np.searchsorted(rows, rows[at] + text_bytes, "right")) - 1, at + 1)
        yield batch.slice(at, upto - at)
        at = upto


def write_blocks(docs: DataFrame, path: str, text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Pack all columns of ``docs`` (one of them ``text``) into blocks stored at ``path``.

    Returns ``(block, n_bytes, rows)``.  The table is written once and read
    by every later step, so a lost executor costs a reread, not a repack.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_rows(batch, text_bytes):
                size = text_buffer(part.column("text"))[0].size
                yield pa.RecordBatch.from_pylist(
                    [{"block": uuid.uuid4().hex, "n_bytes": size, "rows": pack(part)}]
                )

    docs.mapInArrow(blocks, "block string, n_bytes long, rows binary").write.option(
        "compression", "uncompressed"
    ).parquet(path)
    return docs.sparkSession.read.parquet(path)


def stored_bytes(blocks: DataFrame) -> int:
    """Bytes of text in all blocks."""
    return blocks.agg(F.sum("n_bytes")).first()[0] or 0


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[KeyCounts, np.ndarray]:
    """Distinct keys with summed counts, and each input key's place among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    totals = np.add.reduceat(counts[order], starts) if len(keys) else counts
    return (ranked[starts], totals), place


def _planes(values: np.ndarray) -> bytes:
    """Compressed bytes, grouped by significance: those that are mostly zero take hardly any space."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def count_over_corpus(
    blocks: DataFrame,
    keys: Callable[[pa.RecordBatch], KeyCounts],
    path: str,
    tally: Callable[[np.ndarray, np.ndarray], list[int]] | None = None,
    range_bytes: int = RANGE_BYTES,
) -> tuple[DataFrame, list[int]]:
    """``blocks`` with ``totals``: corpus-wide counts of the keys each block holds.

    ``keys`` returns a block's distinct keys in ascending order with their
    counts (zero asks for a total without adding to it).  Read ``totals``
    with ``corpus_totals``; it lines up with those keys.  ``tally`` reduces
    distinct keys and their totals to a few numbers, which are summed over
    the corpus and returned beside the blocks.  Answers are stored at ``path``.
    A key range covers the keys of about ``range_bytes`` of text.
    """
    ranges = stored_bytes(blocks) // range_bytes + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                wanted, counts = keys(unpack(row["rows"]))
                part = (wanted >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                cuts = np.append(np.flatnonzero(np.diff(part, prepend=part[:1] - 1)), len(part))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "block": row["block"],
                            "key_range": int(part[a]),
                            "wanted": _planes(np.diff(wanted[a:b], prepend=np.uint64(0))),
                            "counts": _planes(counts[a:b].astype(np.uint32)),
                        }
                        for a, b in zip(cuts[:-1], cuts[1:])
                    ],
                    pa.schema({"block": pa.string(), "key_range": pa.int64(), "wanted": pa.binary(), "counts": pa.binary()}),
                )

    def answer(asked: pa.Table) -> pa.Table:
        wanted = [np.cumsum(_from_planes(x, np.uint64), dtype=np.uint64) for x in asked["wanted"].to_pylist()]
        counts = np.concatenate([_from_planes(x, np.uint32) for x in asked["counts"].to_pylist()])
        (distinct, totals), place = add_up(np.concatenate(wanted), counts.astype(np.int64))
        found = np.split(totals[place], np.cumsum([len(x) for x in wanted])[:-1])
        tallies = [tally(distinct, totals) if tally else []] + [[]] * (len(wanted) - 1)
        return pa.table(
            {
                "block": asked["block"],
                "key_range": asked["key_range"],
                "found": pa.array([_planes(x) for x in found], pa.binary()),
                "tally": pa.array(tallies, pa.list_(pa.int64())),
            }
        )

    (
        blocks.select("block", "rows")
        .mapInArrow(ask, "block string, key_range long, wanted binary, counts binary")
        .repartition(ranges, "key_range")
        .groupBy("key_range")
        .applyInArrow(answer, "block string, key_range long, found binary, tally array<long>")
        .write.parquet(path)
    )
    answers = blocks.sparkSession.read.parquet(path)
    sums = answers.select(F.posexplode("tally")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    per_block = answers.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("key_range", "found"))).alias("totals")
    )
    return blocks.join(per_block, "block", "left").select("block", "rows", "totals"), [x[1] for x in sums]


def corpus_totals(row: dict) -> np.ndarray:
    """The corpus-wide counts of a block's keys, in the order of the keys."""
    found = [_from_planes(x["found"], np.int64) for x in row["totals"] or ()]
    return np.concatenate(found) if found else np.zeros(0, np.int64)
