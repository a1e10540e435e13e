"""Token sequences written in training order, ready for sequential reads.

Texts are tokenised and cut into sequences of one length.  A keyed Feistel
network is a shuffle of 0..N-1 that needs no table: it maps each sequence's
number to its place in training, and stepping again whenever it leaves the
range (cycle walking) keeps it one-to-one for any N.  Places are split into
ranges, one file each, and every sequence takes the same number of bytes, so
training can resume at any step by seeking.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import job_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
END_OF_TEXT = 50256
ROUNDS = 4
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def feistel_places(numbers: np.ndarray, n: int, key: str) -> np.ndarray:
    """Place of each number in a keyed permutation of ``range(n)``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.frombuffer(hashlib.blake2b(key.encode(), digest_size=8 * ROUNDS).digest(), np.uint64)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    out = step(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = step(out[outside])
    return out.astype(np.int64)


def default_tokenizer() -> str:
    """The multilingual ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_sequences(docs: DataFrame, tokenizer: str, length: int, id_col: str = "doc_id") -> DataFrame:
    """Fixed-length runs of 16-bit token ids, with the documents in each.

    Texts of a task follow each other, each closed by ``END_OF_TEXT``; only a
    task's last sequence is filled up with it.  The ranks file is read by
    every task, so its path must be readable on all machines.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode_ordinary
        part, number = TaskContext.get().partitionId(), 0
        rest, waiting = np.zeros(0, np.uint16), []

        def emit(tokens: np.ndarray, owners: list) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for at in range(0, len(tokens), length):
                inside = [i for i, a, b in owners if a < at + length and b > at]
                rows.append({"part": part, "number": number, "tokens": tokens[at : at + length].tobytes(), "doc_ids": inside})
                number += 1
            return pa.RecordBatch.from_pylist(rows, schema)

        schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("tokens", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])
        for batch in batches:
            for at in range(0, len(batch), 64):
                pieces, filled = [rest], len(rest)
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                    tokens = np.array([*encode(text or ""), END_OF_TEXT], np.uint16)
                    waiting.append((doc_id, filled, filled + len(tokens)))
                    filled += len(tokens)
                    pieces.append(tokens)
                joined = np.concatenate(pieces)
                whole = len(joined) // length * length
                yield emit(joined[:whole], waiting)
                rest = joined[whole:]
                waiting = [(i, a - whole, b - whole) for i, a, b in waiting if b > whole]
        if len(rest):
            yield emit(np.pad(rest, (0, length - len(rest)), constant_values=END_OF_TEXT), waiting)

    return docs.select(F.col(id_col).cast("long"), "text").mapInArrow(
        cut, "part long, number long, tokens binary, doc_ids array<long>"
    )


def write_training_order(
    docs: DataFrame,
    out: str,
    tokenizer: str,
    key: str = "epoch-0",
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    id_col: str = "doc_id",
) -> DataFrame:
    """Write all token sequences below ``out`` in the order of a keyed shuffle.

    File ``k`` holds places ``k * shard_sequences`` onwards; every sequence
    takes ``stride(length)`` bytes, so place and offset follow from each
    other.  Returns one row per sequence: ``slot`` (its place), ``shard``,
    ``byte_offset`` and ``doc_ids``.  A NULL text is a lone end token; an
    empty table writes nothing.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "token_shards")
    token_sequences(docs, tokenizer, length, id_col).write.option("compression", "zstd").parquet(folder)
    sequences = spark.read.parquet(folder)
    counts = dict(map(tuple, sequences.groupBy("part").count().collect()))
    parts = np.array(sorted(counts), np.int64)
    before = np.cumsum([0, *(counts[p] for p in parts.tolist())])
    total = int(before[-1])

    def places(part: pa.Array, number: pa.Array) -> np.ndarray:
        numbers = before[np.searchsorted(parts, part.to_numpy())] + number.to_numpy()
        return feistel_places(numbers, total, key)

    def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequences bound for one file travel together, which compresses them better."""
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            slots = places(batch.column("part"), batch.column("number"))
            order = np.argsort(slots)
            tokens = batch.column("tokens").take(pa.array(order)).to_pylist()
            slots = slots[order]
            cuts = np.append(np.flatnonzero(np.diff(slots // shard_sequences, prepend=-1)), len(slots))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(slots[cuts[:-1]] // shard_sequences, pa.int64()),
                "slots": pa.array([slots[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.int64())),
                "packed": pa.array([squeeze(b"".join(tokens[a:b])) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            })

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All sequences of one file, of which a task holds ``shard_sequences`` at most."""
        expand, size, found = zstandard.ZstdDecompressor().decompress, 2 * length, {}
        for batch in batches:
            for slots, packed in zip(batch.column("slots").to_pylist(), batch.column("packed").to_pylist()):
                data = expand(packed)
                found |= {slot: data[i * size : (i + 1) * size] for i, slot in enumerate(slots)}
        yield pa.RecordBatch.from_pydict({"tokens": pa.array([found[slot] for slot in sorted(found)], pa.binary())})

    if total:
        (
            sequences.select("part", "number", "tokens")
            .mapInArrow(by_shard, "shard long, slots array<long>, packed binary")
            .repartitionById(-(-total // shard_sequences), F.col("shard").cast("int"))
            .mapInArrow(in_order, "tokens binary")
            # The text writer copies bytes as they are and ends each sequence with one more.
            .select(F.col("tokens").cast("string").alias("value"))
            .write.option("lineSep", "\n").text(out)
        )

    slot = F.arrow_udf(lambda part, number: pa.array(places(part, number)), "long")
    placed = sequences.select(slot("part", "number").alias("slot"), "doc_ids")
    return placed.select(
        "slot",
        F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard"),
        (F.col("slot") % shard_sequences * stride(length)).alias("byte_offset"),
        "doc_ids",
    )


def stride(length: int = SEQUENCE_TOKENS) -> int:
    """Bytes from one sequence to the next: two per token and a closing one."""
    return 2 * length + 1


def read_sequences(shard: BinaryIO, first: int, length: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """Sequences of an open shard file from its ``first`` one on, as training reads them."""
    shard.seek(first * stride(length))
    while row := shard.read(stride(length)):
        yield np.frombuffer(row, np.uint16, length)
