"""Near-duplicate groups by an exact Jaccard join with adaptive prefixes.

A document's set holds its distinct word shingles.  Take any order of all
shingles: two sets that are similar enough share at least ``m`` of the first
``n - need + m`` shingles of each, for every ``m``.  That is used twice.

First in the order of the shingles' hashes, to find the few documents that may
have a partner at all: a quarter of each set is enough to tell.  Equal sets
are one by then.  For the documents left, shingles are counted and ordered from
rare to common.  A longer prefix costs more look-ups but demands more shared
shingles before a pair is compared, so each document takes the ``m`` with the
smallest expected cost.

Links are found in rounds.  Each document is compared with the one it shares
most with among the most typical members of its shingles, unless both are in
one component already; this joins almost every group at the cost of one
comparison a document.  When a round finds nothing new, all remaining pairs
between different components follow.  Size, shared-shingle and bitmap bounds
discard pairs inside the joins; every surviving pair is compared exactly.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.blocks import split_rows
from quarry.llm.words import distinct, hash_words, shingle_hashes
from quarry.operators.graph import connected_components
from quarry.session import job_dir, scratch_dir

BITMAP_WORDS = 16
BITMAP = [f"bits{i}" for i in range(BITMAP_WORDS)]
COMPARE_COST = 4  # one exact comparison, in shingle look-ups
BROADCAST_ROWS = 500_000  # ids or ids with digests, up to about 30 MB
SALTS = 64  # parts of a large group of equal sets

_SET = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("same_set", pa.binary()), ("sample", pa.list_(pa.int64()))])
_PROFILE = pa.schema(
    [("id", pa.int64()), ("n_shingles", pa.int64()), ("n_shared", pa.int64()), ("must_share", pa.int64()),
     ("shared", pa.binary()), ("prefix", pa.list_(pa.int64()))]
    + [(name, pa.int64()) for name in BITMAP]
)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a shorter text is one shingle."""
    hashes, first = hash_words(column)
    return [distinct(shingle_hashes(hashes[a:b], max(1, min(size, b - a)))) for a, b in pairwise(first)]


def _need(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any similar one."""
    return -(-percent * n // 100)


def _must_find(n: int, percent: int) -> int:
    """How many shared shingles the sample of a set of ``n`` is long enough to promise."""
    return 1 + (n - _need(n, percent)) // 4


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every document's set size, a digest of its set, and the set's first shingles by hash."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in split_rows(whole)):
            rows = []
            for doc_id, own in zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text"), words)):
                n = len(own)
                row = {"id": doc_id, "n_shingles": n}
                if n and doc_id is not None:
                    row["same_set"] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                    row["sample"] = own[: n - _need(n, percent) + _must_find(n, percent)].view(np.int64)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, _SET)

    return docs.mapInArrow(summarise, "id long, n_shingles long, same_set binary, sample array<long>")


def _links_between_copies(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all documents of each set, with the set of ``b``; no set's smallest id is a ``b``.

    A set can belong to a third of all documents.  Each is linked to the
    smallest id in one of many parts of its group, and those to each other.
    """
    salted = sets.select("id", "same_set", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"))
    parts = salted.groupBy("same_set", "salt").agg(F.min("id").alias("near"), F.count(F.lit(1)).alias("n"))
    first = parts.groupBy("same_set").agg(F.min("near").alias("first"), F.sum("n").alias("n")).filter("n > 1")
    near = salted.join(parts.filter("n > 1"), ["same_set", "salt"]).select(F.col("near").alias("a"), F.col("id").alias("b"), "same_set")
    far = parts.join(first.drop("n"), "same_set").select(F.col("first").alias("a"), F.col("near").alias("b"), "same_set")
    return near.unionByName(far).filter("a <> b")


def _with_spread(grams: DataFrame) -> DataFrame:
    """``grams`` whose shingle occurs in more than one row, with the number of rows as ``spread``.

    A set holds a shingle once, so none fills a task, and one shuffle is enough.
    """
    spread = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    return grams.withColumn("spread", spread).filter("spread > 1")


def if_small(keys: DataFrame) -> DataFrame:
    """Stored ``keys``, sent to every task where they are few; more are joined by a shuffle."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _may_have_partner(unique: DataFrame, percent: int) -> DataFrame:
    """Ids of the sets whose sample holds enough shingles of other samples."""
    found = _with_spread(unique.select("id", "n_shingles", F.explode("sample").alias("shingle")))
    # The smallest similar set promises the least.
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    promised = 1 + F.floor((smallest - F.ceil(smallest * percent / 100)) / 4)
    return found.groupBy("id", "n_shingles").agg(F.count(F.lit(1)).alias("found")).filter(F.col("found") >= promised).select("id").distinct()


def _profile(doc_id: int, n: int, shared: np.ndarray, spread: np.ndarray, percent: int) -> dict:
    """One document's join columns; ``spread`` is the number of documents with each of its ``shared`` shingles."""
    need = _need(n, percent)
    order = np.lexsort((shared, spread))
    visits = np.concatenate([np.zeros(n - len(shared), np.int64), np.cumsum(spread[order] - 1)])[n - need :]
    must_share = int(np.argmin(visits * (1 + COMPARE_COST / np.arange(1, need + 1)))) + 1
    bits = np.zeros(64 * BITMAP_WORDS, bool)
    bits[shared % len(bits)] = True
    return {
        "id": doc_id,
        "n_shingles": n,
        "n_shared": len(shared),
        "must_share": must_share,
        "shared": np.sort(shared).tobytes(),
        "prefix": shared[order[: len(shared) - need + must_share]],
        **dict(zip(BITMAP, np.packbits(bits).view(np.int64).tolist())),
    }


def _profiles(docs: DataFrame, folder: str, words: int, percent: int) -> DataFrame:
    """Join columns of the documents that still may have a partner once all their shingles are counted."""
    spark = docs.sparkSession

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in split_rows(whole)):
            found = [own.view(np.int64) for own in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("id", "n_shingles"))
            rows = []
            for doc_id, n, counts in zip(*columns, batch.column("counts")):
                shared, spread = (counts.values.field(k).to_numpy() for k in (0, 1))
                rows.append(_profile(doc_id, n, shared, spread, percent))
            yield pa.RecordBatch.from_pylist(rows, _PROFILE)

    numbered = docs.mapInArrow(sets, "id long, shingles array<long>").withColumn("set", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/sets")
    grams = spark.read.parquet(f"{folder}/sets").select("set", "id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    counts = _with_spread(grams).groupBy("set", "id", "n_shingles").agg(F.collect_list(F.struct("shingle", "spread")).alias("counts"))
    enough = F.size("counts") * 100 >= F.col("n_shingles") * percent
    kinds = ", ".join(f"{name} long" for name in BITMAP)
    counts.filter(enough).select("id", F.col("n_shingles").cast("long"), "counts").mapInArrow(
        profile, f"id long, n_shingles long, n_shared long, must_share long, shared binary, prefix array<long>, {kinds}"
    ).write.parquet(f"{folder}/profiles")
    return spark.read.parquet(f"{folder}/profiles")


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    """Whether two sets hold enough shingles that other documents have too."""
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return F.least(F.col(f"{a}.n_shared"), F.col(f"{b}.n_shared")) * (100 + percent) >= both * percent


def _bitmaps_fit(a: str, b: str, percent: int) -> Column:
    """Whether bitmaps of those shingles differ in few enough places for two similar sets."""
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    shared = F.col(f"{a}.n_shared") + F.col(f"{b}.n_shared")
    differ = reduce(add, (F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in BITMAP))
    return (shared - differ) * (100 + percent) >= 2 * both * percent


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough, compared exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right, both in zip(batch.column("left"), batch.column("right"), batch.column("n").to_pylist()):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (left, right))
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * common >= percent * (both - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name, column: sets.select(F.col("id").alias(name), F.col("shared").alias(column), F.col("n_shingles").alias(f"n_{name}"))
    return (
        pairs.join(side("a", "left"), "a")
        .join(side("b", "right"), "b")
        .select("a", "b", "left", "right", (F.col("n_a") + F.col("n_b")).alias("n"))
        .mapInArrow(compare, "a long, b long")
    )


def _shared_enough(rows: DataFrame) -> DataFrame:
    """Pairs ``(a, b, common)`` with as many common prefix shingles as the less demanding side asks for."""
    least = F.least("x.must_share", "y.must_share").alias("must_share")
    return (
        rows.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), least)
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("common"), F.min("must_share").alias("must_share"))
        .filter("common >= must_share")
        .drop("must_share")
    )


def _open_lists(members: DataFrame, known: DataFrame | None) -> DataFrame:
    """Members of the shingles that still join several components.

    Returns ``(shingle, x, component)`` with the shingle's most typical member
    ``y``, the one with the fewest shingles of its own, and that one's
    component ``other``.
    """
    if known is None:
        placed = members.withColumn("component", F.col("x.id"))
    else:
        placed = members.join(known, F.col("x.id") == F.col("node"), "left").select(
            "shingle", "x", F.coalesce("label", "x.id").alias("component")
        )
    dealt = placed.repartition("shingle")
    lists = dealt.groupBy("shingle").agg(
        F.min(F.struct("x", "component")).alias("typical"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    return dealt.join(lists.filter("low < high"), "shingle").select(
        "shingle", "x", "component", F.col("typical.x").alias("y"), F.col("typical.component").alias("other")
    )


def _grouped(docs: DataFrame, folder: str, words: int, percent: int) -> DataFrame:
    """The groups of ``docs``, read from tables that are kept in ``folder``."""
    spark = docs.sparkSession
    _summaries(docs, words, percent).write.parquet(f"{folder}/summaries")
    summaries = spark.read.parquet(f"{folder}/summaries")
    known_sets = summaries.filter("same_set IS NOT NULL")
    _links_between_copies(known_sets).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    unique = known_sets.join(if_small(copies.select(F.col("b").alias("id"), "same_set")), ["id", "same_set"], "left_anti")
    _may_have_partner(unique, percent).write.parquet(f"{folder}/open")
    still_open = spark.read.parquet(f"{folder}/open")
    sets = _profiles(docs.join(if_small(still_open), "id", "left_semi"), folder, words, percent)

    own_share = (1 - F.col("n_shared") / F.col("n_shingles")).cast("float").alias("own_share")
    members = sets.select(F.explode("prefix").alias("shingle"), F.struct(own_share, "id", "n_shingles", "n_shared", "must_share").alias("x"))

    def store_similar(pairs: DataFrame, number: int) -> DataFrame:
        _similar(pairs, sets, percent).write.parquet(f"{folder}/links/round={number}")
        return spark.read.parquet(f"{folder}/links/round={number}")

    known = None
    for number in itertools.count():
        met = _open_lists(members, known).filter((F.col("component") != F.col("other")) & _sizes_fit("x", "y", percent))
        nearest = _shared_enough(met).groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b"))
        if store_similar(nearest, number).isEmpty():
            break
        known = connected_components(spark.read.parquet(f"{folder}/links").select("a", "b"))

    bitmaps = sets.select(F.col("id").alias("of"), *BITMAP)
    left = _open_lists(members, known).join(bitmaps, F.col("x.id") == F.col("of")).select(
        "shingle", F.struct("x.*", *BITMAP).alias("x"), "component"
    )
    right = left.select("shingle", F.col("x").alias("y"), F.col("component").alias("other"))
    between = left.join(right, "shingle").filter(
        (F.col("component") < F.col("other")) & _sizes_fit("x", "y", percent) & _bitmaps_fit("x", "y", percent)
    )
    store_similar(_shared_enough(between), number + 1)
    links = spark.read.parquet(f"{folder}/links").select("a", "b")

    labels = connected_components(links.unionByName(copies.select("a", "b")))
    return summaries.select("id", "n_shingles").join(
        labels.withColumnRenamed("node", "id"), "id", "left"
    ).select("id", "n_shingles", F.coalesce("label", "id").alias("component"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns ``(id, n_shingles, component)`` with one row per input row;
    ``component`` is the smallest id reachable over links.  Texts with fewer
    than ``words`` words are one shingle; NULL and wordless texts have none
    and link with nothing.  Equal texts are one group.  Rows sharing an id
    are one document with several texts; a NULL id stays alone, with a NULL
    component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    groups = job_dir(spark, "near_duplicate_groups")
    with scratch_dir(spark, "near_duplicates") as folder:
        _grouped(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), folder, words, percent).write.parquet(groups)
    return spark.read.parquet(groups)
