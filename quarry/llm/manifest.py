"""A Merkle manifest of a table of documents, with proofs for single rows.

Every row has a digest, its leaf.  The leaves of one source, ordered by id, are
the bottom of a tree: every ``FAN`` consecutive digests are hashed into one,
level by level, until one is left.  The roots of all sources, ordered by
source, are hashed the same way into the root of the whole table.  A row's
proof holds the digests beside its path to that root: with them anyone can
check the row without the rest of the table.

Many proofs share most of their digests.  Leaves are therefore proved in packets
of neighbours.  A packet lists the nodes that it can neither hold nor derive
(the fewest that prove all its leaves together), fetches those once, derives all
shared nodes itself and cuts each leaf's own proof from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FAN = 16
DIGEST_CHARS = 64
PACKET_ROWS = 4096
TOP = -1  # number of the tree above all sources
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written with its length in bytes; NULL is a dash."""
    text = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ordered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` stored in ``order``, each with its partition (``chunk``) and its ``place`` there."""
    at = F.monotonically_increasing_id()
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at)
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    return _store(ranged.select(*rows.columns, F.shiftright("_at", 33).alias("chunk"), place.alias("place")), path)


def _earlier(count: str, *group: str) -> Column:
    """Sum of ``count`` over the chunks before this one."""
    window = Window.partitionBy(*group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(window), F.lit(0))


def _write_leaves(digests: DataFrame, path: str) -> tuple[int, int]:
    """Number the leaves within their sources; returns the number of sources and the size of the largest."""
    rows = _ordered(digests, ["source", "id", "leaf"], f"{path}/ordered")
    # One small row for each meeting of a source and a chunk gives every leaf its place in its source.
    parts = rows.groupBy("source", "chunk").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    parts = parts.withColumn("offset", _earlier("n", "source") - F.col("first"))
    sources = _ordered(parts.groupBy("source").agg(F.sum("n").alias("size")), ["source"], f"{path}/sources")
    counts = sources.groupBy("chunk").agg(F.count(F.lit(1)).alias("n")).withColumn("offset", _earlier("n"))
    trees = sources.join(counts, "chunk").select(F.col("source").alias("of"), "size", (F.col("offset") + F.col("place")).alias("tree"))
    parts = parts.join(trees, F.col("source").eqNullSafe(F.col("of"))).select("of", F.col("chunk").alias("in_chunk"), "offset", "size", "tree")
    rows.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("in_chunk"))).select(
        "id", "leaf", "claim", "tree", "size", (F.col("offset") + F.col("place")).alias("place"),
        "chunk", F.floor(F.col("place") / PACKET_ROWS).alias("packet"),
    ).write.parquet(f"{path}/leaves")
    n, largest = sources.agg(F.count(F.lit(1)), F.max("size")).first()
    return n, largest or 0


def _write_levels(bottom: DataFrame, largest: int, path: str) -> DataFrame:
    """Hash ``bottom`` (``tree``, ``size``, ``place``, ``digest``) upwards level by level; returns the roots."""
    level = _store(bottom, f"{path}/level=0")
    roots = [level.filter("size = 1")]
    while largest > 1:
        largest = -(-largest // FAN)
        under = F.array_sort(F.collect_list(F.struct("place", "digest")))
        joined = F.array_join(F.transform(under, lambda node: node["digest"]), "")
        grouped = level.filter("size > 1").groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("above")).agg(F.sha2(joined, 256).alias("digest"))
        level = _store(
            grouped.select("tree", F.ceil(F.col("size") / FAN).alias("size"), F.col("above").alias("place"), "digest"),
            f"{path}/level={len(roots)}",
        )
        roots.append(level.filter("size = 1"))
    return reduce(DataFrame.unionByName, roots).select("tree", "digest")


def write_manifest(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    source_col: str = "source",
    fields: Iterable[str] = DOCUMENT_FIELDS,
    claim: Column | None = None,
) -> None:
    """Store the manifest of ``docs`` in the new folder ``path``.

    A leaf is the ``row_digest`` of ``fields``.  ``claim`` is a digest to hold
    against the manifest later, such as that of the same row in a copy of the
    table; without one it is the leaf.  A NULL source is a source of its own and
    comes first, NULL ids come first in their source, and rows with equal ids
    are ordered by leaf.  Other columns are ignored.
    """
    leaf = row_digest(*(F.col(field) for field in fields))
    digests = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        leaf.alias("leaf"), (leaf if claim is None else claim).alias("claim"),
    )
    n_sources, largest = _write_leaves(_store(digests, f"{path}/digests"), path)
    leaves = docs.sparkSession.read.parquet(f"{path}/leaves")
    subroots = _write_levels(leaves.select("tree", "size", "place", F.col("leaf").alias("digest")), largest, f"{path}/nodes/part=sources")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_sources).cast("long").alias("size"), F.col("tree").alias("place"), "digest")
    _write_levels(top, n_sources, f"{path}/nodes/part=top")


def _missing(places: set[int], size: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes that prove all ``places`` of a tree together."""
    found, level = [], 0
    while size > 1:
        above = {place // FAN for place in places}
        found += [(level, p) for g in above for p in range(g * FAN, min(size, (g + 1) * FAN)) if p not in places]
        places, size, level = above, -(-size // FAN), level + 1
    return found


def _climb(digests: dict[int, str], size: int, fetched: dict[int, dict[int, str]]) -> tuple[str, list[dict[int, str]]]:
    """The tree's root, and on each level the joined digests below every node on a path."""
    levels: list[dict[int, str]] = []
    while size > 1:
        digests = digests | fetched.get(len(levels), {})
        under: dict[int, list[str]] = {}
        for place in sorted(digests):
            under.setdefault(place // FAN, []).append(digests[place])
        levels.append({place: "".join(group) for place, group in under.items()})
        digests = {place: sha256(joined.encode()).hexdigest() for place, joined in levels[-1].items()}
        size = -(-size // FAN)
    return digests[0], levels


def _proof(place: int, levels: list[dict[int, str]]) -> list[dict[str, str]]:
    """The digests left and right of the path from ``place`` to the root."""
    steps = []
    for level in levels:
        place, at = place // FAN, place % FAN * DIGEST_CHARS
        steps.append({"before": level[place][:at], "after": level[place][at + DIGEST_CHARS :]})
    return steps


def _by_tree(leaves: pa.Table) -> tuple[dict[int, dict[int, str]], dict[int, int]]:
    """The packet's digests by tree and place, and the size of each tree."""
    digests: dict[int, dict[int, str]] = {}
    sizes = {}
    for tree, place, size, leaf in zip(*(leaves[name].to_pylist() for name in ("tree", "place", "size", "leaf"))):
        digests.setdefault(tree, {})[place] = leaf
        sizes[tree] = size
    return digests, sizes


def prove_rows(spark: SparkSession, path: str, ids: DataFrame | None = None) -> DataFrame:
    """Proofs for the rows of the manifest at ``path``, or for those whose ``id`` is in ``ids``.

    Returns ``id``, ``leaf``, ``claim``, ``subroot`` (of the row's source),
    ``root`` and ``proof``: for every level the joined digests ``before`` and
    ``after`` the path.  ``folded_root`` leads a digest along it.
    """
    leaves = spark.read.parquet(f"{path}/leaves")
    if ids is not None:
        leaves = leaves.join(ids.select("id").distinct(), "id", "left_semi")
    nodes = spark.read.parquet(f"{path}/nodes")
    n_sources = spark.read.parquet(f"{path}/sources").count()

    def missing(packet: pa.Table) -> pa.Table:
        digests, sizes = _by_tree(packet)
        wanted = [(tree, *node) for tree, own in digests.items() for node in _missing(set(own), sizes[tree])]
        wanted += [(TOP, *node) for node in _missing(set(digests), n_sources)]
        same = {name: packet[name][0].as_py() for name in ("chunk", "packet")}
        return pa.Table.from_pylist(
            [same | {"tree": tree, "level": level, "place": place} for tree, level, place in wanted],
            pa.schema([(name, pa.int64()) for name in ("chunk", "packet", "tree", "level", "place")]),
        )

    def prove(packet: pa.Table, found: pa.Table) -> pa.Table:
        digests, sizes = _by_tree(packet)
        fetched: dict[int, dict[int, dict[int, str]]] = {}
        for node in found.to_pylist():
            fetched.setdefault(node["tree"], {}).setdefault(node["level"], {})[node["place"]] = node["digest"]
        climbed = {tree: _climb(own, sizes[tree], fetched.get(tree, {})) for tree, own in digests.items()}
        root, top = _climb({tree: subroot for tree, (subroot, _) in climbed.items()}, n_sources, fetched.get(TOP, {}))
        to_top = {tree: _proof(tree, top) for tree in climbed}
        trees = packet["tree"].to_pylist()
        proofs = [_proof(place, climbed[tree][1]) + to_top[tree] for tree, place in zip(trees, packet["place"].to_pylist())]
        return packet.select(["id", "leaf", "claim"]).append_column(
            "subroot", pa.array([climbed[tree][0] for tree in trees], pa.string())
        ).append_column("root", pa.array([root] * len(trees), pa.string())).append_column(
            "proof", pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        )

    packets = leaves.groupBy("chunk", "packet")
    wanted = packets.applyInArrow(missing, "chunk long, packet long, tree long, level long, place long")
    fetched = wanted.join(nodes.select("tree", F.col("level").cast("long"), "place", "digest"), ["tree", "level", "place"])
    kind = leaves.schema["id"].dataType.simpleString()
    return packets.cogroup(fetched.groupBy("chunk", "packet")).applyInArrow(
        prove, f"id {kind}, leaf string, claim string, subroot string, root string, proof array<struct<before: string, after: string>>"
    )
