"""Iterative graph algorithms on a bipartite member-group graph.

A co-membership graph (two members are linked when they share a group)
would have one edge per pair of members in each group, which is quadratic
in the size of a group: one movie holding a tenth of all credits would
produce a tenth squared of all pairs.  These algorithms never build it.
They work on the ``(member, group)`` incidence table instead, whose size is
the number of memberships, and express each step on the co-membership graph
as two aggregations through the groups.

Every iteration is a handful of shuffles driven by a loop on the Spark
driver that reads back one scalar (a count or a sum) to decide whether to
continue.  State is persisted between iterations and checkpointed to the
session's reliable checkpoint folder every ``checkpoint_every`` iterations,
which cuts the lineage and lets a lost executor's blocks be recomputed from
the last checkpoint rather than from the first iteration.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGE_KEY = 100_000  # rows of one key, about what a task sorts in a few megabytes


class _Stepper:
    """Persist each new state, checkpoint periodically, release the old one."""

    def __init__(self, checkpoint_every: int):
        self.every = max(1, checkpoint_every)
        self.step = 0
        self.current: DataFrame | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        # The new state is built (cached or checkpointed) before the old one
        # is released: it is computed from the old one, and releasing that
        # first would make every step recompute the chain back to the last
        # checkpoint.
        self.step += 1
        if self.step % self.every == 0:
            nxt = df.checkpoint(eager=True)
        else:
            nxt = df.persist(StorageLevel.MEMORY_AND_DISK)
            nxt.count()
        if self.current is not None:
            self.current.unpersist()
        self.current = nxt
        return nxt


def _with_least(rows: DataFrame, key: str, value: str, at_most: int | None = None) -> DataFrame:
    """``rows`` with the least ``value`` of their ``key`` as ``least``; NULL keys are left out.

    A key can belong to a large share of all rows.  The few that have at least
    ``LARGE_KEY`` rows are sent to every task, so their rows stay where they are.
    None are looked for if a key is known to have fewer, ``at_most``.
    """
    least = rows.groupBy(key).agg(F.min(value).alias("least"), F.count(F.lit(1)).alias("n"))
    if at_most is not None and at_most < LARGE_KEY:
        return rows.join(least.drop("n"), key)
    large = F.broadcast(least.filter(F.col("n") >= LARGE_KEY).drop("n"))
    others = rows.join(large, key, "left_anti").join(least.filter(F.col("n") < LARGE_KEY).drop("n"), key)
    return rows.join(large, key).unionByName(others)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each node of an undirected edge list.

    Alternates two star steps until the edges stop changing: every node hands
    its larger neighbours, then its smaller ones, to the smallest node it
    knows.  Each round at least halves long chains, so their length costs
    rounds only logarithmically, and the edge list never grows.  Every round
    is checkpointed to the session's reliable checkpoint folder.  Returns
    ``(node, label)`` for each node of an edge; self-links keep lone nodes.
    """
    nodes = edges.select(F.explode(F.array(F.col(a), F.col(b))).alias("node")).distinct()
    links = edges.select(
        F.greatest(F.col(a), F.col(b)).alias("u"), F.least(F.col(a), F.col(b)).alias("v")
    ).filter("u <> v").distinct().checkpoint(eager=True)
    before = (links.count(),)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = (
            _with_least(both, "u", "v", before[0]).filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        )
        links = (
            _with_least(links, "u", "v", before[0])
            .select(F.explode(F.array(
                F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v"))
            )).alias("e")).select("e.u", "e.v").filter("u <> v").distinct()
            .checkpoint(eager=True)
        )
        state = tuple(links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first())
        if state == before:
            break
        before = state
    return nodes.join(links, nodes["node"] == links["u"], "left").select(
        "node", F.coalesce("v", "node").alias("label")
    )


def component_labels(
    incidence: DataFrame, member: str = "member", group: str = "group"
) -> DataFrame:
    """Smallest member id reachable from each member through shared groups.

    ``incidence`` holds distinct ``(member, group)`` rows.  Every member is
    linked to its group's smallest member, one edge per membership, and the
    components of those edges are the answer.  Returns ``(member, label)``.
    """
    pairs = incidence.select(F.col(member).alias("m"), F.col(group).alias("g"))
    found = connected_components(_with_least(pairs, "g", "m"), "m", "least")
    return found.select(F.col("node").alias(member), "label")


def hop_distances(
    incidence: DataFrame,
    source,
    member: str = "member",
    group: str = "group",
    checkpoint_every: int = 3,
) -> DataFrame:
    """Fewest shared-group steps from ``source`` to every reachable member.

    Breadth-first: the frontier's groups not seen before, then those groups'
    members not seen before, one hop per round.  The visited sets only grow
    and are checkpointed, so each round touches the incidence table once.
    Returns ``(member, distance)``; empty if ``source`` has no membership.
    """
    pairs = incidence.select(F.col(member).alias("m"), F.col(group).alias("g")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    frontier = (
        pairs.filter(F.col("m") == F.lit(source)).select("m").distinct().checkpoint(eager=True)
    )
    seen = frontier.select("m", F.lit(0).alias("distance"))
    seen_groups = pairs.limit(0).select("g").checkpoint(eager=True)
    for hop in itertools.count(1):
        groups = (
            pairs.join(frontier, "m", "left_semi").select("g").distinct()
            .join(seen_groups, "g", "left_anti").checkpoint(eager=True)
        )
        frontier = (
            pairs.join(groups, "g", "left_semi").select("m").distinct()
            .join(seen.select("m"), "m", "left_anti").checkpoint(eager=True)
        )
        if frontier.isEmpty():
            break
        seen_groups = seen_groups.unionByName(groups)
        seen = seen.unionByName(frontier.select("m", F.lit(hop).alias("distance")))
        if hop % checkpoint_every == 0:
            seen_groups = seen_groups.coalesce(pairs.rdd.getNumPartitions()).checkpoint(eager=True)
            seen = seen.coalesce(pairs.rdd.getNumPartitions()).checkpoint(eager=True)
    pairs.unpersist()
    return seen.select(F.col("m").alias(member), F.col("distance").cast("int"))


SMALLEST_PART, LARGEST_PART = 10_000, 1_000_000  # memberships packed into one row
_GIVEN = "part long, home long, amounts array<double>, before array<double>, change double"


def _join_lists(column: pa.ChunkedArray) -> np.ndarray:
    """All elements of a numeric list column, one list after the other."""
    return np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks])


def _member_parts(pairs: DataFrame, parts: int) -> DataFrame:
    """Memberships packed by member, one row for each of ``parts`` parts.

    ``members`` and ``groups`` hold the part's distinct ids.  Membership ``i``
    joins ``members[owner[i]]`` and ``groups[slot[i]]``.  Groups are ordered by
    ``homes``, the part where the shares of a group are added up.  ``weights``
    is for numbers of the members; it starts empty.
    """

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("home")
        members, groups = (rows[name].combine_chunks().dictionary_encode() for name in ("m", "g"))
        slot = groups.indices.to_numpy()
        homes = np.empty(len(groups.dictionary), np.int64)
        homes[slot] = rows["home"].to_numpy()
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.table({
            "part": rows["part"][:1], "members": whole(members.dictionary), "groups": whole(groups.dictionary),
            "homes": whole(pa.array(homes)), "owner": whole(members.indices), "slot": whole(groups.indices),
            "weights": pa.array([[]], pa.list_(pa.float64())),
        })

    kinds = dict(pairs.dtypes)
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(parts)).alias
    return pairs.select("m", "g", place("m")("part"), place("g")("home")).groupBy("part").applyInArrow(
        build,
        f"part long, members array<{kinds['m']}>, groups array<{kinds['g']}>, homes array<long>, owner array<int>, "
        "slot array<int>, weights array<double>",
    )


def _from_neighbours(packed: DataFrame, given: DataFrame, parts: int, update: Callable[..., np.ndarray]) -> DataFrame:
    """Every member gives a number to each of its groups and gets what the others gave there.

    ``given`` has the columns of ``_GIVEN``: a row for each part with the
    ``amounts`` its members give, those they gave ``before`` and a ``home`` of
    -1.  ``update`` turns what members get, their ``weights`` and what they gave
    before into new amounts, returned like ``given`` with their largest
    relative ``change``.

    A part sends one sum for each of its groups, so a group that a tenth of
    all members belong to costs no task more than another.
    """
    kind = dict(packed.dtypes)["groups"]

    def send(part: pa.Table, known: pa.Table) -> pa.Table:
        owner, slot, homes = (_join_lists(part[name]) for name in ("owner", "slot", "homes"))
        sums = np.bincount(slot, _join_lists(known["amounts"])[owner], len(homes))
        cuts = np.flatnonzero(np.diff(homes, prepend=-1, append=parts))
        lists = lambda values: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)
        return pa.table({
            "part": pa.repeat(part["part"][0], len(cuts) - 1), "home": homes[cuts[:-1]],
            "amounts": lists(pa.array(sums)), "groups": lists(part["groups"].combine_chunks().flatten()),
        })

    def add_up(sent: pa.Table) -> pa.Table:
        group = sent["groups"].combine_chunks().flatten().dictionary_encode().indices.to_numpy()
        totals = np.bincount(group, _join_lists(sent["amounts"]))[group]
        ends = np.append(0, np.cumsum(pc.list_value_length(sent["amounts"]).to_numpy()))
        amounts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(totals))
        return pa.table({"part": sent["part"], "home": sent["home"], "amounts": amounts})

    def receive(part: pa.Table, heard: pa.Table) -> pa.Table:
        heard = heard.sort_by("home")  # first what the members gave, then the groups in the part's own order
        owner, slot, weights = (_join_lists(part[name]) for name in ("owner", "slot", "weights"))
        own, totals = _join_lists(heard["amounts"][:1]), _join_lists(heard["amounts"][1:])
        others = np.bincount(owner, totals[slot]) - np.bincount(owner) * own
        new = update(others, weights, _join_lists(heard["before"][:1]))
        change = np.divide(np.abs(new - own), new, out=np.zeros(len(new)), where=new != 0).max()
        row = {"part": part["part"][0].as_py(), "home": -1, "amounts": new, "before": own, "change": float(change)}
        return pa.Table.from_pylist([row], pa.schema([
            ("part", pa.int64()), ("home", pa.int64()), ("amounts", pa.list_(pa.float64())),
            ("before", pa.list_(pa.float64())), ("change", pa.float64()),
        ]))

    by_part = packed.groupBy("part")
    sent = by_part.cogroup(given.groupBy("part")).applyInArrow(send, f"part long, home long, amounts array<double>, groups {kind}")
    heard = sent.repartition(parts, "home").groupBy("home").applyInArrow(add_up, "part long, home long, amounts array<double>")
    return by_part.cogroup(heard.unionByName(given, allowMissingColumns=True).groupBy("part")).applyInArrow(receive, _GIVEN)


def comembership_rank(
    incidence: DataFrame,
    member: str = "member",
    group: str = "group",
    damping: float = 0.85,
    tolerance: float = 1e-7,
    checkpoint_every: int = 1,
) -> DataFrame:
    """PageRank of the weighted co-membership graph, without building it.

    The weight of a link is the number of groups two members share, and a
    member's total weight is ``W(a) = sum over its groups of (size - 1)``.
    The rank flowing into ``b`` is ``sum over a != b of s(a) w(a,b) / W(a)``,
    which equals ``sum over b's groups g of X(g) - n(b) x(b)`` with
    ``x(a) = s(a) / W(a)``, ``X(g)`` the sum of ``x`` over g's members and
    ``n(b)`` b's number of groups.  Members without links spread their rank
    evenly; as nothing else reaches them, their score is known beforehand.
    Returns ``(member, score)`` with scores summing to 1.  Rows without a
    member or a group are left out.

    The iteration starts from the random walk's own stationary vector
    (proportional to ``W``), which is already close to the answer, and stops
    when no member's score changes by more than ``tolerance`` of its value in
    one step.  Plain steps shrink the error by ``damping`` only where parts of
    the graph are hardly linked, which takes about a hundred steps.  So each
    step goes further than the plain one, by the factors of the Chebyshev
    iteration for a walk damped that much; about thirty are enough for any graph.
    Memberships are packed into parts once; a step moves one number for each
    group of a part there and back, and one scalar to the driver.
    """
    pairs = incidence.select(F.col(member).alias("m"), F.col(group).alias("g")).dropna().persist(
        StorageLevel.MEMORY_AND_DISK
    )
    n_pairs = pairs.count()
    if n_pairs == 0:
        return pairs.select(F.col("m").alias(member), F.lit(0.0).alias("score"))
    wanted = min(3 * pairs.sparkSession.sparkContext.defaultParallelism, n_pairs // SMALLEST_PART + 1)
    parts = max(wanted, n_pairs // LARGEST_PART)
    unweighted = _member_parts(pairs, parts).repartition(parts, "part").persist(StorageLevel.MEMORY_AND_DISK)

    def all_give(packed: DataFrame, amount: Column) -> DataFrame:
        return packed.select(
            F.col("part").alias("part"), F.lit(-1).cast("long").alias("home"), amount.alias("amounts"),
            amount.alias("before"), F.lit(None).cast("double").alias("change"),
        )

    ones = all_give(unweighted, F.transform("members", lambda _: F.lit(1.0)))
    weights = _from_neighbours(unweighted, ones, parts, lambda others, *_: others).select("part", F.col("amounts").alias("weights"))
    packed = unweighted.drop("weights").join(weights, "part").repartition(parts, "part").persist(StorageLevel.MEMORY_AND_DISK)
    n_nodes, total_w, n_linkless = packed.select(F.explode("weights").alias("w")).agg(
        F.count("w"), F.sum("w"), F.count_if(F.col("w") <= 0)
    ).first()
    unweighted.unpersist()
    pairs.unpersist()
    # What reaches every member by jumps, those from members without links included.
    base = (1.0 - damping) / (n_nodes - damping * n_linkless)

    def next_shares(push: float) -> Callable[..., np.ndarray]:
        def update(others: np.ndarray, weights: np.ndarray, before: np.ndarray) -> np.ndarray:
            plain = np.divide(base + damping * others, weights, out=np.zeros(len(weights)), where=weights > 0)
            return before + push * (plain - before)

        return update

    stepper = _Stepper(checkpoint_every)
    share = (1.0 - n_linkless * base) / (total_w or 1.0)
    state = all_give(packed, F.transform("weights", lambda w: F.when(w > 0, F.lit(share)).otherwise(0.0)))
    push = 1.0
    while True:
        state = stepper.advance(_from_neighbours(packed, state, parts, next_shares(push)))
        push = 1.0 / (1.0 - damping**2 * push / (2 if push == 1.0 else 4))
        if state.agg(F.max("change")).first()[0] < tolerance:
            break
    rows = packed.join(state, "part").select(F.explode(F.arrays_zip("members", "weights", "amounts")).alias("row"))
    score = F.when(F.col("row.weights") > 0, F.col("row.weights") * F.col("row.amounts")).otherwise(base)
    scores = stepper.advance(rows.select(F.col("row.members").alias(member), score.alias("score")))
    packed.unpersist()
    return scores
