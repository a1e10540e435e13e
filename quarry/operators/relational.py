"""Ranking and grouping operators shared by the analyses.

``top_k`` keeps ``limit`` right after ``orderBy`` so Spark plans a
``TakeOrderedAndProject``: every task keeps only its best ``k`` rows and the
final merge sees ``k * tasks`` rows, never the whole input.

``rank_within`` ranks rows inside partitions with ``rank`` (ties share a
rank and the next rank skips) and keeps ranks up to ``n``.  Spark pushes the
rank limit below the shuffle (``WindowGroupLimit``), so each partition ships
only its candidate rows.  Rank aggregated counts, not raw rows.

``join_spread`` joins a lookup table to rows of which one key may hold a large
share: such a key is dealt over several tasks, and only its lookup row is repeated.

``folded_counts`` groups text by its folded form (case and accents
ignored) and shows the smallest raw spelling of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import fold


ROWS_PER_PART = 50_000


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; give a unique tiebreak last."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, partition: list[str], order: Column, n: int,
                name: str) -> DataFrame:
    """Rows whose ``rank()`` within ``partition`` by ``order`` is at most ``n``."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(name, F.rank().over(w)).filter(F.col(name) <= n)


def frequent_keys(rows: DataFrame, key: str, part_rows: int = ROWS_PER_PART) -> DataFrame:
    """``(key, _parts)`` of the keys with more than ``part_rows`` rows, one part for that many.

    At most one key for every ``part_rows`` rows is frequent, so the list can be broadcast.
    """
    parts = F.ceil(F.count(F.lit(1)) / part_rows).cast("int")
    return rows.groupBy(key).agg(parts.alias("_parts")).filter(F.col("_parts") > 1)


def deal_rows(rows: DataFrame, frequent: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` with their ``_part``: those of a frequent key are told apart by column ``by``."""
    part = F.coalesce(F.pmod(F.xxhash64(by), F.col("_parts")), F.lit(0)).cast("int")
    return rows.join(F.broadcast(frequent), key, "left").withColumn("_part", part).drop("_parts")


def copy_to_parts(lookup: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """``lookup`` with each frequent key's row repeated for every ``_part`` of it."""
    parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    return lookup.join(F.broadcast(frequent), key, "left").withColumn("_part", F.explode(parts)).drop("_parts")


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, by: str,
                part_rows: int = ROWS_PER_PART, keep_part: bool = False) -> DataFrame:
    """Inner join on ``key``; no key brings much more than ``part_rows`` rows to one task.

    Rows that agree on ``key`` and ``by`` meet in one task.  With ``keep_part`` the
    result has ``_part``, and grouping by these three columns needs no shuffle.
    """
    frequent = frequent_keys(rows, key, part_rows)
    dealt, copies = deal_rows(rows, frequent, key, by), copy_to_parts(lookup, frequent, key)
    if keep_part:
        # The grouping sorts the rows; hashing the few lookup rows saves a sort for the join.
        return dealt.join(copies.hint("shuffle_hash"), [key, "_part"])
    return dealt.join(copies, [key, "_part"]).drop("_part")


def folded_counts(df: DataFrame, col: str, keys: list[str] | None = None,
                  count_name: str = "n") -> DataFrame:
    """Rows per ``keys`` and folded ``col``, with the smallest raw spelling.

    Output columns: ``keys``, ``_folded``, ``col`` (smallest raw value in
    code-point order) and ``count_name``.  NULL values of ``col`` are
    dropped.  The count is a partial aggregate, so a very common name
    costs one row per task in the shuffle.
    """
    keys = keys or []
    raw = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return raw.groupBy(*keys, fold(col).alias("_folded")).agg(
        F.min(col).alias(col), F.sum("_n").alias(count_name)
    )
