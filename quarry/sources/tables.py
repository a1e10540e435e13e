"""A handle on one folder of input tables.

``Tables.raw(name)`` is the stored table as Spark reads it.
``Tables.clean(name, *cols)`` is the same table with exact repeated rows
removed, keeping only ``cols`` (plus the key).  Because rows that share a
key are copies, the de-duplication groups on the key alone and the columns a
job does not read never enter the shuffle: review text, for example, stays
out of every job that only needs scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.schemas import KEYS, SCHEMAS, UNIQUE_KEY_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Paths whose stored schema has been verified in this process.
_VERIFIED: set[str] = set()


class Tables:
    """Input tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.strict = strict

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The stored table, read with its declared schema.

        The stored schema is compared with the declared one first (a footer
        read, no scan), so a missing or mistyped column fails here rather
        than turning into silent NULLs.
        """
        declared = SCHEMAS[name]
        path = self.path(name)
        if self.strict and path not in _VERIFIED:
            check_schema(name, self.spark.read.parquet(path).schema, declared)
            _VERIFIED.add(path)
        return self.spark.read.schema(declared).parquet(self.path(name))

    def clean(self, name: str, *cols: str, by: str | None = None) -> DataFrame:
        """The table without exact repeated rows, projected to ``cols``.

        With no ``cols`` every column is kept.  For keyed tables the key is
        added to the projection for the de-duplication and dropped again if
        it was not asked for.  ``movie_roles`` has no key, so its
        projection must be the whole row (or a deliberate coarser set, which
        is then de-duplicated as a set).

        With ``by`` the rows are first hash-partitioned on that key column.
        The de-duplication then needs no shuffle of its own, and a following
        join or aggregation on ``by`` reuses the same partitioning: one
        shuffle of the table instead of two.
        """
        df = self.raw(name)
        wanted = list(cols) or df.columns
        key = KEYS[name]
        if name in UNIQUE_KEY_TABLES:
            return df.select(*wanted)
        if key is None:
            return _partitioned(df.select(*wanted), by).distinct()
        # Rows sharing a key are copies, so distinct rows of (key + wanted)
        # are exactly the distinct stored rows.  A plain distinct groups on
        # the projected columns and runs as a hash aggregate.
        extra = [k for k in key if k not in wanted]
        deduped = _partitioned(df.select(*wanted, *extra), by).distinct()
        return deduped.select(*wanted) if extra else deduped


def _partitioned(df: DataFrame, by: str | None) -> DataFrame:
    return df.repartition(by) if by else df
