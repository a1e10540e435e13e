"""Loading, profiling and checking the raw tables.

``commerce_load`` and ``film_load`` read each raw file with its declared
schema (failing on a missing or mistyped column), drop exact repeated rows,
move rows whose key is NULL or claimed by two different rows to a
quarantine folder, and write the clean tables.  Every output folder is
written in overwrite mode, so a rerun after a stop replaces any partial
output and produces the same tables.

Per table the work is one aggregation over all columns (the distinct rows
with their copy counts) and one aggregation on the key (how many distinct
rows claim it).  Both are partial aggregates, so a key or row repeated a very
large number of times never gathers in one task.  The distinct rows are
persisted, so the input is read and shuffled once.  Only the keys claimed by
several rows are joined back.  They are persisted first: Spark then knows how
many there are, and moves the rows for the join only if the keys are too many
to send to every task.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.session import job_dir
from quarry.sources.schemas import COMMERCE_TABLES, FILM_TABLES, KEYS, SCHEMAS
from quarry.sources.tables import Tables

LOAD_SUMMARY = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows_read", LongType(), False),
        StructField("rows_duplicate", LongType(), False),
        StructField("rows_quarantined", LongType(), False),
        StructField("rows_written", LongType(), False),
    ]
)

# Keys used to detect conflicting rows; movie_roles has none, so only its
# rows with a NULL reference are quarantined.
LOAD_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "geo": ("zip_code_prefix",),
    "movies": ("id",),
    "actors": ("id",),
    "directors": ("id",),
    "movie_roles": ("actor_id", "movie_id"),
}


def default_output(spark: SparkSession, job: str, root: str) -> str:
    """A stable output folder per job and input folder, below the shared folder."""
    tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return job_dir(spark, job, run_id=tag)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Each row of ``raw`` once, with its number of ``_copies``."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def contested_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The keys that two or more of the distinct ``rows`` have, as ``_k_`` columns."""
    claims = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in key]).agg(
        F.count(F.lit(1)).alias("_claims")
    )
    return claims.filter(F.col("_claims") > 1)


def classify(rows: DataFrame, key: tuple[str, ...], contested: DataFrame | None = None) -> DataFrame:
    """The distinct ``rows`` with ``_quarantined``.

    A row is quarantined when a key column is NULL or, for keyed tables,
    when its key is among the ``contested`` ones.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    if contested is None:
        return rows.withColumn("_quarantined", null_key)
    cond = None
    for k in key:
        c = rows[k] == contested[f"_k_{k}"]
        cond = c if cond is None else cond & c
    return (
        rows.join(contested, cond, "left")
        .withColumn("_quarantined", null_key | F.col("_claims").isNotNull())
        .select(*rows.columns, "_quarantined")
    )


def load_tables(spark: SparkSession, root: str, names: tuple[str, ...], out: str) -> DataFrame:
    """Clean and write ``names``; return one summary row per table."""
    t = Tables(spark, root)
    summary = []
    for name in names:
        raw = t.raw(name)
        key = LOAD_KEYS[name]
        distinct = distinct_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
        contested = None
        if KEYS[name] is not None:
            contested = contested_keys(distinct, key).persist(StorageLevel.MEMORY_AND_DISK)
            contested.count()
        rows = classify(distinct, key, contested)
        cols = raw.columns
        rows.filter(~F.col("_quarantined")).select(*cols).write.mode("overwrite").parquet(
            f"{out}/{name}"
        )
        rows.filter(F.col("_quarantined")).select(*cols, F.col("_copies").alias("copies")).write.mode(
            "overwrite"
        ).parquet(f"{out}/_quarantine/{name}")
        counts = rows.agg(
            F.sum("_copies").alias("read"),
            F.sum(F.col("_copies") - 1).alias("dup"),
            F.count_if("_quarantined").alias("quar"),
            F.count_if(~F.col("_quarantined")).alias("written"),
        ).first()
        if contested is not None:
            contested.unpersist()
        distinct.unpersist()
        summary.append(
            (name, int(counts["read"] or 0), int(counts["dup"] or 0), int(counts["quar"]),
             int(counts["written"]))
        )
    return spark.createDataFrame(summary, LOAD_SUMMARY)


def commerce_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load, de-duplicate, quarantine and write the eight marketplace tables."""
    return load_tables(spark, root, COMMERCE_TABLES, out or default_output(spark, "commerce_load", root))


def film_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load, de-duplicate, quarantine and write the four film-catalog tables."""
    return load_tables(spark, root, FILM_TABLES, out or default_output(spark, "film_load", root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types, row counts and NULL counts of every table.

    One aggregate per table computes the row count and all NULL counts in a
    single scan; ``stack`` turns its one row into one row per column.
    """
    t = Tables(spark, root)
    parts = []
    for name in COMMERCE_TABLES + FILM_TABLES:
        df = t.raw(name)
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
        ]
        stacked = ", ".join(
            f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields)
        )
        parts.append(
            df.agg(*aggs).selectExpr(
                f"'{name}' AS table_name", "_rows AS n_rows",
                f"stack({len(fields)}, {stacked}) AS (column_name, position, data_type, n_nulls)",
            ).select(
                "table_name", "column_name", F.col("position").cast("int"), "data_type",
                F.col("n_rows").cast("long"), F.col("n_nulls").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_zip_code_prefix", "geo", "zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geo", "zip_code_prefix"),
    ("movie_roles", "movie_id", "movies", "id"),
    ("movie_roles", "actor_id", "actors", "id"),
    ("movies", "director_ids", "directors", "id"),
)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reference between tables: non-NULL references and how many find no parent.

    The child table is de-duplicated first (copies count once), on its key and
    the reference alone where it has a key; list
    columns count each element.  Parents are joined on their distinct keys,
    so the check is one shuffle join per relation, with the aggregate partial.
    """
    t = Tables(spark, root)
    parts = []
    for child, col, parent, pcol in REFERENCES:
        rows = t.clean(child, col) if KEYS[child] else t.clean(child)
        ref = rows.select(F.explode(col).alias("_ref")) if col == "director_ids" else rows.select(
            F.col(col).alias("_ref")
        )
        ref = ref.filter(F.col("_ref").isNotNull())
        keys = t.raw(parent).select(F.col(pcol).alias("_key")).distinct()
        joined = ref.join(keys, ref["_ref"] == keys["_key"], "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("n_refs"), F.count_if(F.col("_key").isNull()).alias("n_orphans")
            ).select(F.lit(f"{child}.{col}->{parent}.{pcol}").alias("relation"), "n_refs", "n_orphans")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_clean(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A clean table written by a load, read back with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}")
