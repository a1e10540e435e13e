"""Merging batches of raw order rows into one keyed orders table.

Batches are applied in order; a later batch replaces the row of an order it
repeats.  The table is kept on plain Parquet as merge-on-read:

* each run writes the batches that are new or have changed, de-duplicated on
  the key, to a version folder of its own;
* when all rows are written, the batches are logged with that version and a
  checksum of their content.  Only logged versions are part of the table, so
  a merge stopped half-way leaves the table as it was;
* a batch whose content differs from the logged one, because rows arrived
  late, is applied again whole, and its newest version counts;
* the current table is the row of each key from its newest batch, one
  aggregation over the logged deltas.

Pending batches are applied together in one Spark job, so catching up on a
thousand daily batches costs one write, not a thousand.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.load import default_output
from quarry.sources.tables import Tables

ROWS_PER_FILE = 1_000_000  # a larger batch is written by several tasks
APPLIED = "run long, batch string, version string, content string"


class MergedTable:
    """A keyed table built from ordered batches, stored under ``path``.

    Every run that finds new or changed batches writes them to a version
    folder of its own and logs them last.  A run that stops before that
    leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def applied(self) -> DataFrame:
        """The newest logged content of each batch."""
        try:
            log = self.spark.read.schema(APPLIED).json(f"{self.path}/applied")
            log.isEmpty()
        except AnalysisException:  # nothing applied yet: the log folder does not exist
            log = self.spark.createDataFrame([], APPLIED)
        newest = log.groupBy("batch").agg(F.max(F.struct("run", "version", "content")).alias("last"))
        return newest.select("batch", "last.*")

    def apply(self, batches: DataFrame, batch_col: str = "batch") -> None:
        """Apply every batch of ``batches`` whose rows differ from those last applied.

        ``batches`` holds the raw rows plus a ``batch_col`` whose values
        sort in application order.  Rows repeated inside a batch are removed
        on the key.  A batch that gained late rows is applied again, whole.
        """
        values = [c for c in batches.columns if c != batch_col]
        rows = batches.withColumn("batch", F.col(batch_col).cast("string")).select("batch", *values)
        content = rows.distinct().groupBy("batch").agg(
            F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("parts"),
            F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).alias("content")
        )
        done = self.applied()
        run = (done.agg(F.max("run")).first()[0] or 0) + 1
        version = uuid.uuid4().hex
        pending = content.join(done.select("batch", "content"), ["batch", "content"], "left_anti").select(
            F.lit(run).cast("long").alias("run"), "batch", F.lit(version).alias("version"), "content", "parts"
        ).checkpoint(eager=True)
        if pending.isEmpty():
            return
        (
            rows.join(pending.select("batch", "parts"), "batch")
            .dropDuplicates(["batch", *self.keys])
            .repartition("batch", F.pmod(F.xxhash64(*self.keys), F.col("parts")))
            .drop("parts")
            .write.partitionBy("batch").parquet(f"{self.path}/deltas/version={version}")
        )
        pending.drop("parts").coalesce(1).write.mode("append").json(f"{self.path}/applied")

    def current(self) -> DataFrame:
        """Each key's row from its newest applied batch."""
        deltas = self.spark.read.option("partitionColumnTypeInference.enabled", "false").parquet(
            f"{self.path}/deltas"
        ).withColumn("batch", F.col("batch").cast("string"))
        deltas = deltas.join(self.applied().select("batch", "version"), ["batch", "version"], "left_semi")
        values = [c for c in deltas.columns if c not in self.keys and c not in ("batch", "version")]
        latest = deltas.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch")).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def merge_batches(
    spark: SparkSession, batches: DataFrame, out: str, keys: list[str], batch_col: str = "batch"
) -> DataFrame:
    """Apply the pending batches of ``batches`` to the keyed table at ``out``; return it.

    The result has the columns of ``batches`` without ``batch_col``, one row
    per key: the row from the key's newest applied batch.
    """
    table = MergedTable(spark, out, keys)
    table.apply(batches, batch_col)
    columns = [c for c in batches.columns if c != batch_col]
    return table.current().select(*columns)


def daily_order_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows tagged with their purchase date as the batch id (ISO text sorts by date)."""
    orders = Tables(spark, root).raw("shop_orders")
    return orders.withColumn(
        "batch", F.date_format(F.to_date("order_purchase_timestamp"), "yyyy-MM-dd")
    )


def orders_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the orders, one batch per purchase day, into a keyed table and return it."""
    target = out or default_output(spark, "orders_merge", root)
    return merge_batches(spark, daily_order_batches(spark, root), target, ["order_id"])
