"""Stream sources and a keyed table kept as a change log.

``stream_table`` reads ``<root>/<name>.parquet`` as a file stream with the
table's declared schema; the path may be one file or a folder to which new
files are added.  Files are taken in arrival order.

``KeyedTable`` is an upsert target on plain Parquet.  Each micro-batch
appends its changed rows under ``batch_id=<n>``, written in overwrite mode,
so replaying a batch after a restart rewrites the same folder instead of
adding a second copy.  The current table is the newest version of each key
(``max_by`` on the batch id), which one aggregation computes; writing only
changed keys keeps every batch proportional to its own size instead of the
size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` (file or folder) as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", root.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet*")


class KeyedTable:
    """A table keyed by ``keys`` whose rows are replaced by newer batches."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Record ``batch``'s rows as the newest version of their keys."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self) -> DataFrame:
        """The newest row of every key."""
        log = self.spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
