"""From raw documents to training shards, one stored table per stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
with the columns they came with; the last one returns where every token
sequence was written.  ``run`` stores each result as Parquet and reads it back
for the next stage, so a failed run has every finished stage on disk.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_passages
from quarry.llm.mixing import mixing_rates, repeat_by_rate
from quarry.llm.near_duplicates import if_small, near_duplicate_groups
from quarry.llm.quality import score_quality
from quarry.llm.queries import LANGUAGE_WEIGHTS
from quarry.llm.token_shards import default_tokenizer, write_training_order
from quarry.session import job_dir

MIN_QUALITY = 0.7
TEXTS_PER_BATCH = 1000


def send_few_texts(spark: SparkSession) -> None:
    """Python tasks get so many rows at once from now on; Spark's usual 10,000 whole texts fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def other_columns(docs: DataFrame) -> Column:
    """All columns but the text as one, so that none can clash with those that an operator adds."""
    return F.struct(*(name for name in docs.columns if name != "text")).alias("row")


def as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` again."""
    return rows.select(*("text" if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Stored ``docs`` as ``row``, ``doc_id``, ``text`` and ``row_key``.

    The key is made of file number and place in the file: unique even where ids repeat or are NULL.
    """
    place = docs.select(
        other_columns(docs), "doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    )
    files = sorted(r[0] for r in place.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(pa.table({"file": pa.array(files, pa.string()), "number": pa.array(range(len(files)), pa.int64())}))
    key = F.shiftleft("number", 40) + F.col("place")
    return place.join(numbers, "file").select("row", "doc_id", "text", key.alias("row_key"))


def without_rows(keyed: DataFrame, dropped: DataFrame, folder: str) -> DataFrame:
    """``keyed`` without the keys in ``dropped``, stored in ``folder`` first: texts need not move where those are few."""
    dropped.write.parquet(folder)
    return keyed.join(if_small(keyed.sparkSession.read.parquet(folder)), "row_key", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that read like those labelled good."""
    send_few_texts(spark)
    scored = score_quality(docs.select(other_columns(docs), "text", "doc_id"), spark.read.parquet(f"{root}/labels.parquet"))
    return as_before(scored.filter(F.col("quality_score") >= MIN_QUALITY), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The row with the smallest id of every near-duplicate group; repeated rows are copies too."""
    send_few_texts(spark)
    keyed = with_row_key(docs)
    groups = near_duplicate_groups(keyed, "row_key").select(F.col("id").alias("row_key"), "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component").agg(F.min_by("row_key", order).alias("row_key"))
    repeated = groups.join(first, "row_key", "left_anti").select("row_key")
    return as_before(without_rows(keyed, repeated, job_dir(spark, "one_of_each_group")), docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    send_few_texts(spark)
    keyed = with_row_key(docs)
    found = find_passages(keyed, spark.read.parquet(f"{root}/benchmark.parquet"), "row_key")
    leaked = found.filter(F.size("spans") > 0).select(F.col("id").alias("row_key"))
    return as_before(without_rows(keyed, leaked, job_dir(spark, "without_benchmarks")), docs)


def mixed_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated as often as the language weights ask for; none is lost."""
    send_few_texts(spark)
    slim = docs.select(other_columns(docs), "doc_id", "text")
    rated = mixing_rates(slim, docs.select("doc_id", "lang"), LANGUAGE_WEIGHTS, keep_all=True)
    return as_before(repeat_by_rate(rated), docs)


def training_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each token sequence lies in the training order."""
    send_few_texts(spark)
    return write_training_order(docs, job_dir(spark, "training_shards"), default_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_languages),
    ("token_shards", training_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
