"""Corpus jobs over one folder of tables, each with its production parameters.

Every function takes ``(spark, root)``, applies one operator of this package
to the whole of its table and returns a table that other jobs can join on the
document or page id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_passages, word_count
from quarry.llm.language_model import score_texts
from quarry.llm.license_scan import scan_licenses
from quarry.llm.mixing import mixing_rates
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.personal_data import PATTERNS, find_personal_data
from quarry.llm.quality import score_quality
from quarry.llm.quality_rules import apply_quality_rules
from quarry.llm.token_shards import default_tokenizer, write_training_order
from quarry.llm.toxicity import score_toxicity
from quarry.session import job_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold for each id, the same on every run and in every table."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest doc_id."""
    return near_duplicate_groups(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten or more words of a benchmark item, and of which items."""
    found = find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = word_count("spans")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def text_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is kept out of the model."""
    held_out = F.coalesce(_fold("doc_id", 5) == 1, F.lit(False))
    docs = _table(spark, root, "documents")
    scored = score_texts(docs.select(F.col("doc_id").alias("id"), "text", (_fold("doc_id", 5) != 1).alias("learn")))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("unigram_score").alias("base_score"), "score",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality; a quarter of the labels is held out."""
    labels = _table(spark, root, "labels").filter(_fold("doc_id", 4) != 2)
    scored = score_quality(_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out."""
    labels = _table(spark, root, "labels").filter(_fold("doc_id", 5) != 0)
    scored = score_toxicity(_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds addresses, numbers or credentials."""
    found = find_personal_data(_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *(of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(list(PATTERNS)))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


# Shares of all tokens that each language gets in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document for the training mix's language weights."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    rated = mixing_rates(docs.drop("lang"), docs.select("doc_id", "lang"), LANGUAGE_WEIGHTS)
    return rated.select("doc_id", "n_tokens", "membership", "rate")


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's tokens in training order; where each sequence lies."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return write_training_order(docs, job_dir(spark, "training_order"), default_tokenizer())


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes, and how much of the best-covered wording it holds."""
    found = scan_licenses(_table(spark, root, "documents"))
    starts, named = F.col("phrases.start"), F.col("phrases.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, F.col("notices.label"))).alias("labels"),
        best.alias("score"),
    )
