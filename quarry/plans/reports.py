"""End-to-end reports: each runs one analysis workflow from start to finish as
a job that writes its results.

Outputs go below the shared checkpoint folder (or an explicit ``out``) and
are written in overwrite mode, so a rerun replaces an earlier run whole.
The cohort report writes its product snapshot to a fresh folder on every
run and derives all side outputs from that snapshot, so a stopped run never
leaves a partial snapshot for the next run to reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import DEFAULT_KEYWORDS
from quarry.plans import commerce, film
from quarry.plans.load import default_output
from quarry.session import job_dir
from quarry.sources.tables import Tables


def review_challenge_report(
    spark: SparkSession,
    root: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    min_reviews: int = 31,
    out: str | None = None,
) -> DataFrame:
    """Per-state review means, keyword means and counts, lift and threshold flag.

    Writes the per-state table (replacing any earlier run) and returns it as
    read back.  The single-state question is ``commerce.average_review``.
    """
    target = out or default_output(spark, "review_challenge_report", root)
    commerce.review_challenge_measures(spark, root, keywords, min_reviews).write.mode(
        "overwrite"
    ).parquet(f"{target}/state_measures")
    return spark.read.parquet(f"{target}/state_measures")


def cohort_session_report(
    spark: SparkSession, root: str, out: str | None = None, **params
) -> DataFrame:
    """Build the product cohort once, then its mean weight and seller and customer cities.

    The cohort is written as a snapshot and every later step reads the
    snapshot, so all outputs describe the same set of products.  Returns the
    snapshot.
    """
    t = Tables(spark, root)
    target = out or job_dir(spark, "cohort_session_report")
    commerce.cohort_products(t, **params).write.mode("overwrite").parquet(f"{target}/cohort")
    cohort = spark.read.schema(t.raw("products").schema).parquet(f"{target}/cohort")
    commerce.avg_weight_of(cohort).write.mode("overwrite").parquet(f"{target}/avg_weight")
    commerce.seller_cities_of(t, cohort).write.mode("overwrite").parquet(f"{target}/seller_cities")
    commerce.customer_cities_of(t, cohort).write.mode("overwrite").parquet(f"{target}/customer_cities")
    return cohort


def window_totals_report(
    spark: SparkSession,
    root: str,
    before="2018-01-01",
    day="2018-11-24",
    out: str | None = None,
) -> DataFrame:
    """Item rows with their order totals before a date, plus one day's category totals.

    Writes both tables (the category rows sorted by category total,
    descending) and returns the order-total rows.
    """
    target = out or default_output(spark, "window_totals_report", root)
    commerce.order_item_totals(spark, root, before).write.mode("overwrite").parquet(
        f"{target}/order_totals"
    )
    commerce.category_day_sales(spark, root, day, "delivered").write.mode(
        "overwrite"
    ).parquet(f"{target}/category_day")
    return spark.read.parquet(f"{target}/order_totals")


def film_recap_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The film catalog's headline figures as ``(metric, value)`` rows."""
    t = Tables(spark, root)
    movies = t.raw("movies")
    n_dirs = F.size(film.distinct_ids("director_ids"))
    n_genres = F.size(film.distinct_ids("genres"))
    movie_stats = movies.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count_if(n_dirs > 1).alias("multi_director_movies"),
        F.max(n_dirs).alias("max_directors"),
        F.max(n_genres).alias("max_genres"),
        F.count_if(F.col("year") > 2000).alias("movies_after_2000"),
        F.count_if((F.col("year") >= 1990) & (F.col("year") < 2000)).alias("movies_1990s"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    cast = film.credits(t).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.avg("n").alias("avg_cast_size"), F.max("n").alias("max_cast_size")
    )
    actors = t.raw("actors").agg(
        F.count(F.lit(1)).alias("n_actors"),
        F.try_divide(F.count_if(F.col("gender") == "F") * 100.0, F.count("gender")).alias("female_share"),
        F.try_divide(F.count_if(F.col("gender") == "M") * 100.0, F.count("gender")).alias("male_share"),
    )
    directors = t.raw("directors").agg(F.count(F.lit(1)).alias("n_directors"))
    majority = film.female_majority_movies(spark, root).select(
        F.col("n_movies").alias("female_majority_movies")
    )
    parts = [
        _as_metrics(movie_stats),
        _as_metrics(cast),
        _as_metrics(actors),
        _as_metrics(directors),
        _as_metrics(majority),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_metrics(row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into ``(metric, value)`` rows."""
    stacked = ", ".join(f"'{n}', CAST({n} AS DOUBLE)" for n in row.columns)
    return row.selectExpr(f"stack({len(row.columns)}, {stacked}) AS (metric, value)")


def film_recap_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the film headline metrics (replacing any earlier run) and return them."""
    target = out or default_output(spark, "film_recap_report", root)
    film_recap_metrics(spark, root).coalesce(1).write.mode("overwrite").parquet(f"{target}/metrics")
    return spark.read.parquet(f"{target}/metrics")
