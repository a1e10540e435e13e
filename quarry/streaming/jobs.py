"""Structured Streaming jobs over the marketplace and film tables.

Each job reads its table as a file stream, keeps its state in Spark's state
store and its progress in a checkpoint below ``out``, and runs with an
``availableNow`` trigger: it processes everything that has arrived, in
micro-batches, and stops.  Started again with the same ``out`` it resumes
from the checkpoint, so no row is lost or counted twice.  The function
returns the result table as it stands after the run.

Repeated rows: copies may arrive in different micro-batches.  Where the
contract places no bound on how late a copy can come, the stream
de-duplicates on the row key with unbounded state (the state store keeps
one entry per key).  Where event time bounds lateness (60 days), the
watermark lets Spark drop state for days that can no longer change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import DEFAULT_KEYWORDS, keyword_hit
from quarry.plans.commerce import TEXT_COLS, customer_states
from quarry.plans.load import default_output
from quarry.sources.tables import Tables
from quarry.streaming.sinks import KeyedTable, stream_table

LATENESS = "61 days"


def event_time(col: str) -> F.Column:
    """A zone-less timestamp as the instant with the same UTC wall clock.

    Watermarks need an instant; reading the wall clock as UTC keeps day
    windows (aligned to the epoch) on the stored calendar days.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def review_stream_state_means(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean review score per customer state, kept current as reviews stream in.

    Reviews are de-duplicated on their key across batches, looked up in the
    static order, customer and geo tables, and averaged per state.  After
    each batch the whole per-state table (one row per state) replaces the
    previous one.
    """
    target = out or default_output(spark, "review_stream_state_means", root)
    t = Tables(spark, root)
    reviews = (
        stream_table(spark, root, "order_reviews", max_files_per_trigger)
        .select("order_id", "review_id", "review_score")
        .dropDuplicates(["order_id", "review_id"])
    )
    orders = t.clean("shop_orders", "order_id", "customer_id")
    by_state = customer_states(t, reviews.join(orders, "order_id", "left")).groupBy("state").agg(
        F.max("state_name").alias("state_name"), F.avg("review_score").alias("mean_review")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/table")

    _run(by_state.writeStream.outputMode("complete").foreachBatch(publish), f"{target}/checkpoint")
    return spark.read.parquet(f"{target}/table")


def order_stream_daily_status_counts(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct orders per purchase day and status from an order stream.

    Late rows up to 60 days count: the watermark trails the latest purchase
    time by a little more than that.  A repeated order carries the same
    purchase time, so de-duplicating on ``(order_id, time)`` under the
    watermark is exact and its state is released as days close.  Changed
    day counts are upserted into a keyed table after each batch.
    """
    target = out or default_output(spark, "order_stream_daily_status_counts", root)
    orders = (
        stream_table(spark, root, "shop_orders", max_files_per_trigger)
        .select("order_id", "order_status", event_time("order_purchase_timestamp").alias("ts"),
                F.to_date("order_purchase_timestamp").alias("day"))
        .withWatermark("ts", LATENESS)
        .dropDuplicates(["order_id", "ts"])
    )
    counts = orders.groupBy(F.window("ts", "1 day").alias("w"), "day", "order_status").agg(
        F.count(F.lit(1)).alias("n_orders")
    ).select("day", "order_status", "n_orders")
    table = KeyedTable(spark, f"{target}/table", ["day", "order_status"])
    _run(counts.writeStream.outputMode("update").foreachBatch(table.upsert), f"{target}/checkpoint")
    return table.current()


def item_stream_order_totals(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-order item totals, upserted as each batch of item rows arrives.

    Items are de-duplicated on ``(order_id, order_item_id)`` across batches;
    the per-order totals live in the state store and every batch upserts
    the orders it changed.
    """
    target = out or default_output(spark, "item_stream_order_totals", root)
    items = (
        stream_table(spark, root, "order_items", max_files_per_trigger)
        .select("order_id", "order_item_id", "price", "freight_value")
        .dropDuplicates(["order_id", "order_item_id"])
    )
    totals = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.max("order_item_id").alias("last_item_id"),
    )
    table = KeyedTable(spark, f"{target}/table", ["order_id"])
    _run(totals.writeStream.outputMode("update").foreachBatch(table.upsert), f"{target}/checkpoint")
    return table.current()


def payment_stream_large_card_payments(
    spark: SparkSession,
    root: str,
    above=1000,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each credit-card payment above ``above``, emitted once into an append-only sink.

    The Parquet file sink commits each batch's files in its metadata log
    together with the checkpoint, so a replayed batch never adds a second
    copy; copies of a payment arriving later are removed by key.
    """
    target = out or default_output(spark, "payment_stream_large_card_payments", root)
    payments = (
        stream_table(spark, root, "order_payments", max_files_per_trigger)
        .filter((F.col("payment_type") == "credit_card") & (F.col("payment_value") > F.lit(above)))
        .dropDuplicates(["order_id", "payment_sequential"])
    )
    _run(
        payments.writeStream.outputMode("append").format("parquet").option("path", f"{target}/table"),
        f"{target}/checkpoint",
    )
    return spark.read.parquet(f"{target}/table")


def credit_stream_cast_sizes(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Credit rows and distinct actors per movie, kept current as credits stream in.

    Two streaming queries read the same source: one de-duplicates whole
    credit rows and counts them per movie, the other de-duplicates
    ``(movie, actor)`` pairs and counts those.  Each count is a plain
    counter per movie in the state store, so the movie with a tenth of all
    credits is one small state entry rather than a set of its actors.
    """
    target = out or default_output(spark, "credit_stream_cast_sizes", root)
    credits = stream_table(spark, root, "movie_roles", max_files_per_trigger)
    rows = credits.dropDuplicates(["actor_id", "movie_id", "role"]).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_credits")
    )
    pairs = credits.dropDuplicates(["movie_id", "actor_id"]).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_actors")
    )
    credit_table = KeyedTable(spark, f"{target}/credits", ["movie_id"])
    actor_table = KeyedTable(spark, f"{target}/actors", ["movie_id"])
    _run(rows.writeStream.outputMode("update").foreachBatch(credit_table.upsert),
         f"{target}/checkpoint_credits")
    _run(pairs.writeStream.outputMode("update").foreachBatch(actor_table.upsert),
         f"{target}/checkpoint_actors")
    return credit_table.current().join(actor_table.current(), "movie_id", "full").select(
        "movie_id",
        F.coalesce("n_credits", F.lit(0)).cast("long").alias("n_credits"),
        F.coalesce("n_actors", F.lit(0)).cast("long").alias("n_actors"),
    )


def review_stream_daily_keyword_hits(
    spark: SparkSession,
    root: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reviews, keyword hits and the hits' mean score per creation day, as reviews stream in.

    The keyword test runs on arrival, so only a flag and a score enter the
    state.  Rows up to 60 days late count; repeated rows count once.
    """
    target = out or default_output(spark, "review_stream_daily_keyword_hits", root)
    reviews = (
        stream_table(spark, root, "order_reviews", max_files_per_trigger)
        .select(
            "order_id", "review_id", "review_score",
            event_time("review_creation_date").alias("ts"),
            F.to_date("review_creation_date").alias("day"),
            keyword_hit(TEXT_COLS, keywords).alias("hit"),
        )
        .withWatermark("ts", LATENESS)
        .dropDuplicates(["order_id", "review_id", "ts"])
    )
    per_day = reviews.groupBy(F.window("ts", "1 day").alias("w"), "day").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if("hit").alias("n_hits"),
        F.avg(F.when(F.col("hit"), F.col("review_score"))).alias("hit_mean"),
    ).select("day", "n_reviews", "n_hits", "hit_mean")
    table = KeyedTable(spark, f"{target}/table", ["day"])
    _run(per_day.writeStream.outputMode("update").foreachBatch(table.upsert), f"{target}/checkpoint")
    return table.current()


def complaint_stream_late_orders(
    spark: SparkSession,
    root: str,
    max_score: int = 2,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert for each review of up to ``max_score`` on an order delivered after its estimated date.

    Orders and reviews are both streams, and either side may come first, any
    time apart.  The join therefore keeps both without a time limit, but only
    what can still give an alert: low scores, and orders that were late.
    Copies are dropped by key before the join.  The Parquet sink commits each
    batch's files together with the checkpoint, so a restart repeats no alert.
    """
    target = out or default_output(spark, "complaint_stream_late_orders", root)
    days_late = F.date_diff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    late = (
        stream_table(spark, root, "shop_orders", max_files_per_trigger)
        .select(F.col("order_id").alias("late_order"), days_late.alias("days_late"))
        .filter("days_late >= 1")
        .dropDuplicates(["late_order"])
    )
    complaints = (
        stream_table(spark, root, "order_reviews", max_files_per_trigger)
        .select("review_id", "order_id", "review_score", "review_creation_date")
        .filter(F.col("review_score") <= F.lit(max_score))
        .dropDuplicates(["review_id", "order_id"])
    )
    alerts = complaints.join(late, F.col("order_id") == F.col("late_order")).drop("late_order")
    _run(
        alerts.writeStream.outputMode("append").format("parquet").option("path", f"{target}/table"),
        f"{target}/checkpoint",
    )
    return spark.read.schema(alerts.schema).parquet(f"{target}/table")
