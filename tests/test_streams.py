"""Streams that arrive in several files and runs give the whole-table answer.

Each test builds its own input folder: the streamed table is a folder that
receives files in two phases, with repeated rows and, for orders, rows that
arrive after later-dated ones; the job runs after each phase with the same
output folder, so the second run resumes from the first run's progress.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import duck, rows_of, same_rows
from quarry.plans.oracles import oracle_queries
from quarry.streaming import jobs

ORACLES = oracle_queries()


def _copy_static(spark, src, dst, names):
    for name in names:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")


def _append(df, folder, files):
    df.repartition(files).write.mode("append").parquet(folder)


def _check(spark, fn, name, src, root, out):
    got = rows_of(fn(spark, root, out=out, max_files_per_trigger=1))
    cols, want = duck(src, ORACLES[name])
    ok, why = same_rows(got, [tuple(r) for r in want])
    assert ok, why


def test_item_totals_upsert_across_runs(spark, sf001):
    root, out = tempfile.mkdtemp(prefix="quarry-in-"), tempfile.mkdtemp(prefix="quarry-out-")
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    # Items of one order are split over both phases, so orders are updated in place.
    first = items.filter(F.col("order_item_id") == 1)
    second = items.filter(F.col("order_item_id") != 1)
    folder = f"{root}/order_items.parquet"
    _append(first, folder, 2)
    jobs.item_stream_order_totals(spark, root, out=out, max_files_per_trigger=1)
    _append(second.unionByName(first.limit(100)), folder, 3)
    _check(spark, jobs.item_stream_order_totals, "item_stream_order_totals", sf001, root, out)


def test_order_counts_keep_late_and_repeated_rows(spark, sf001):
    root, out = tempfile.mkdtemp(prefix="quarry-in-"), tempfile.mkdtemp(prefix="quarry-out-")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    day = F.to_date("order_purchase_timestamp")
    cut = orders.agg(F.percentile_approx(day, 0.5)).first()[0]
    late_from, near_end = cut - dt.timedelta(days=30), cut + dt.timedelta(days=20)
    older = orders.filter(day < F.lit(late_from - dt.timedelta(days=200)))
    early = orders.filter((day >= F.lit(late_from - dt.timedelta(days=200))) & (day < F.lit(late_from)))
    late = orders.filter((day >= F.lit(late_from)) & (day < F.lit(cut)))
    near = orders.filter((day >= F.lit(cut)) & (day < F.lit(near_end)))
    rest = orders.filter(day >= F.lit(near_end))
    folder = f"{root}/shop_orders.parquet"
    # Files arrive in date order except the late ones, at most 50 days behind.
    _append(older, folder, 1)
    _append(early, folder, 1)
    jobs.order_stream_daily_status_counts(spark, root, out=out, max_files_per_trigger=1)
    _append(near, folder, 1)
    jobs.order_stream_daily_status_counts(spark, root, out=out, max_files_per_trigger=1)
    _append(late.unionByName(early.limit(100)), folder, 1)
    _append(rest.unionByName(near.limit(100)), folder, 1)
    _check(spark, jobs.order_stream_daily_status_counts, "order_stream_daily_status_counts",
           sf001, root, out)


def test_complaints_alert_once_whichever_side_comes_first(spark, sf001):
    root, out = tempfile.mkdtemp(prefix="quarry-in-"), tempfile.mkdtemp(prefix="quarry-out-")
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    reviews = spark.read.parquet(f"{sf001}/order_reviews.parquet")
    order_files, review_files = f"{root}/shop_orders.parquet", f"{root}/order_reviews.parquet"
    # Half of the orders come before their reviews, the others after them; copies come in both runs.
    _append(orders.filter(half), order_files, 2)
    _append(reviews.filter(~half), review_files, 2)
    first = jobs.complaint_stream_late_orders(spark, root, out=out, max_files_per_trigger=1)
    assert first.count() == 0
    _append(orders, order_files, 2)
    _append(reviews, review_files, 2)
    _check(spark, jobs.complaint_stream_late_orders, "complaint_stream_late_orders", sf001, root, out)
    again = jobs.complaint_stream_late_orders(spark, root, out=out)
    assert again.count() == again.select("review_id", "order_id").distinct().count() > 0
