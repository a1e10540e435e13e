"""Merging daily order batches: the final table, re-applied batches, a stopped merge."""

from __future__ import annotations

import tempfile

from compare import data_root
from quarry.plans.merge import MergedTable, daily_order_batches, merge_batches


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_applying_again_changes_nothing(spark):
    root = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-")
    first = _rows(merge_batches(spark, daily_order_batches(spark, root), out, ["order_id"]))
    again = merge_batches(spark, daily_order_batches(spark, root), out, ["order_id"])
    assert _rows(again) == first
    applied = MergedTable(spark, out, ["order_id"]).applied()
    assert applied.count() == applied.distinct().count()


def test_later_batch_replaces_and_stopped_merge_is_invisible(spark):
    # Made-up rows for the test: order a changes status in a later batch.
    out = tempfile.mkdtemp(prefix="run-")
    schema = "order_id string, order_status string, batch string"
    day1 = spark.createDataFrame([("a", "created", "2020-01-01"), ("b", "created", "2020-01-01"),
                                  ("b", "created", "2020-01-01")], schema)
    merge_batches(spark, day1, out, ["order_id"])
    table = MergedTable(spark, out, ["order_id"])
    before = _rows(table.current())
    assert before == [("a", "created"), ("b", "created")]

    # A merge stopped after writing its rows but before logging the batch.
    day2 = spark.createDataFrame([("a", "delivered", "2020-01-02"), ("c", "created", "2020-01-02")],
                                 schema)
    day2.write.partitionBy("batch").parquet(f"{out}/deltas/version=stopped")
    assert _rows(table.current().select("order_id", "order_status")) == before

    # The next run applies it, once.
    merged = merge_batches(spark, day1.unionByName(day2), out, ["order_id"])
    assert _rows(merged) == [("a", "delivered"), ("b", "created"), ("c", "created")]
    assert sorted(r.batch for r in table.applied().collect()) == ["2020-01-01", "2020-01-02"]


def test_late_order_of_an_applied_day_arrives(spark):
    # Made-up rows for the test: order b reaches day one after it was applied.
    out = tempfile.mkdtemp(prefix="run-")
    schema = "order_id string, order_status string, batch string"
    first = [("a", "created", "2020-01-01"), ("c", "created", "2020-01-02")]
    merge_batches(spark, spark.createDataFrame(first, schema), out, ["order_id"])
    grown = [*first, ("b", "created", "2020-01-01")]
    merged = merge_batches(spark, spark.createDataFrame(grown, schema), out, ["order_id"])
    assert [r[0] for r in _rows(merged)] == ["a", "b", "c"]
