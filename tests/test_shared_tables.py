"""The stored order table and the erasure of inactive buyers."""

from __future__ import annotations

import tempfile

from quarry.plans.erasure import ORDER_TABLES, inactive_buyer_erasure
from quarry.plans.order_table import order_facts


def test_order_table_is_replaced_and_joins_without_a_shuffle(spark, odd):
    out = tempfile.mkdtemp(prefix="quarry-facts-") + "/facts"
    first = order_facts(spark, odd, out, buckets=4).count()
    facts = order_facts(spark, odd, out, buckets=4)
    assert facts.count() == first == facts.select("order_id").distinct().count()
    per_order = facts.groupBy("order_id").agg({"paid_total": "sum"})
    assert "Exchange" not in per_order._jdf.queryExecution().executedPlan().toString()


def test_erasing_again_removes_nothing(spark, sf001):
    once, twice = (tempfile.mkdtemp(prefix="quarry-erasure-") for _ in range(2))
    first = inactive_buyer_erasure(spark, sf001, once).collect()
    assert {r.table_name for r in first} == {"customers", *ORDER_TABLES}
    assert all(r.rows_removed > 0 for r in first)
    assert spark.read.parquet(f"{once}/erased_buyers.parquet").count() == 0
    again = inactive_buyer_erasure(spark, once, twice).collect()
    assert {r.table_name: r.rows_kept for r in first} == {r.table_name: r.rows_read for r in again}
    assert all(r.rows_removed == 0 for r in again)
