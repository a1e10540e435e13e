"""The wide order table that sales, delivery and review analyses share."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.load import default_output
from quarry.sources.tables import Tables


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(22,2)")


def build_order_facts(t: Tables) -> DataFrame:
    """One row per stored order with its customer, totals, reviews and delivery.

    Items, payments and reviews are reduced to one row per order before they
    are joined, so they never multiply each other.  All three and the orders
    are partitioned on ``order_id`` once, for removing repeated rows, adding
    up and joining.
    """
    customers = t.clean("customers", "customer_id", "customer_unique_id", "customer_zip_code_prefix")
    states = t.raw("geo").select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "state")
    orders = (
        t.clean("shop_orders", "order_id", "customer_id", "order_status", "order_purchase_timestamp",
                "order_delivered_customer_date", "order_estimated_delivery_date")
        .join(customers, "customer_id", "left")
        .join(states, "customer_zip_code_prefix", "left")
    )
    items = t.clean("order_items", "order_id", "seller_id", "price", "freight_value", by="order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("items_total"), F.sum("freight_value").alias("freight_total"),
    )
    payments = t.clean("order_payments", "order_id", "payment_value", by="order_id").groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total")
    )
    reviews = t.clean("order_reviews", "order_id", "review_score", by="order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score")
    )
    purchased, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        orders.join(items, "order_id", "left").join(payments, "order_id", "left").join(reviews, "order_id", "left")
        .select(
            "order_id", "customer_unique_id", "state", "order_status", F.to_date(purchased).alias("purchase_date"),
            count("n_items"), count("n_sellers"), _money(F.col("items_total")).alias("items_total"),
            _money(F.col("freight_total")).alias("freight_total"), _money(F.col("paid_total")).alias("paid_total"),
            count("n_reviews"), "mean_score",
            (F.timestamp_diff("MICROSECOND", purchased, delivered) / F.lit(86400.0 * 1e6)).alias("delivery_days"),
            (F.to_date(delivered) > F.to_date("order_estimated_delivery_date")).alias("is_late"),
        )
    )


def order_facts(spark: SparkSession, root: str, out: str | None = None, buckets: int = 32) -> DataFrame:
    """Write the order table and return it as stored.

    The rows lie in ``buckets`` files by ``order_id``: joins and aggregates on
    that column read them without a shuffle.  Choose ``buckets`` so that a file
    holds about a gigabyte.  The table is registered as
    ``order_facts_<tag of the output folder>``; a rerun replaces it.
    """
    out = out or default_output(spark, "order_facts", root)
    table = f"order_facts_{hashlib.sha1(out.encode()).hexdigest()[:12]}"
    (
        build_order_facts(Tables(spark, root)).repartition(buckets, "order_id")
        .write.bucketBy(buckets, "order_id").sortBy("order_id").mode("overwrite").option("path", out).saveAsTable(table)
    )
    return spark.table(table)
