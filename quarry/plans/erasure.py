"""Erase long-inactive buyers from every table that holds their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_dir

# Tables whose rows belong to an order.
ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews", "order_handovers", "review_products")
REPORT = "table_name string, rows_read long, rows_removed long, rows_kept long"


def inactive_buyers(customers: DataFrame, orders: DataFrame, inactive_days: int) -> DataFrame:
    """``customer_unique_id`` of buyers with orders, all older than the cutoff.

    The cutoff lies ``inactive_days`` times 24 hours before the latest purchase
    in ``orders``.  An order without a purchase time keeps its buyer.
    """
    latest = orders.agg((F.max("order_purchase_timestamp") - F.expr(f"make_dt_interval({int(inactive_days)})")).alias("cutoff"))
    old = F.coalesce(F.col("order_purchase_timestamp") < latest.scalar(), F.lit(False))
    # Reduced to one row per account before accounts are brought together as buyers.
    accounts = orders.groupBy("customer_id").agg(F.bool_and(old).alias("old"))
    return (
        customers.filter(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
        .join(accounts, "customer_id").groupBy("customer_unique_id").agg(F.bool_and("old").alias("old"))
        .filter("old").select("customer_unique_id")
    )


def inactive_buyer_erasure(spark: SparkSession, root: str, out: str | None = None, inactive_days: int = 730) -> DataFrame:
    """Write all tables without the rows of inactive buyers; return counts per table.

    Tables are written as ``<out>/<name>.parquet``, kept rows unchanged, and the
    inputs stay as they are.  Who is erased is decided once and stored, so all
    tables agree.  The report is emptied first and written last: a folder
    whose ``erasure_report`` has no rows comes from a stopped run.
    Without ``out`` every run takes a new folder; a rerun into the same one
    replaces its tables.
    """
    out = (out or job_dir(spark, "inactive_buyer_erasure")).rstrip("/")
    read = lambda name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    written = lambda name: spark.read.parquet(f"{out}/{name}.parquet")
    save = lambda rows, name: rows.write.mode("overwrite").parquet(f"{out}/{name}.parquet")

    spark.createDataFrame([], REPORT).write.mode("overwrite").parquet(f"{out}/erasure_report.parquet")
    customers, orders = read("customers"), read("shop_orders")
    save(inactive_buyers(customers, orders, inactive_days), "erased_buyers")
    erased_accounts = customers.join(written("erased_buyers"), "customer_unique_id", "left_semi").select("customer_id")
    save(orders.join(erased_accounts, "customer_id", "left_semi").select("order_id").distinct(), "erased_orders")

    save(customers.join(written("erased_buyers"), "customer_unique_id", "left_anti").select(*customers.columns), "customers")
    for name in ORDER_TABLES:
        rows = read(name)
        save(rows.join(written("erased_orders"), "order_id", "left_anti").select(*rows.columns), name)
    counts = []
    for name in ("customers", *ORDER_TABLES):
        n_read, n_kept = read(name).count(), written(name).count()
        counts.append((name, n_read, n_read - n_kept, n_kept))
    for name in ("erased_buyers", "erased_orders"):  # the ids themselves must go too
        save(spark.createDataFrame([], written(name).schema), name)
    save(spark.createDataFrame(counts, REPORT), "erasure_report")
    return written("erasure_report")
