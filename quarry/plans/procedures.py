"""Named, parameterised queries that SQL users call by name.

"Mean review score for one state, product category and purchase year" is
a question analysts ask again and again with new arguments, so it is also
offered as a named procedure: a Spark SQL table function,

    SELECT * FROM average_review_<tag>(:state_name, :category, :year, :status)

where ``<tag>`` names the input folder.  Its body reads temporary views of
the cleaned tables of that folder
and is written as ``LEFT SEMI JOIN``s rather than nested ``IN`` lists:
Spark cannot resolve a function parameter two ``IN`` subqueries deep, and
semi-joins never multiply rows, so an order with several matching items
still counts once.  Arguments are bound with ``spark.sql(..., args=...)``,
never spliced into the text.  Catalyst inlines the function body, so the
call plans exactly like the DataFrame version in ``commerce.average_review``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.text import fold_sql
from quarry.sources.tables import Tables

# The tables the procedure reads, each projected to the columns it needs.
_VIEWS = {
    "order_reviews": ("order_id", "review_score"),
    "shop_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "product_id"),
    "products": ("product_id", "product_category_name_english"),
    "customers": ("customer_id", "customer_zip_code_prefix"),
    "geo": ("zip_code_prefix", "state_name"),
}


def _tag(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:10]


def register_views(spark: SparkSession, root: str) -> dict[str, str]:
    """Temporary views of the cleaned tables of ``root``; returns table -> view name."""
    t = Tables(spark, root)
    names = {}
    for table, cols in _VIEWS.items():
        view = f"quarry_{_tag(root)}_{table}"
        t.clean(table, *cols).createOrReplaceTempView(view)
        names[table] = view
    return names


def register_fold(spark: SparkSession, name: str = "fold_text") -> str:
    """A SQL scalar function: lower case without accents, as ``functions.text.fold``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN {fold_sql('s')}"
    )
    return name


def register_average_review(spark: SparkSession, root: str, name: str | None = None) -> str:
    """Define the average-review table function over ``root``; returns its name."""
    v = register_views(spark, root)
    fold = register_fold(spark)
    name = name or f"average_review_{_tag(root)}"
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            p_state_name STRING, p_category STRING, p_year INT, p_status STRING)
        RETURNS TABLE (avg_review DOUBLE)
        RETURN
        SELECT AVG(r.review_score) AS avg_review
        FROM {v['order_reviews']} r
        LEFT SEMI JOIN (
            SELECT o.order_id
            FROM {v['shop_orders']} o
            LEFT SEMI JOIN (
                SELECT i.order_id
                FROM {v['order_items']} i
                LEFT SEMI JOIN {v['products']} p
                  ON p.product_id = i.product_id
                 AND {fold}(p.product_category_name_english) = {fold}(p_category)
            ) ci ON ci.order_id = o.order_id
            LEFT SEMI JOIN (
                SELECT c.customer_id
                FROM {v['customers']} c
                LEFT SEMI JOIN {v['geo']} g
                  ON g.zip_code_prefix = c.customer_zip_code_prefix
                 AND {fold}(g.state_name) = {fold}(p_state_name)
            ) sc ON sc.customer_id = o.customer_id
            WHERE o.order_status = p_status
              AND o.order_purchase_timestamp >= make_timestamp_ntz(p_year, 1, 1, 0, 0, 0)
              AND o.order_purchase_timestamp < make_timestamp_ntz(p_year + 1, 1, 1, 0, 0, 0)
        ) q ON q.order_id = r.order_id
        """
    )
    return name


def average_review_call(
    spark: SparkSession,
    root: str,
    state_name: str = "Tane Midalo",
    category: str = "varleno",
    year: int = 2018,
    status: str = "delivered",
) -> DataFrame:
    """Define the procedure, then call it with bound arguments: one ``avg_review`` row."""
    name = register_average_review(spark, root)
    return spark.sql(
        f"SELECT * FROM {name}(:state_name, :category, :year, :status)",
        args={"state_name": state_name, "category": category, "year": year, "status": status},
    )
