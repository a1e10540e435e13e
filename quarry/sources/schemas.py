"""Declared schemas and row keys of the twelve input tables.

``KEYS`` names, per table, the columns that identify a row.  The data
contract is that two rows agreeing on the key are exact copies, so
removing repeated rows only needs the key (plus the columns a job reads),
not every column.  Tables whose key is unique hold no copies at all.
``movie_roles`` has no key: a credit is the whole row.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
    ),
    "products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
    ),
    "geo": _schema(
        ("zip_code_prefix", IntegerType()),
        ("city", StringType()),
        ("state", StringType()),
        ("state_name", StringType()),
    ),
    "movies": _schema(
        ("id", LongType()),
        ("name", StringType()),
        ("year", IntegerType()),
        ("rank", DoubleType()),
        ("genres", ArrayType(StringType(), True)),
        ("director_ids", ArrayType(LongType(), True)),
    ),
    "actors": _schema(
        ("id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("gender", StringType()),
    ),
    "directors": _schema(
        ("id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
    ),
    "movie_roles": _schema(
        ("actor_id", LongType()),
        ("movie_id", LongType()),
        ("role", StringType()),
    ),
}

KEYS: dict[str, tuple[str, ...] | None] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "geo": ("zip_code_prefix",),
    "movies": ("id",),
    "actors": ("id",),
    "directors": ("id",),
    "movie_roles": None,
}

# Tables whose key is unique in the stored data, so they hold no repeated rows.
UNIQUE_KEY_TABLES = frozenset(
    {"customers", "sellers", "products", "geo", "movies", "actors", "directors"}
)

COMMERCE_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "sellers",
    "products",
    "geo",
)
FILM_TABLES = ("movies", "actors", "directors", "movie_roles")
