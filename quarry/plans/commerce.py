"""Marketplace analyses: review scores by region, keyword lift, cohorts, totals.

Every function takes the session and the folder holding the tables, plus
its parameters, and returns a lazy DataFrame with exactly the documented
columns.  Repeated rows are removed on the key while reading
(``Tables.clean``), projected to the columns each job needs, so long review
text only travels when a job looks at it.

Join shape, for scale: facts (reviews, items, payments) meet orders on
``order_id`` and customers on ``customer_id`` with shuffle joins; ``geo`` is
a fixed lookup (one row per zip prefix), which Spark's size-based join
selection broadcasts.  Measures are aggregated per group with map-side
partial aggregation, so a hot state, seller or category never gathers its
raw rows in one task.  Per-order and per-category totals are computed as an
aggregate joined back to the rows instead of a window, so one huge order or
category does not become one huge window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quarry.functions.numeric import rounded_mean, safe_share
from quarry.functions.text import DEFAULT_KEYWORDS, fold, keyword_hit
from quarry.functions.time import as_date, before_day, on_day, year_range
from quarry.session import job_dir
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import Tables

TEXT_COLS = ["review_comment_message", "review_comment_title"]


# --------------------------------------------------------------------------
# Shared building blocks
# --------------------------------------------------------------------------


def order_states(t: Tables) -> DataFrame:
    """``order_id -> customer_id, state, state_name`` for every stored order.

    A customer missing from ``customers`` or a zip prefix missing from
    ``geo`` leaves the state NULL.
    """
    orders = t.clean("shop_orders", "order_id", "customer_id")
    return customer_states(t, orders)


def customer_states(t: Tables, df: DataFrame) -> DataFrame:
    """Attach ``state`` and ``state_name`` to rows carrying ``customer_id``."""
    customers = t.raw("customers").select("customer_id", "customer_zip_code_prefix")
    geo = t.raw("geo").select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "state", "state_name"
    )
    return (
        df.join(customers, "customer_id", "left")
        .join(geo, "customer_zip_code_prefix", "left")
        .drop("customer_zip_code_prefix")
    )


def scored_reviews(t: Tables, keywords: Sequence[str] | None = None) -> DataFrame:
    """Each stored review once, with its order, score and (optionally) keyword flag.

    Copies of a review carry the same text, so the flag replaces the text
    before rows are compared and only short rows are shuffled.
    """
    if keywords is None:
        return t.clean("order_reviews", "order_id", "review_score", by="order_id")
    flagged = t.raw("order_reviews").select(
        "order_id", "review_id", "review_score", keyword_hit(TEXT_COLS, keywords).alias("hit")
    )
    return flagged.repartition("order_id").distinct().drop("review_id")


def reviews_by_state(t: Tables, keywords: Sequence[str] | None = None) -> DataFrame:
    """One row per stored review with its score, state and (optionally) hit flag.

    The keyword test runs before the first shuffle, so review text is
    reduced to one boolean in the scan stage.
    """
    reviews = scored_reviews(t, keywords)
    orders = t.clean("shop_orders", "order_id", "customer_id", by="order_id")
    return customer_states(t, reviews.join(orders, "order_id", "left"))


def _state_keyword_measures(t: Tables, keywords: Sequence[str]) -> DataFrame:
    """Per state code: overall mean, keyword mean and count of scored hits."""
    scored_hit = F.when(F.col("hit"), F.col("review_score"))
    return reviews_by_state(t, keywords).groupBy("state").agg(
        F.max("state_name").alias("state_name"),
        F.avg("review_score").alias("overall_mean"),
        F.avg(scored_hit).alias("positive_mean"),
        F.count(scored_hit).alias("n_reviews"),
    )


# --------------------------------------------------------------------------
# Review scores by state
# --------------------------------------------------------------------------


def review_avg_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per customer state, with the state's full name."""
    t = Tables(spark, root)
    return reviews_by_state(t).groupBy("state").agg(
        F.max("state_name").alias("state_name"), F.avg("review_score").alias("mean_review")
    )


def keyword_lift_by_state(
    spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Per state, mean score of keyword reviews minus the mean of all reviews.

    The two means are matched by state name, so where the name is unknown
    the keyword side finds no partner: its mean and the difference are NULL.
    One pass computes both means.
    """
    m = _state_keyword_measures(Tables(spark, root), keywords)
    named = F.col("state_name").isNotNull()
    positive = F.when(named, F.col("positive_mean"))
    return m.select(
        "state",
        "state_name",
        "overall_mean",
        positive.alias("positive_mean"),
        (positive - F.col("overall_mean")).alias("diff"),
    )


def _ranked_keyword_lift(t: Tables, keywords: Sequence[str], min_reviews: int) -> DataFrame:
    m = _state_keyword_measures(t, keywords)
    overall = F.when(F.col("state_name").isNotNull(), F.col("overall_mean"))
    return m.filter(F.col("n_reviews") >= min_reviews).select(
        "state",
        "state_name",
        "positive_mean",
        "n_reviews",
        overall.alias("overall_mean"),
        (F.col("positive_mean") - overall).alias("diff"),
    )


def keyword_top_states(
    spark: SparkSession,
    root: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    min_reviews: int = 31,
) -> DataFrame:
    """States with at least ``min_reviews`` scored keyword reviews, best keyword mean first."""
    ranked = _ranked_keyword_lift(Tables(spark, root), keywords, min_reviews)
    return ranked.orderBy(F.desc_nulls_last("positive_mean"), F.asc_nulls_first("state"))


def keyword_largest_lift(
    spark: SparkSession,
    root: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    min_reviews: int = 31,
) -> DataFrame:
    """The ``keyword_top_states`` rows, largest signed lift first."""
    ranked = _ranked_keyword_lift(Tables(spark, root), keywords, min_reviews)
    return ranked.orderBy(F.desc_nulls_last("diff"), F.asc_nulls_first("state"))


def review_challenge_measures(
    spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
    min_reviews: int = 31,
) -> DataFrame:
    """Per state code: mean, keyword mean, keyword count, lift and threshold flag."""
    m = _state_keyword_measures(Tables(spark, root), keywords)
    return m.select(
        "state",
        "state_name",
        F.col("overall_mean").alias("mean_review"),
        "positive_mean",
        "n_reviews",
        (F.col("positive_mean") - F.col("overall_mean")).alias("diff"),
        (F.col("n_reviews") >= min_reviews).alias("qualifies"),
    )


def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per (state, score) and their share of the state's reviews."""
    t = Tables(spark, root)
    counts = reviews_by_state(t).groupBy("state", "review_score").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    totals = counts.groupBy(F.col("state").alias("_state")).agg(
        F.sum("n_reviews").alias("state_total")
    )
    return counts.join(totals, counts["state"].eqNullSafe(totals["_state"]), "left").select(
        "state",
        "review_score",
        "n_reviews",
        safe_share(F.col("n_reviews"), F.col("state_total")).alias("share"),
    )


# --------------------------------------------------------------------------
# average_review: one state, category and year
# --------------------------------------------------------------------------


def qualifying_orders(
    t: Tables, state_name: str, category: str, year: int, status: str = "delivered"
) -> DataFrame:
    """Order ids of ``status`` bought in ``year`` by a customer of the named
    state and holding at least one item of the category.

    A chain of semi-joins: membership never multiplies rows, so an order with
    several matching items still counts once.  Parameters are bound as
    literals, never spliced into SQL text.
    """
    products = t.raw("products").filter(
        fold("product_category_name_english") == fold(F.lit(category))
    ).select("product_id")
    cat_orders = t.raw("order_items").select("order_id", "product_id").join(
        products, "product_id", "left_semi"
    )
    zips = t.raw("geo").filter(fold("state_name") == fold(F.lit(state_name))).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix")
    )
    state_customers = t.raw("customers").select(
        "customer_id", "customer_zip_code_prefix"
    ).join(zips, "customer_zip_code_prefix", "left_semi")
    return (
        t.raw("shop_orders")
        .filter((F.col("order_status") == F.lit(status)) & year_range("order_purchase_timestamp", year))
        .select("order_id", "customer_id")
        .join(cat_orders, "order_id", "left_semi")
        .join(state_customers, "customer_id", "left_semi")
        .select("order_id")
    )


def average_review(
    spark: SparkSession,
    root: str,
    state_name: str = "Tane Midalo",
    category: str = "varleno",
    year: int = 2018,
    status: str = "delivered",
) -> DataFrame:
    """Mean review score for one customer state, English category and purchase year.

    One row; ``avg_review`` is NULL when no order qualifies.
    """
    t = Tables(spark, root)
    orders = qualifying_orders(t, state_name, category, year, status)
    reviews = t.clean("order_reviews", "order_id", "review_score")
    return reviews.join(orders, "order_id", "left_semi").agg(
        F.avg("review_score").alias("avg_review")
    )


def average_review_grid(spark: SparkSession, root: str, status: str = "delivered") -> DataFrame:
    """``average_review`` for every state name, English category and year at once.

    A review counts once per category its order holds, however many items.
    """
    t = Tables(spark, root)
    order_cats = (
        t.raw("order_items").select("order_id", "product_id")
        .join(t.raw("products").select("product_id", F.col("product_category_name_english").alias("category")),
              "product_id")
        .filter(F.col("category").isNotNull())
        .select("order_id", "category")
        .distinct()
    )
    orders = customer_states(
        t,
        t.clean("shop_orders", "order_id", "customer_id", "order_status", "order_purchase_timestamp")
        .filter(F.col("order_status") == F.lit(status))
        .select("order_id", "customer_id",
                F.year("order_purchase_timestamp").alias("year")),
    ).filter(F.col("state_name").isNotNull()).select("order_id", "state_name", "year")
    reviews = t.clean("order_reviews", "order_id", "review_id", "review_score")
    return (
        reviews.join(orders, "order_id")
        .join(order_cats, "order_id")
        .groupBy("state_name", "category", "year")
        .agg(F.avg("review_score").alias("avg_review"), F.count(F.lit(1)).alias("n_reviews"))
    )


# --------------------------------------------------------------------------
# Product cohort and its follow-up questions
# --------------------------------------------------------------------------

COHORT_DEFAULTS = dict(
    categories=("varleno", "famaga"),
    year=2018,
    payment_type="credit_card",
    payment_above=1000,
    status="delivered",
)


def cohort_products(
    t: Tables,
    categories: Sequence[str] = COHORT_DEFAULTS["categories"],
    year: int = COHORT_DEFAULTS["year"],
    payment_type: str = COHORT_DEFAULTS["payment_type"],
    payment_above=COHORT_DEFAULTS["payment_above"],
    status: str = COHORT_DEFAULTS["status"],
) -> DataFrame:
    """Products of the categories with an item in a qualifying order.

    An order qualifies when it has ``status``, was bought in ``year`` and has
    one payment row of ``payment_type`` strictly above ``payment_above``
    (payments are not summed).  Four semi-joins; no row is multiplied.
    """
    folded = [fold(F.lit(c)) for c in categories]
    paid = t.raw("order_payments").filter(
        (F.col("payment_type") == F.lit(payment_type))
        & (F.col("payment_value") > F.lit(payment_above))
    ).select("order_id")
    orders = (
        t.raw("shop_orders")
        .filter((F.col("order_status") == F.lit(status)) & year_range("order_purchase_timestamp", year))
        .select("order_id")
        .join(paid, "order_id", "left_semi")
    )
    sold = t.raw("order_items").select("order_id", "product_id").join(orders, "order_id", "left_semi")
    return (
        t.raw("products")
        .filter(fold("product_category_name_english").isin(*folded))
        .join(sold.select("product_id").distinct(), "product_id", "left_semi")
    )


def product_cohort(spark: SparkSession, root: str, **params) -> DataFrame:
    """Products of chosen categories sold in large card-paid orders of a year.

    Written once and returned as read back: pass the result as ``cohort`` to
    the follow-up questions and all of them speak of the same products.
    """
    path = f"{job_dir(spark, 'product_cohort')}/cohort"
    cohort_products(Tables(spark, root), **params).write.parquet(path)
    return spark.read.schema(SCHEMAS["products"]).parquet(path)


def avg_weight_of(cohort: DataFrame) -> DataFrame:
    """Exact mean weight of a product set, rounded to cents of a gram."""
    w = F.col("product_weight_g").cast("long")
    return cohort.agg(
        rounded_mean(F.sum(w), F.count(w), scale_in=0).alias("avg_weight_g")
    )


def seller_cities_of(t: Tables, cohort: DataFrame) -> DataFrame:
    """Distinct cities of sellers who sold any product of ``cohort``."""
    sellers = t.raw("order_items").select("product_id", "seller_id").join(
        cohort.select("product_id"), "product_id", "left_semi"
    )
    zips = t.raw("sellers").join(sellers.select("seller_id").distinct(), "seller_id", "left_semi").select(
        F.col("seller_zip_code_prefix").alias("zip_code_prefix")
    ).distinct()
    return t.raw("geo").join(zips, "zip_code_prefix", "left_semi").select("city").distinct()


def customer_cities_of(t: Tables, cohort: DataFrame) -> DataFrame:
    """Distinct cities of customers whose orders hold any product of ``cohort``."""
    orders = t.raw("order_items").select("order_id", "product_id").join(
        cohort.select("product_id"), "product_id", "left_semi"
    )
    buyers = t.raw("shop_orders").select("order_id", "customer_id").join(
        orders.select("order_id").distinct(), "order_id", "left_semi"
    )
    zips = t.raw("customers").join(
        buyers.select("customer_id").distinct(), "customer_id", "left_semi"
    ).select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct()
    return t.raw("geo").join(zips, "zip_code_prefix", "left_semi").select("city").distinct()


def cohort_avg_weight(
    spark: SparkSession, root: str, cohort: DataFrame | None = None, **params
) -> DataFrame:
    """Mean weight in grams of the cohort's products, to two decimals."""
    return avg_weight_of(cohort or product_cohort(spark, root, **params))


def cohort_seller_cities(
    spark: SparkSession, root: str, cohort: DataFrame | None = None, **params
) -> DataFrame:
    """Distinct cities of sellers who sold any cohort product, in any order."""
    return seller_cities_of(Tables(spark, root), cohort or product_cohort(spark, root, **params))


def cohort_customer_cities(
    spark: SparkSession, root: str, cohort: DataFrame | None = None, **params
) -> DataFrame:
    """Distinct cities of customers who bought any cohort product, in any order."""
    return customer_cities_of(Tables(spark, root), cohort or product_cohort(spark, root, **params))


def cohort_seller_cities_correlated(
    spark: SparkSession, root: str, cohort: DataFrame | None = None, **params
) -> DataFrame:
    """Seller cities as the correlated-subquery form of the question returns them.

    When the innermost subquery reads a zip column that only ``geo`` has, it
    binds to the outer geo row, so the test degenerates to "some seller in
    ``sellers`` sold a cohort product": then every geo row with a zip passes.
    Written as a semi-join on that existence flag.
    """
    t = Tables(spark, root)
    cohort = cohort or product_cohort(spark, root, **params)
    selling = t.raw("order_items").select("product_id", "seller_id").join(
        cohort.select("product_id"), "product_id", "left_semi"
    )
    exists = (
        t.raw("sellers").select("seller_id")
        .join(selling.select("seller_id").distinct(), "seller_id", "left_semi")
        .select(F.lit(1).alias("_one")).limit(1)
    )
    return (
        t.raw("geo").filter(F.col("zip_code_prefix").isNotNull())
        .select("city", F.lit(1).alias("_one"))
        .join(exists, "_one", "left_semi")
        .select("city").distinct()
    )


# --------------------------------------------------------------------------
# Order and category totals on item rows
# --------------------------------------------------------------------------


def order_item_totals(spark: SparkSession, root: str, before="2018-01-01") -> DataFrame:
    """Items shipped-by before a date, each with its order's total and item count.

    Totals cover only the kept items.  Computed as a per-order aggregate
    joined back to the items, which stays balanced when one order is huge.
    """
    t = Tables(spark, root)
    items = t.clean(
        "order_items", "order_id", "order_item_id", "product_id", "price", "shipping_limit_date",
        by="order_id",
    ).filter(before_day("shipping_limit_date", as_date(before)))
    totals = items.groupBy("order_id").agg(
        F.sum("price").cast(DecimalType(22, 2)).alias("total_order_price"),
        F.count(F.lit(1)).alias("no_of_products"),
    )
    return items.join(totals, "order_id").select(
        "order_id", "order_item_id", "product_id", "price", "total_order_price", "no_of_products"
    )


def category_day_sales(
    spark: SparkSession, root: str, day="2018-11-24", status: str = "delivered"
) -> DataFrame:
    """Items bought on ``day`` in orders of ``status`` with their category's mean and total.

    Untranslated categories, NULL categories and unknown products share one
    NULL partition (joined null-safely).  Largest category total first.
    """
    t = Tables(spark, root)
    orders = t.clean("shop_orders", "order_id", "order_status", "order_purchase_timestamp").filter(
        (F.col("order_status") == F.lit(status)) & on_day("order_purchase_timestamp", as_date(day))
    ).select("order_id")
    items = (
        t.clean("order_items", "order_id", "order_item_id", "product_id", "price")
        .join(orders, "order_id", "left_semi")
        .join(t.raw("products").select("product_id", "product_category_name_english"),
              "product_id", "left")
    )
    cat = "product_category_name_english"
    totals = items.groupBy(cat).agg(
        F.sum("price").alias("_sum"), F.count("price").alias("_n")
    ).select(
        F.col(cat).alias("_cat"),
        rounded_mean(F.col("_sum"), F.col("_n"), scale_in=2).alias("avg_category_payment"),
        F.col("_sum").cast(DecimalType(22, 2)).alias("category_total_sales"),
    )
    return (
        items.join(totals, items[cat].eqNullSafe(totals["_cat"]))
        .select("order_id", "order_item_id", "product_id", cat, "price",
                "avg_category_payment", "category_total_sales")
        .orderBy(F.desc("category_total_sales"), "order_id", "order_item_id")
    )


def category_monthly_sales(spark: SparkSession, root: str, status: str = "delivered") -> DataFrame:
    """Item count and revenue per English category and purchase month."""
    t = Tables(spark, root)
    orders = t.clean("shop_orders", "order_id", "order_status", "order_purchase_timestamp").filter(
        F.col("order_status") == F.lit(status)
    ).select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    return (
        t.clean("order_items", "order_id", "order_item_id", "product_id", "price")
        .join(orders, "order_id")
        .join(t.raw("products").select("product_id", "product_category_name_english"),
              "product_id", "left")
        .groupBy(F.col("product_category_name_english").alias("category"), "month")
        .agg(F.count(F.lit(1)).alias("n_items"),
             F.sum("price").cast(DecimalType(22, 2)).alias("revenue"))
    )


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order: item price plus freight against payments, and the gap.

    Items and payments are each pre-aggregated per order before meeting the
    orders, so no order's rows multiply against each other.
    """
    t = Tables(spark, root)
    items = t.clean("order_items", "order_id", "order_item_id", "price", "freight_value").groupBy(
        "order_id"
    ).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.col("price") + F.col("freight_value")).alias("items_sum"),
    )
    pays = t.clean("order_payments", "order_id", "payment_sequential", "payment_value").groupBy(
        "order_id"
    ).agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("paid_sum"))
    zero = F.lit(0).cast(DecimalType(22, 2))
    items_total = F.coalesce(F.col("items_sum").cast(DecimalType(22, 2)), zero)
    paid_total = F.coalesce(F.col("paid_sum").cast(DecimalType(22, 2)), zero)
    return (
        t.raw("shop_orders").select("order_id").distinct()
        .join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            items_total.alias("items_total"),
            F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"),
            paid_total.alias("paid_total"),
            (paid_total - items_total).cast(DecimalType(23, 2)).alias("gap"),
        )
    )


def payment_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of payment rows and of paid value per payment type."""
    t = Tables(spark, root)
    pays = t.clean("order_payments", "order_id", "payment_sequential", "payment_type", "payment_value")
    by_type = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("payment_value").cast(DecimalType(22, 2)).alias("value"),
    )
    totals = by_type.agg(F.sum("n_payments").alias("n"), F.sum("value").alias("v"))
    n_all = totals.select("n").scalar()
    v_all = totals.select("v").scalar()
    return by_type.select(
        "payment_type",
        "n_payments",
        "value",
        safe_share(F.col("n_payments"), n_all).alias("row_share"),
        F.when(v_all != 0, safe_share(F.col("value"), v_all)).alias("value_share"),
    )


def delivery_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: delivered orders, mean days to deliver, share delivered late."""
    t = Tables(spark, root)
    orders = t.clean(
        "shop_orders", "order_id", "customer_id", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ).filter(F.col("order_delivered_customer_date").isNotNull())
    days = F.timestamp_diff(
        "MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    ) / F.lit(86400.0 * 1e6)
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return customer_states(t, orders).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg(days).alias("mean_days"),
        safe_share(F.count_if(late), F.count(F.lit(1))).alias("late_share"),
    )


def state_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders and distinct buyers per customer state."""
    t = Tables(spark, root)
    orders = customer_states(t, t.raw("shop_orders").select("order_id", "customer_id"))
    buyers = t.raw("customers").select("customer_id", "customer_unique_id")
    return orders.join(buyers, "customer_id", "left").groupBy("state").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_unique_id").alias("n_buyers"),
    )


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: delivered orders holding its items, mean days to deliver, share late.

    An order counts once per seller however many of that seller's items it
    holds; late means delivered on a later calendar day than estimated.
    Items are reduced to distinct ``(order_id, seller_id)`` before the join,
    so a very large order reaches it as one row per seller.
    """
    t = Tables(spark, root)
    sold = t.raw("order_items").select("order_id", "seller_id").distinct()
    orders = t.clean(
        "shop_orders", "order_id", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ).filter(F.col("order_delivered_customer_date").isNotNull())
    days = F.timestamp_diff(
        "MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    ) / F.lit(86400.0 * 1e6)
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    delivered = orders.select("order_id", days.alias("days"), late.alias("late"))
    return sold.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg("days").alias("mean_days"),
        safe_share(F.count_if("late"), F.count(F.lit(1))).alias("late_share"),
    )


def repeat_buyer_share(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: buyers, buyers with two or more orders, and their share.

    A buyer is a ``customer_unique_id``; each order is placed in the state of
    its customer row, and a buyer counts in every state it ordered from,
    with the orders placed there.  Orders are counted per (state, buyer)
    first, so the final aggregate sees one row per buyer and state.
    """
    t = Tables(spark, root)
    orders = customer_states(t, t.raw("shop_orders").select("order_id", "customer_id"))
    buyers = t.raw("customers").select("customer_id", "customer_unique_id")
    per_buyer = (
        orders.join(buyers, "customer_id", "left")
        .filter(F.col("customer_unique_id").isNotNull())
        .groupBy("state", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )
    return per_buyer.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if(F.col("n_orders") >= 2).alias("n_repeat_buyers"),
        safe_share(F.count_if(F.col("n_orders") >= 2), F.count(F.lit(1))).alias("repeat_share"),
    )


def _known_buyers(t: Tables) -> DataFrame:
    """``customer_id -> buyer``, the person behind each order's customer row."""
    return t.raw("customers").filter(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", F.col("customer_unique_id").alias("buyer")
    )


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase, the share of buyers ordering again in each later month.

    Every cohort has a row for each month up to the latest purchase, months
    without an order included.  Orders shrink to distinct (buyer, month)
    before anything is counted.
    """
    t = Tables(spark, root)
    months = (
        t.raw("shop_orders")
        .select("customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .join(_known_buyers(t), "customer_id")
        .select("buyer", "month")
        .distinct()
    )
    cohorts = months.groupBy("buyer").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.join(cohorts, "buyer").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("_active")
    )
    latest = months.agg(F.max("month")).scalar()
    grid = (
        active.filter("months_since = 0")
        .select("cohort_month", F.col("_active").alias("n_buyers"), latest.alias("month"))
        .select("cohort_month", "n_buyers", F.explode(F.sequence(F.lit(0), since)).alias("months_since"))
    )
    n_active = F.coalesce("_active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "n_buyers", n_active.alias("n_active"),
        (n_active / F.col("n_buyers")).alias("retention"),
    )


def _count_below(rows: DataFrame, value: Column, band: int, name: str) -> DataFrame:
    """Per distinct ``value``, how many rows have a smaller one.

    Distinct values are counted first and ranked inside bands of width
    ``band``; only the bands' totals are put in one global order.
    """
    counts = rows.groupBy(value.alias(f"_{name}")).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_band", F.floor(F.col(f"_{name}") / band)
    )
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    lower_bands = counts.groupBy("_band").agg(F.sum("_n").alias("_n")).select(
        "_band", F.coalesce(F.sum("_n").over(before(Window.orderBy("_band"))), F.lit(0)).alias("_lower")
    )
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_band").orderBy(f"_{name}"))), F.lit(0))
    return counts.withColumn("_inside", inside).join(lower_bands, "_band").select(
        f"_{name}", (F.col("_lower") + F.col("_inside")).alias(name)
    )


def buyer_rfm_scores(spark: SparkSession, root: str, status: str = "delivered") -> DataFrame:
    """Score every buyer from 1 to 5 by how recently, how often and for how much they bought.

    A score says which fifth of all buyers does strictly worse; equal buyers
    share it.  Payments are summed per order before they meet the orders.
    """
    t = Tables(spark, root)
    orders = (
        t.clean("shop_orders", "order_id", "customer_id", "order_status", "order_purchase_timestamp")
        .filter(F.col("order_status") == F.lit(status))
        .select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day"))
        .join(_known_buyers(t), "customer_id")
    )
    paid = t.clean("order_payments", "order_id", "payment_sequential", "payment_value").groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    buyers = orders.join(paid, "order_id", "left").groupBy("buyer").agg(
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(DecimalType(22, 2)).alias("spent"),
    )
    latest = buyers.agg(F.max("last_day")).scalar()
    n_buyers = buyers.agg(F.count(F.lit(1))).scalar()
    buyers = buyers.withColumn("recency_days", F.date_diff(latest, "last_day"))
    scored = buyers
    for name, value, band in (
        ("r", -F.col("recency_days"), 100), ("f", F.col("n_orders"), 100), ("m", F.col("spent"), 100),
    ):
        scored = scored.withColumn(f"_{name}", value).join(_count_below(buyers, value, band, name), f"_{name}")
    return scored.withColumn("_all", n_buyers).select(
        F.col("buyer").alias("customer_unique_id"), "recency_days", "n_orders", "spent",
        *((1 + F.floor(5 * F.col(x) / F.col("_all"))).cast("int").alias(f"{x}_score") for x in "rfm"),
    )


def category_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean score per English category and month of purchase.

    A review counts once for every category its order holds, however many
    items of that category; untranslated categories are left out.  The
    order-to-category list is made distinct before it meets the reviews.
    """
    t = Tables(spark, root)
    order_cats = (
        t.raw("order_items").select("order_id", "product_id")
        .join(t.raw("products").select("product_id", F.col("product_category_name_english")
                                       .alias("category")), "product_id")
        .filter(F.col("category").isNotNull())
        .select("order_id", "category")
        .distinct()
    )
    months = t.clean("shop_orders", "order_id", "order_purchase_timestamp").select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    )
    reviews = t.clean("order_reviews", "order_id", "review_id", "review_score").filter(
        F.col("review_score").isNotNull()
    )
    return (
        reviews.join(months, "order_id")
        .join(order_cats, "order_id")
        .groupBy("category", "month")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score"))
    )


def state_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state and English category: items, revenue and their shares.

    Shares are percentages of the state's items and item revenue.  Items of
    untranslated categories form a NULL category; items whose order or
    customer has no known state form a NULL state.  Items are aggregated to
    one row per (order, category) before the customer lookups, and the state
    totals are an aggregate of the result joined back.
    """
    t = Tables(spark, root)
    items = t.clean("order_items", "order_id", "order_item_id", "product_id", "price")
    products = t.raw("products").select(
        "product_id", F.col("product_category_name_english").alias("category")
    )
    per_order = items.join(products, "product_id", "left").groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_v")
    )
    orders = t.clean("shop_orders", "order_id", "customer_id")
    mix = customer_states(t, per_order.join(orders, "order_id", "left")).groupBy(
        "state", "category"
    ).agg(F.sum("_n").alias("n_items"), F.sum("_v").cast(DecimalType(22, 2)).alias("revenue"))
    totals = mix.groupBy(F.col("state").alias("_state")).agg(
        F.sum("n_items").alias("_ni"), F.sum("revenue").alias("_nv")
    )
    return mix.join(totals, F.col("state").eqNullSafe(F.col("_state"))).select(
        "state", "category", "n_items", "revenue",
        safe_share(F.col("n_items"), F.col("_ni")).alias("item_share"),
        safe_share(F.col("revenue"), F.col("_nv")).alias("revenue_share"),
    )


def approx_distinct_buyers_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per customer state (HyperLogLog++ sketch).

    The sketch merges map-side, so the shuffle carries one small register
    array per state and task, whatever the number of buyers.
    """
    t = Tables(spark, root)
    orders = customer_states(t, t.raw("shop_orders").select("order_id", "customer_id"))
    buyers = t.raw("customers").select("customer_id", "customer_unique_id")
    return orders.join(buyers, "customer_id", "left").groupBy("state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("n_buyers_est")
    )


def approx_price_quantiles_by_category(
    spark: SparkSession, root: str, accuracy: int = 10000
) -> DataFrame:
    """Exact item count and approximate median and 90th percentile price per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most ``n / accuracy``.
    """
    t = Tables(spark, root)
    items = t.clean("order_items", "order_id", "order_item_id", "product_id", "price").join(
        t.raw("products").select("product_id", "product_category_name_english"), "product_id", "left"
    )
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return items.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.count(F.lit(1)).alias("n_items"), q.alias("_q")
    ).select(
        "category",
        "n_items",
        F.col("_q")[0].cast(DecimalType(12, 2)).alias("p50"),
        F.col("_q")[1].cast(DecimalType(12, 2)).alias("p90"),
    )


# --------------------------------------------------------------------------
# Reviews against products and sellers; words
# --------------------------------------------------------------------------


def order_categories(t: Tables) -> DataFrame:
    """Distinct ``(order_id, category)`` for the English categories of an order's items."""
    return (
        t.raw("order_items").select("order_id", "product_id")
        .join(t.raw("products").select("product_id", F.col("product_category_name_english").alias("category")),
              "product_id")
        .filter(F.col("category").isNotNull())
        .select("order_id", "category")
        .distinct()
    )


def keyword_lift_by_category(
    spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Per English category: mean of keyword reviews against all reviews of its orders."""
    t = Tables(spark, root)
    reviews = scored_reviews(t, keywords)
    scored_hit = F.when(F.col("hit"), F.col("review_score"))
    return (
        reviews.join(order_categories(t), "order_id")
        .groupBy("category")
        .agg(
            F.avg("review_score").alias("overall_mean"),
            F.avg(scored_hit).alias("positive_mean"),
            F.count(scored_hit).alias("n_hits"),
        )
        .withColumn("diff", F.col("positive_mean") - F.col("overall_mean"))
        .select("category", "overall_mean", "positive_mean", "n_hits", "diff")
    )


def seller_review_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and review count per seller, over the orders holding its items.

    Distinct ``(order_id, seller_id)`` pairs first, so a review counts once
    per seller however many of that seller's items the order holds.  The
    per-seller aggregate is partial map-side, so a seller with a tenth of
    all items is spread over many tasks until the final merge.
    """
    t = Tables(spark, root)
    order_sellers = t.raw("order_items").select("order_id", "seller_id").distinct()
    reviews = t.clean("order_reviews", "order_id", "review_score")
    return reviews.join(order_sellers, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score")
    )


def seller_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Scored reviews and mean score per seller and quarter of purchase.

    As ``seller_review_avg``, a review counts once per seller of its order;
    the quarter is that of the order's purchase, given as its first day.
    Sellers whose scores fall show as a falling mean across quarters.
    """
    t = Tables(spark, root)
    order_sellers = t.raw("order_items").select("order_id", "seller_id").distinct()
    quarters = t.clean("shop_orders", "order_id", "order_purchase_timestamp").select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "quarter").alias("quarter")
    )
    reviews = t.clean("order_reviews", "order_id", "review_score").filter(
        F.col("review_score").isNotNull()
    )
    return (
        reviews.join(quarters, "order_id")
        .join(order_sellers, "order_id")
        .groupBy("seller_id", "quarter")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score"))
    )


def word_score_lift(spark: SparkSession, root: str, min_reviews: int = 20) -> DataFrame:
    """Per word of review messages: reviews using it, their mean score and its lift.

    Words are maximal runs of letters of the folded message; each review
    counts once per distinct word.  The exploded words are aggregated with
    map-side partial counts, and the overall mean is a scalar subquery.
    """
    t = Tables(spark, root)
    reviews = t.clean("order_reviews", "order_id", "review_score", "review_comment_message").filter(
        F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull()
    )
    scores = t.raw("order_reviews").filter(
        F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull()
    ).select("order_id", "review_id", "review_score").distinct()
    overall = scores.agg(F.avg("review_score")).scalar()
    words = F.array_distinct(
        F.filter(F.split(fold("review_comment_message"), r"[^\p{L}]+"), lambda w: F.length(w) > 0)
    )
    return (
        reviews.select("review_score", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score"))
        .filter(F.col("n_reviews") >= min_reviews)
        .select("word", "n_reviews", "mean_score", (F.col("mean_score") - overall).alias("lift"))
    )

