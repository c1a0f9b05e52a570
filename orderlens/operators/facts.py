"""The item-level fact table and its building blocks.

The fact table has one row per item of a delivered, paid order, with the
order's attributes, its whole payment total (repeated on each item row, so an
order with k items counts k times when summed), the product category in English
where a translation exists, the buyer's state and city, and purchase-time parts.

Plan shape: orders, items and payments are de-duplicated on their row keys with
map-side partial aggregation, so a group of copies collapses before any shuffle.
Order-level work (status filter, payment totals, buyer lookup) happens before
the item join. Items meet their products first, while their rows are narrow, and
then their orders. Buyer and product joins are salted on hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import elapsed_days, purchase_parts
from orderlens.operators.joins import hot_key_buckets, salted_join
from orderlens.sources.tables import ROW_KEYS

DELIVERED = "delivered"

MASTER_COLUMNS: tuple[str, ...] = (
    "order_id",
    "order_item_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "product_id",
    "price",
    "freight_value",
    "product_category_name",
    "category_en",
    "payment_value",
    "customer_state",
    "customer_city",
    "date",
    "year",
    "month",
    "quarter",
    "hour",
    "dayofweek",
    "delivery_days",
)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def drop_repeats(df: DataFrame, table: str) -> DataFrame:
    """Keep one row of each group of exact repeats.

    Rows of a raw table that agree on its row key are copies of one another, so
    a distinct over any projection that keeps the key removes exactly the
    repeated rows, while the scan still skips columns the caller does not use.
    Distinct is a hash aggregation that runs map-side first, so a large group
    of copies collapses before the shuffle.
    """
    missing = [k for k in ROW_KEYS[table] if k not in df.columns]
    if missing:
        raise ValueError(f"projection of {table!r} must keep its key columns {missing}")
    return df.distinct()


def order_payment_totals(payments: DataFrame, repeats: bool = True) -> DataFrame:
    """Total paid per order over its (de-duplicated) payment rows; a NULL value counts 0.

    Columns: order_id, payment_value decimal(22,2). Orders without payment rows
    are absent. Turn ``repeats`` off for a table that holds each row once.
    """
    p = payments.select("order_id", "payment_sequential", "payment_value")
    if repeats:
        p = drop_repeats(p, "order_payments")
    return (
        p.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(22,2)").alias("payment_value"))
    )


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with ``category_en``: the exact-match English name, else the original, else NULL.

    The translation table has one row per category, so it stays small as the
    product catalogue grows; Spark broadcasts it when its size allows.
    """
    t = translation.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(t, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias("category_en"),
    )


def purchase_time_parts(orders: DataFrame) -> DataFrame:
    """One row per order with date, year, month, quarter, hour and weekday of its purchase time."""
    o = drop_repeats(orders.select("order_id", "order_purchase_timestamp"), "purchase_orders")
    return o.select("order_id", *purchase_parts("order_purchase_timestamp"))


def delivery_days(orders: DataFrame) -> DataFrame:
    """One row per order with whole elapsed days from purchase to delivery (floored)."""
    o = drop_repeats(
        orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date"), "purchase_orders"
    )
    return o.select(
        "order_id", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days")
    )


def find_hot_keys(tables: Mapping[str, DataFrame], buckets: int | None = None) -> dict[str, dict]:
    """Buyers and products that hold more than ``1 / buckets`` of the orders or items, by column.

    They change slowly, so one result serves many builds of the fact table.
    """
    return {
        "customer_id": hot_key_buckets(tables["purchase_orders"], "customer_id", buckets),
        "product_id": hot_key_buckets(tables["order_items"], "product_id", buckets),
    }


def build_master(
    tables: Mapping[str, DataFrame],
    buckets: int | None = None,
    hot_keys: Mapping[str, Mapping] | None = None,
    repeats: bool = True,
) -> DataFrame:
    """The item-level fact table of delivered, paid orders (see the module docstring).

    Keeps items whose order has status exactly ``delivered``, whose product is in
    ``products``, whose buyer is in ``customers`` and whose order has at least
    one payment row. A product or buyer holding more than ``1 / buckets`` of
    the rows (default: the shuffle partition count) is salted in its join. ``hot_keys``
    from an earlier ``find_hot_keys`` spares the jobs that look for them. Turn ``repeats``
    off for tables that hold each row once: nothing is then shuffled to find copies.
    """
    hot = hot_keys if hot_keys is not None else find_hot_keys(tables, buckets)
    once = drop_repeats if repeats else lambda df, _: df
    orders = tables["purchase_orders"].select(*ORDER_COLUMNS)
    delivered = once(orders.where(F.col("order_status") == DELIVERED), "purchase_orders")
    paid = order_payment_totals(tables["order_payments"], repeats)
    buyers = tables["customers"].select("customer_id", "customer_state", "customer_city")

    # Buyers first: the payment join and the item join then share one
    # partitioning on order_id, so the order rows are shuffled once for both.
    order_level = salted_join(
        delivered,
        buyers,
        "customer_id",
        spread_by=["order_id"],
        hot=hot["customer_id"],
    )
    order_level = order_level.join(paid, "order_id", "inner")

    # Products join the narrow item rows, so the order's columns are not shuffled again.
    items = once(
        tables["order_items"].select("order_id", "order_item_id", "product_id", "price", "freight_value"),
        "order_items",
    )
    listed = salted_join(
        items,
        product_categories(tables["products"], tables["category_translation"]),
        "product_id",
        spread_by=["order_id", "order_item_id"],
        hot=hot["product_id"],
    )
    joined = listed.join(order_level, "order_id", "inner")
    parts = [c for c in purchase_parts("order_purchase_timestamp")]
    return joined.select(
        *[c for c in MASTER_COLUMNS[:17]],
        *parts,
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )


def fact_table_losses(tables: Mapping[str, DataFrame], hot_keys: Mapping[str, Mapping] | None = None) -> DataFrame:
    """What keeps raw orders and items out of the fact table, and the money that goes with them.

    Each item gets the first reason that holds: ``no_order``, ``no_product``,
    ``no_payment``, ``no_customer``, ``not_delivered``; else it is ``kept``. An order without
    items has ``no_items``. One row per reason and exact order status: items, distinct
    orders, ``item_value`` (price and freight) and ``paid``, each order's payments once.

    Items are summed up per order before they meet the orders, so an order is one row
    for each reason and its payments never repeat.
    """
    hot = hot_keys if hot_keys is not None else find_hot_keys(tables)
    items = drop_repeats(tables["order_items"].select("order_id", "order_item_id", "product_id", "price", "freight_value"), "order_items")
    products = tables["products"].select("product_id", F.lit(True).alias("_product")).distinct()
    listed = salted_join(items, products, "product_id", ["order_id", "order_item_id"], "left", hot["product_id"])
    baskets = listed.groupBy("order_id", F.col("_product").isNotNull().alias("_product")).agg(
        F.count(F.lit(1)).alias("_items"), F.sum(F.col("price") + F.col("freight_value")).alias("_value")
    )
    orders = drop_repeats(tables["purchase_orders"].select("order_id", "customer_id", "order_status"), "purchase_orders")
    buyers = tables["customers"].select("customer_id", F.lit(True).alias("_buyer")).distinct()
    orders = salted_join(orders, buyers, "customer_id", ["order_id"], "left", hot["customer_id"]).withColumn("_order", F.lit(True))
    found = orders.join(baskets, "order_id", "full").join(order_payment_totals(tables["order_payments"]), "order_id", "left")
    reason = (
        F.when(F.col("_order").isNull(), "no_order")
        .when(F.col("_items").isNull(), "no_items")
        .when(~F.col("_product"), "no_product")
        .when(F.col("payment_value").isNull(), "no_payment")
        .when(F.col("_buyer").isNull(), "no_customer")
        .when(F.col("order_status") != DELIVERED, "not_delivered")
        .otherwise("kept")
    )
    return found.groupBy(reason.alias("reason"), "order_status").agg(
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(23,2)").alias("item_value"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(32,2)").alias("paid"),
    )


def order_grain_share(master: DataFrame) -> DataFrame:
    """Category and ``share`` of each fact row: the order's payment split equally over its rows.

    Each order then counts once in total when shares are summed. Shares are
    decimals, so that sums don't depend on the order of the rows.
    """
    rows = F.count(F.lit(1)).over(Window.partitionBy("order_id")).cast("decimal(10,0)")
    share = F.col("payment_value").cast("decimal(18,2)") / rows
    return master.select("order_id", "category_en", "payment_value").withColumn("share", share)
