"""Reports for running the marketplace: payments against charges, sellers, deliveries, and baskets.

All but the last read raw orders, whatever becomes of them in the fact table. Items are summed up per
order before they are joined, so that a seller or a month with very many of them is added
up in parts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import elapsed_days, month_start
from orderlens.operators.facts import DELIVERED, drop_repeats, find_hot_keys, order_payment_totals
from orderlens.operators.joins import salted_join
from orderlens.runtime import cut_lineage


def _percent(part: Column, whole: Column) -> Column:
    return F.try_divide(part * 100.0, whole)


def payment_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every order whose payments differ from the price and freight of its items.

    Orders of any table and status count. ``reason`` is the first that holds: ``no_order``,
    ``no_items``, ``no_payment``, ``underpaid``, ``overpaid``.
    """
    items = drop_repeats(tables["order_items"].select("order_id", "order_item_id", "price", "freight_value"), "order_items")
    charged = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("_charged"))
    orders = drop_repeats(tables["purchase_orders"].select("order_id", "order_status", F.lit(True).alias("_order")), "purchase_orders")
    both = orders.join(charged, "order_id", "full").join(order_payment_totals(tables["order_payments"]), "order_id", "full")
    sums = both.select(
        "*",
        F.coalesce("_charged", F.lit(0)).cast("decimal(23,2)").alias("charged"),
        F.coalesce("payment_value", F.lit(0)).cast("decimal(22,2)").alias("paid"),
    ).withColumn("difference", (F.col("paid") - F.col("charged")).cast("decimal(24,2)"))
    reason = (
        F.when(F.col("_order").isNull(), "no_order")
        .when(F.col("_charged").isNull(), "no_items")
        .when(F.col("payment_value").isNull(), "no_payment")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return sums.where("difference <> 0").select("order_id", "order_status", reason.alias("reason"), "charged", "paid", "difference")


def seller_scorecard(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Units, orders, revenue, freight and punctuality of each seller of delivered orders.

    A hand-over is late after the item's shipping limit, a delivery on a later day than
    promised. Percentages count only items and orders whose time is known.
    """
    columns = ("order_id", "order_item_id", "seller_id", "shipping_limit_date", "price", "freight_value")
    items = drop_repeats(tables["order_items"].select(*columns), "order_items")
    times = ("order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = tables["purchase_orders"].where(F.col("order_status") == DELIVERED).select("order_id", *times)
    sold = items.join(drop_repeats(orders, "purchase_orders"), "order_id")
    per_order = sold.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.count("order_delivered_carrier_date").alias("_handed"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("_handed_late"),
        F.max(F.to_date("order_delivered_customer_date")).alias("_day"),
        F.max(F.to_date("order_estimated_delivery_date")).alias("_promised"),
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("freight").cast("decimal(22,2)").alias("freight"),
        _percent(F.sum("_handed_late"), F.sum("_handed")).alias("late_handover_pct"),
        _percent(F.count_if(F.col("_day") > F.col("_promised")), F.count("_day")).alias("late_delivery_pct"),
    )


def delivery_performance(tables: Mapping[str, DataFrame], hot_keys: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Delivered orders, those later than promised, and delivery days, by purchase month and buyer's state.

    Whole days have few distinct values, so exact percentiles need little memory.
    """
    hot = hot_keys if hot_keys is not None else find_hot_keys(tables)
    wanted = ("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    arrived = (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    orders = drop_repeats(tables["purchase_orders"].where(arrived).select(*wanted), "purchase_orders")
    states = tables["customers"].select("customer_id", "customer_state").distinct()
    placed = salted_join(orders, states, "customer_id", ["order_id"], "left", hot["customer_id"])
    days = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").cast("double")
    late = F.count_if(F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))
    return placed.groupBy(month_start(F.to_date("order_purchase_timestamp")).alias("month"), "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        late.alias("late_orders"),
        _percent(late, F.count(F.lit(1))).alias("late_pct"),
        F.percentile(days, 0.5).alias("median_days"),
        F.percentile(days, 0.9).alias("p90_days"),
    )


def products_bought_together(master: DataFrame) -> DataFrame:
    """Pairs of products that share an order of the fact table, and their lift over chance.

    An order counts once for a product, however many units it has. ``lift`` is the number
    of shared orders over the number to expect if products were bought independently.
    """
    lines = cut_lineage(master.select("order_id", "product_id").distinct())
    total = lines.select("order_id").distinct().count()
    a, b = (lines.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for x in "ab":
        alone = lines.groupBy(F.col("product_id").alias(f"product_{x}")).agg(F.count(F.lit(1)).alias(f"orders_{x}"))
        pairs = pairs.join(alone, f"product_{x}")
    lift = F.col("orders") * F.lit(float(total)) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
