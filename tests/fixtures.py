"""Small hand-made raw tables for rule-level tests.

All ids, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import TABLE_SCHEMAS, conform, ddl


def ts(s: str | None):
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def make_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    names = [c for c, _ in TABLE_SCHEMAS[table]]
    data = [tuple(r.get(c) for c in names) for r in rows]
    return conform(spark.createDataFrame(data, ddl(table)), table)


def seven_orders(spark: SparkSession) -> dict[str, DataFrame]:
    """Seven orders covering over-counting, status and payment filters and odd delivery times."""
    orders = [
        ("o1", "c1", "delivered", "2017-11-23 23:00", "2017-11-24 01:00"),
        ("o2", "c2", "delivered", "2017-11-24 10:00", None),
        ("o3", "c1", "delivered", "2017-11-26 09:00", "2017-11-26 08:00"),
        ("o4", "c3", "canceled", "2017-11-25 12:00", None),
        ("o5", "c3", "delivered", "2017-11-27 12:00", None),
        ("o6", "c3", "delivered", "2017-11-28 12:00", None),
        ("o7", "c2", "delivered", "2018-01-02 12:00", "2018-01-10 15:00"),
    ]
    items = [("o1", 1, "p1"), ("o1", 2, "p2"), ("o2", 1, "p3"), ("o3", 1, "p1"), ("o4", 1, "p1"), ("o5", 1, "p1"), ("o7", 1, "p2")]
    payments = [("o1", 1, "60.00"), ("o1", 2, "40.00"), ("o2", 1, "50.00"), ("o3", 1, "30.00"), ("o4", 1, "999.00"), ("o6", 1, "10.00"), ("o7", 1, "20.00")]
    return {
        "purchase_orders": make_table(
            spark,
            "purchase_orders",
            [
                dict(order_id=o, customer_id=c, order_status=s, order_purchase_timestamp=ts(p), order_approved_at=ts(p),
                     order_delivered_customer_date=ts(d), order_estimated_delivery_date=ts("2018-02-01 00:00"))
                for o, c, s, p, d in orders
            ],
        ),
        "order_items": make_table(
            spark,
            "order_items",
            [dict(order_id=o, order_item_id=i, product_id=p, seller_id="s1", shipping_limit_date=ts("2018-02-01 00:00"),
                  price=Decimal("10.00"), freight_value=Decimal("1.00")) for o, i, p in items],
        ),
        "order_payments": make_table(
            spark,
            "order_payments",
            [dict(order_id=o, payment_sequential=q, payment_type="credit_card", payment_installments=1, payment_value=Decimal(v))
             for o, q, v in payments],
        ),
        "products": make_table(
            spark,
            "products",
            [dict(product_id="p1", product_category_name="beleza"), dict(product_id="p2", product_category_name="jogos"),
             dict(product_id="p3", product_category_name=None)],
        ),
        "customers": make_table(
            spark,
            "customers",
            [dict(customer_id=c, customer_unique_id="u" + c, customer_zip_code_prefix="01000", customer_city="city", customer_state="SP")
             for c in ("c1", "c2", "c3")],
        ),
        "category_translation": make_table(
            spark, "category_translation", [dict(product_category_name="beleza", product_category_name_english="beauty")]
        ),
    }
