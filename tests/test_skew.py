"""Hot keys, large groups of copies and heavy ties give the same results as a
plain computation, with the hot rows spread over several tasks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import facts, joins, stats
from tests.fixtures import make_table


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up tables: product p0 holds a third of the items, and item (o1, 1) has 500 copies."""
    n_orders = 300
    start = dt.datetime(2017, 3, 1, 10, 0)
    orders = [dict(order_id=f"o{i}", customer_id=f"c{i % 40}", order_status="delivered",
                   order_purchase_timestamp=start + dt.timedelta(hours=7 * i),
                   order_estimated_delivery_date=start) for i in range(n_orders)]
    items = []
    for i in range(n_orders):
        for k in range(1, 4):
            items.append(dict(order_id=f"o{i}", order_item_id=k, product_id="p0" if k == 1 else f"p{(i * k) % 50 + 1}",
                              seller_id="s", shipping_limit_date=start, price=Decimal("10.00"), freight_value=Decimal("1.00")))
    items += [dict(items[0]) for _ in range(500)]
    pays = [dict(order_id=f"o{i}", payment_sequential=1, payment_type="boleto", payment_installments=1,
                 payment_value=Decimal(f"{i}.50")) for i in range(n_orders)]
    prods = [dict(product_id=f"p{j}", product_category_name=f"cat{j % 7}") for j in range(51)]
    custs = [dict(customer_id=f"c{j}", customer_unique_id=f"u{j}", customer_zip_code_prefix="01000", customer_state="SP") for j in range(40)]
    trans = [dict(product_category_name=f"cat{j}", product_category_name_english=f"en{j}") for j in range(5)]
    return {
        "purchase_orders": make_table(spark, "purchase_orders", orders),
        "order_items": make_table(spark, "order_items", items).repartition(6),
        "order_payments": make_table(spark, "order_payments", pays),
        "products": make_table(spark, "products", prods),
        "customers": make_table(spark, "customers", custs),
        "category_translation": make_table(spark, "category_translation", trans),
    }


def _plain_master(t):
    items = t["order_items"].select("order_id", "order_item_id", "product_id").distinct()
    prods = facts.product_categories(t["products"], t["category_translation"])
    return items.join(t["purchase_orders"].select("order_id"), "order_id").join(prods, "product_id")


def test_hot_product_is_detected(skewed):
    hot = joins.hot_key_buckets(skewed["order_items"], "product_id", 8)
    assert set(hot) == {"p0"}
    assert hot["p0"] == 5  # 800 of 1,400 raw rows, fair share 175


def test_salted_join_equals_plain_join(spark, skewed):
    m = facts.build_master(skewed)
    got = m.select("order_id", "order_item_id", "product_id", "category_en")
    want = _plain_master(skewed).select("order_id", "order_item_id", "product_id", "category_en")
    assert got.count() == want.count() == 900
    assert got.exceptAll(want).count() == 0


def test_hot_key_rows_spread_over_buckets(spark, skewed):
    """With a shuffled join (as at scale), the hot key's rows reach several tasks."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        items = skewed["order_items"].distinct()
        spread = joins.salted_join(items, skewed["products"], "product_id", ["order_id", "order_item_id"], hot={"p0": 8})
        hot = spread.where(F.col("product_id") == "p0")
        tasks = hot.select(F.spark_partition_id().alias("p")).distinct().count()
        plain = items.join(skewed["products"], "product_id").where(F.col("product_id") == "p0")
        assert hot.count() == plain.count() == 300
        assert tasks > 1
        assert plain.select(F.spark_partition_id()).distinct().count() == 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_copies_count_once(skewed):
    m = facts.build_master(skewed)
    assert m.where((F.col("order_id") == "o1") & (F.col("order_item_id") == 1)).count() == 1


def test_heavy_ties_keep_exact_quantiles(spark):
    values = [7.0] * 400 + [float(i) for i in range(800)]
    df = spark.createDataFrame([(f"r{i}", v) for i, v in enumerate(values)], "k string, x double").repartition(5)
    n, qs = stats.exact_quantiles(df, "x", [0.25, 0.5, 0.75], spread_by=["k"])
    s = sorted(values)
    for q, got in zip([0.25, 0.5, 0.75], qs):
        pos = q * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        assert got == pytest.approx(s[lo] + (s[hi] - s[lo]) * (pos - lo))
