"""Results worked out by hand where rounding, row order or size could change them."""

import pytest

from orderlens.operators import customers, joins, reports, series


def test_one_null_in_twenty_thousand_rows_is_zero_percent(spark):
    df = spark.range(20_001).selectExpr("IF(id = 0, NULL, id) AS x", "IF(id < 1, NULL, id) AS y")
    assert [tuple(r) for r in reports.missing_profile(df).collect()] == [("x", 1, 0.0), ("y", 1, 0.0)]
    half = spark.range(20_000).selectExpr("IF(id = 0, NULL, id) AS x")
    assert reports.missing_profile(half).first().null_pct == 0.01


@pytest.mark.parametrize("partitions", [1, 2, 5])
def test_equal_order_shares_rank_by_name(spark, partitions):
    """Orders of 0.10, 0.20 and 0.70 in another order for each category."""
    rows = [(f"{c}{v}", c, v) for c, values in (("c", (1, 2, 7)), ("a", (7, 2, 1)), ("b", (2, 7, 1))) for v in values]
    df = spark.createDataFrame(rows, "order_id string, category_en string, v int").selectExpr(
        "order_id", "category_en", "CAST(v / 10 AS DECIMAL(12,2)) AS payment_value"
    )
    top = reports.top_categories_order_grain(df.repartition(partitions)).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(1, "a", 1.0), (2, "b", 1.0), (3, "c", 1.0)]


def test_an_order_is_shared_by_its_rows(spark):
    df = spark.sql("SELECT * FROM VALUES ('o', 'a', 9.00BD), ('o', 'a', 9.00BD), ('o', 'b', 9.00BD) t(order_id, category_en, payment_value)")
    top = reports.top_categories_order_grain(df).orderBy("rank").collect()
    assert [(r.category_en, r.revenue) for r in top] == [("a", 6.0), ("b", 3.0)]


def test_approximate_edges_of_three_customers(spark):
    rfm = spark.sql("SELECT id AS customer_id, CAST(id AS INT) AS recency, CAST(id AS DOUBLE) AS monetary FROM range(1, 4)")
    assert customers.quartile_edges(rfm, 10_000) == {"recency": [1.5, 2.0, 2.5], "monetary": [1.5, 2.0, 2.5]}


def test_hot_keys_with_very_many_buckets(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 'hot', CAST(id AS STRING)) AS k", "id")
    hot = joins.hot_key_buckets(df, "k", 20_000)
    assert hot["hot"] == 6667
    small = {"hot": 50}
    dim = spark.sql("SELECT 'hot' AS k, 1 AS v")
    assert joins.salted_join(df, dim, "k", ["id"], hot=small).count() == 10_000


def test_gaps_are_filled_for_each_key(spark):
    df = spark.sql("SELECT * FROM VALUES ('a', DATE'2018-01-30', 5.0BD), ('a', DATE'2018-02-02', 1.0BD), ('b', DATE'2018-01-01', NULL) t(k, date, revenue)")
    got = [(r.k, str(r.date), r.revenue) for r in series.fill_days(df, ["k"]).orderBy("k", "date").collect()]
    assert got == [("a", "2018-01-30", 5.0), ("a", "2018-01-31", 0.0), ("a", "2018-02-01", 0.0), ("a", "2018-02-02", 1.0), ("b", "2018-01-01", 0.0)]
