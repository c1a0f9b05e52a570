"""Report tables and their formulas against values worked out by hand from a few made-up orders."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import customers, evaluation, facts, features, operations, reports, series, stats
from orderlens.plans import exploration, ingest, series_features
from orderlens.runtime import latest_run
from tests.fixtures import seven_orders

NOV, JAN = dt.date(2017, 11, 1), dt.date(2018, 1, 1)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("orders"))
    for name, df in seven_orders(spark).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _close(rows, want):
    got = sorted(tuple(r) for r in rows)
    assert len(got) == len(want), got
    for a, b in zip(got, sorted(want), strict=True):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) if isinstance(y, float) else x == y for x, y in zip(a, b, strict=True)), (a, b)


def test_exploration_tables(spark, source, tmp_path):
    """Fact rows pay 100, 100 (one order), 50, 30 and 20."""
    exploration.exploration_report(spark, source, str(tmp_path))
    root = latest_run(spark, str(tmp_path))

    def table(name):
        return spark.read.parquet(f"{root}/{name}").collect()

    _close(table("master_overview"), [(5, dt.date(2017, 11, 23), dt.date(2018, 1, 2), 4, 2, 2)])
    _close(table("payment_describe"), [(5, 60.0, math.sqrt(1450), 20.0, 30.0, 50.0, 100.0, 100.0)])
    _close(table("monthly_revenue"), [(NOV, 280.0), (JAN, 20.0)])
    _close(table("peak_month"), [(NOV, 280.0)])
    _close(table("weekday_revenue"), [(1, "Tue", 20.0), (3, "Thu", 200.0), (4, "Fri", 50.0), (6, "Sun", 30.0)])
    _close(table("weekday_hour_revenue"), [(1, 12, 20.0, 2e-5), (3, 23, 200.0, 2e-4), (4, 10, 50.0, 5e-5), (6, 9, 30.0, 3e-5)])
    _close(table("top_categories"), [(1, "beauty", 130.0), (2, "jogos", 120.0)])
    assert {r.bin: r.n for r in table("payment_histogram") if r.n} == {0: 1, 7: 1, 22: 1, 59: 2}
    assert {r.bin: r.n for r in table("payment_log_histogram") if r.n} == {0: 1, 14: 1, 33: 1, 59: 2}
    assert {r.column_name: (r.null_count, r.null_pct) for r in table("missing_profile")}["category_en"] == (1, 20.0)


def test_series_tables(spark, source, tmp_path):
    """The series has 41 days from Thursday 23 November; 24 November, Christmas and New Year are holidays."""
    series_features.feature_segment_report(spark, source, str(tmp_path))
    root = latest_run(spark, str(tmp_path))

    def table(name):
        return spark.read.parquet(f"{root}/{name}")

    _close(series.daily_summary(table("daily_series")).collect(), [(41, 300 / 41, 200.0, 37)])
    _close(table("month_seasonality").collect(), [(1, 10.0), (11, 35.0), (12, 0.0)])
    _close(table("weekend_effect").collect(), [(0, 29, 270 / 29), (1, 12, 2.5)])
    _close(table("holiday_lift").collect(), [(250 / 38, 50 / 3, (50 / 3 / (250 / 38) - 1) * 100)])
    overview = features.feature_overview(table("feature_matrix")).collect()
    _close(overview, [(11, 25, 19, dt.date(2017, 12, 23), dt.date(2018, 1, 2))])
    assert sum(r.customers for r in table("segment_counts").collect()) == 2
    assert sum(r.monetary for r in table("segment_revenue").collect()) == 300.0


def _days(spark, revenue):
    return spark.createDataFrame([(dt.date(2018, 1, 1 + k), float(v)) for k, v in enumerate(revenue)], "date date, revenue double")


def test_correlations(spark):
    band95, band99 = 1.959964 / 2, 2.575829 / 2
    _close(stats.autocorrelation(_days(spark, [1, 2, 3, 4])).collect(), [(1, 0.25, band95, band99), (2, -0.3, band95, band99), (3, -0.45, band95, band99)])
    lagged = features.lag_features(_days(spark, [1, 2, 0, 0, 0, 0, 0, 5, 3]))
    _close(series_features.lag_correlation_of(lagged).collect(), [(2, -1.0)])
    table = spark.createDataFrame([(1, 2, 1), (2, 4, 0), (3, 6, 1)], "x int, y int, z int")
    _close(stats.correlation_pairs(table, ["x", "y", "z"]).collect(), [("y", "x", 1.0), ("z", "x", 0.0), ("z", "y", 0.0)])


def test_spread_over_folds(spark):
    folds = spark.createDataFrame([(1.0, 2.0, 10.0), (3.0, 2.0, 40.0)], "MAE double, RMSE double, MAPE double")
    _close(evaluation.cv_summary(folds).collect(), [(2.0, 1.0, 2.0, 0.0, 25.0, 15.0)])


def test_segment_tables(spark):
    rows = [("a", "Lost", 3, 5.0), ("b", "Loyal", 1, 9.5), ("c", "Lost", 4, 1.0), ("d", "Recent", 0, 6.0)]
    segments = spark.createDataFrame(rows, "customer_id string, segment string, recency int, monetary double")
    _close(customers.segment_counts(segments).collect(), [(1, "Lost", 2), (2, "Loyal", 1), (3, "Recent", 1)])
    _close(customers.segment_revenue(segments).collect(), [(1, "Lost", 6.0), (2, "Recent", 6.0), (3, "Loyal", 9.5)])
    _close(customers.segment_points(segments).collect(), rows)


def test_one_hour_table_serves_all_roll_ups(spark):
    master = facts.build_master(seven_orders(spark))
    hours = reports.revenue_by_hour(master)
    assert hours.count() == 4
    for roll_up in (reports.monthly_revenue, reports.weekday_revenue, reports.weekday_hour_revenue, reports.peak_month):
        assert sorted(roll_up(hours).collect()) == sorted(roll_up(master).collect())


def test_losses_of_seven_orders(spark):
    tables = seven_orders(spark)
    stray = tables["order_items"].where("order_id = 'o1' AND order_item_id = 1")
    more = [stray.withColumn("order_id", F.lit("gone")), stray.withColumn("product_id", F.lit("unknown")).withColumn("order_item_id", F.lit(3)), stray]
    for rows in more:  # an unknown order, an unknown product, and an exact repeat
        tables["order_items"] = tables["order_items"].unionByName(rows)
    tables["customers"] = tables["customers"].where("customer_id <> 'c2'")
    got = {(r.reason, r.order_status): tuple(r)[2:] for r in facts.fact_table_losses(tables).collect()}
    assert got == {
        ("kept", "delivered"): (3, 2, Decimal(33), Decimal(130)),
        ("no_product", "delivered"): (1, 1, Decimal(11), Decimal(100)),
        ("no_customer", "delivered"): (2, 2, Decimal(22), Decimal(70)),
        ("no_payment", "delivered"): (1, 1, Decimal(11), Decimal(0)),
        ("not_delivered", "canceled"): (1, 1, Decimal(11), Decimal(999)),
        ("no_items", "delivered"): (0, 1, Decimal(0), Decimal(10)),
        ("no_order", None): (1, 1, Decimal(11), Decimal(0)),
    }


def test_known_hot_keys_spare_the_search(spark, monkeypatch):
    tables = seven_orders(spark)
    hot = facts.find_hot_keys(tables, 4)
    assert "p1" in hot["product_id"]
    want = sorted(facts.build_master(tables, 4).collect())
    monkeypatch.setattr(facts, "hot_key_buckets", None)
    assert sorted(facts.build_master(tables, 4, hot).collect()) == want


def test_nobody_moves_in_a_month_without_sales(spark):
    """Of two customers, the first buys only in November and the second again in January."""
    monthly = customers.monthly_segments(facts.build_master(seven_orders(spark)))
    moves = {}
    for r in customers.segment_migration(monthly).collect():
        moves.setdefault(r.month, []).append((r.from_segment, r.to_segment, r.customers, r.monetary))
    assert sorted(moves) == [NOV, dt.date(2017, 12, 1), JAN]
    assert all(m[0] is None for m in moves[NOV]) and sum(m[2] for m in moves[NOV]) == 2
    assert all(m[0] == m[1] for m in moves[dt.date(2017, 12, 1)])
    assert sum(m[3] for m in moves[JAN]) == 300.0


def test_csv_exports_become_a_fact_table(spark, source, tmp_path):
    """Exports with reordered columns, NA for null, and a city with quotes, a comma and a line break."""
    city = 'Vila "Alta",\n centro'
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in seven_orders(spark)}
    tables["customers"] = tables["customers"].withColumn("customer_city", F.when(F.col("customer_id") == "c1", city))
    for name, df in tables.items():
        text = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) for c in reversed(df.columns)])
        text.unionByName(text).coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).csv(f"{tmp_path}/in/{name}.csv")
    got = ingest.csv_to_fact_table(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    want = facts.build_master(tables)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.customer_city for r in got.collect()} == {city, None}
    summary = spark.read.parquet(f"{latest_run(spark, f'{tmp_path}/out/ingest')}/summary").collect()
    assert {r.table_name: (r.rows_read, r.repeated, r.rows_written) for r in summary}["order_items"] == (14, 7, 7)
    again = ingest.csv_to_fact_table(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert again.exceptAll(got).count() == got.exceptAll(again).count() == 0


def test_products_bought_together(spark):
    """Four baskets: a and b (a twice), a b c, a alone, and c alone."""
    rows = [("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "c"), ("o2", "b"), ("o2", "a"), ("o3", "a"), ("o4", "c")]
    master = spark.createDataFrame(rows, "order_id string, product_id string")
    got = operations.products_bought_together(master).collect()
    _close(got, [("a", "b", 2, 3, 2, 4 / 3), ("a", "c", 1, 3, 2, 2 / 3), ("b", "c", 1, 2, 2, 1.0)])
    assert operations.products_bought_together(master.limit(0)).count() == 0
