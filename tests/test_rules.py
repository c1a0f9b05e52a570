"""Rule-level checks on hand-sized inputs with values worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.calendar import calendar_columns, elapsed_days, holiday_calendar
from orderlens.operators import customers, evaluation, facts, features, reports, series, stats
from tests.fixtures import make_table, seven_orders, ts

D = dt.date


@pytest.fixture(scope="module")
def seven(spark):
    return seven_orders(spark)


@pytest.fixture(scope="module")
def master7(seven):
    return facts.build_master(seven).cache()


def test_master_keeps_delivered_paid_items(master7):
    assert master7.count() == 5
    assert master7.select("order_id").distinct().count() == 4
    assert master7.select("customer_id").distinct().count() == 2
    assert master7.agg(F.sum("payment_value")).first()[0] == Decimal("300.00")
    by_order = {r.order_id: r.delivery_days for r in master7.select("order_id", "delivery_days").distinct().collect()}
    assert by_order == {"o1": 0, "o2": None, "o3": -1, "o7": 8}


def test_order_grain_counts_each_order_once(master7):
    daily = series.daily_revenue_order_grain(master7)
    assert daily.agg(F.sum("revenue")).first()[0] == pytest.approx(200.0)
    assert daily.agg(F.sum("item_grain_revenue")).first()[0] == pytest.approx(300.0)


def test_categories_translate_or_fall_back(master7):
    top = {r.category_en: r.revenue for r in reports.top_categories(master7).collect()}
    assert top == {"beauty": 130.0, "jogos": 120.0}


def test_daily_series_fills_gaps(master7):
    daily = series.daily_series(master7)
    rows = daily.orderBy("date").collect()
    assert len(rows) == 41
    assert sum(1 for r in rows if r.revenue == 0) == 37
    assert sorted(r.revenue for r in rows if r.revenue) == [20.0, 30.0, 50.0, 200.0]


def test_feature_matrix_drops_warmup(master7):
    fm = features.feature_matrix(series.daily_series(master7)).orderBy("date").collect()
    assert len(fm) == 11
    first = fm[0]
    assert first.date == D(2017, 12, 23)
    assert first.lag_30 == 200.0
    assert first.rolling_mean_30 == pytest.approx(9.3333, abs=1e-4)
    assert first.rolling_std_30 == pytest.approx(37.5025, abs=1e-4)


def test_baseline_metrics(master7):
    fm = features.feature_matrix(series.daily_series(master7))
    row = evaluation.baseline_metrics(fm).first()
    assert row.MAE == pytest.approx(1.82, abs=0.01)
    assert row.RMSE == pytest.approx(6.03, abs=0.01)
    assert row.MAPE == pytest.approx(9.0909, abs=1e-4)


def test_rfm_and_segments(master7):
    rows = {r.customer_id: r for r in customers.rfm_segments(master7).collect()}
    c1, c2 = rows["c1"], rows["c2"]
    assert (c1.recency, c1.frequency, c1.monetary) == (38, 2, 230.0)
    assert (c1.R_score, c1.F_score, c1.M_score, c1.segment) == (1, 1, 4, "Lost")
    assert (c2.recency, c2.frequency, c2.monetary) == (1, 2, 70.0)
    assert (c2.R_score, c2.F_score, c2.M_score, c2.segment) == (4, 4, 1, "Loyal")


def test_cohorts(master7):
    cells = {(r.cohort_month, r.cohort_index): r.retention for r in customers.cohort_retention(customers.cohort_counts(master7)).collect()}
    assert cells[(D(2017, 11, 1), 0)] == 100.0
    assert cells[(D(2017, 11, 1), 2)] == 50.0
    assert (D(2017, 11, 1), 1) not in cells


def test_null_payment_counts_zero(spark):
    pay = make_table(spark, "order_payments", [dict(order_id="o1", payment_sequential=1, payment_type="voucher", payment_installments=1, payment_value=None)])
    assert facts.order_payment_totals(pay).collect()[0].payment_value == Decimal("0.00")


def test_calendar_rules(spark):
    df = spark.createDataFrame([(D(2017, 1, 1),), (D(2018, 12, 31),), (D(2016, 2, 10),)], "date date")
    rows = {r.date: r for r in df.select("date", *calendar_columns("date")).collect()}
    assert (rows[D(2017, 1, 1)].dayofweek, rows[D(2017, 1, 1)].week_of_year) == (6, 52)
    assert rows[D(2018, 12, 31)].week_of_year == 1
    assert rows[D(2016, 2, 10)].days_to_month_end == 19
    assert rows[D(2017, 1, 1)].is_weekend == 1


def test_elapsed_days(spark):
    df = spark.createDataFrame(
        [(ts("2017-01-01 23:00"), ts("2017-01-02 01:00")), (ts("2017-01-01 09:00"), ts("2017-01-01 08:00")),
         (ts("2017-01-01 00:00"), ts("2017-01-02 23:00")), (ts("2017-01-01 00:00"), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [0, -1, 1, None]


def test_rolling_window_excludes_today(spark):
    start = D(2020, 1, 1)
    daily = spark.createDataFrame([(start + dt.timedelta(days=i), float(i + 1)) for i in range(40)], "date date, revenue double")
    rows = features.rolling_features(features.lag_features(daily)).orderBy("date").collect()
    assert all(r.rolling_mean_7 is None for r in rows[:7])
    assert rows[7].rolling_mean_7 == pytest.approx(4.0)
    assert rows[7].rolling_std_7 == pytest.approx(2.160247, abs=1e-6)
    assert rows[7].lag_7 == 1.0


def test_holiday_flags(spark):
    df = spark.createDataFrame([(D(2017, 11, 23),), (D(2017, 11, 24),), (D(2017, 11, 25),), (D(2018, 12, 31),)], "date date")
    rows = {r.date: (r.is_pre_holiday, r.is_holiday, r.is_post_holiday) for r in features.holiday_features(df).collect()}
    assert rows[D(2017, 11, 23)] == (1, 0, 0)
    assert rows[D(2017, 11, 24)] == (0, 1, 0)
    assert rows[D(2017, 11, 25)] == (0, 0, 1)
    assert rows[D(2018, 12, 31)] == (0, 0, 0)


def test_holiday_calendar_black_fridays(spark):
    days = {r.holiday for r in holiday_calendar(spark).collect()}
    assert {D(2016, 11, 25), D(2017, 11, 24), D(2018, 11, 23)} <= days
    assert len(days) == 27


def test_quartile_buckets(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    n, edges = stats.exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    assert n == 4 and edges == pytest.approx([1.75, 2.5, 4.75])
    buckets = [r[0] for r in df.orderBy("x").select(stats.bucket_expr("x", edges)).collect()]
    assert buckets == [1, 2, 3, 4]


def test_f_score_splits_ties_by_id(spark):
    rfm = spark.createDataFrame([(f"c{i}", 1, 1, 1.0) for i in range(6)], "customer_id string, recency int, frequency long, monetary double")
    rows = customers.rfm_scores(rfm).orderBy("customer_id").collect()
    assert [r.F_score for r in rows] == [1, 1, 2, 3, 4, 4]


def test_segment_rules_cover_all_triples(spark):
    triples = [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)]
    df = spark.createDataFrame(triples, "R_score int, F_score int, M_score int")
    counts = {r.s: r.n for r in df.groupBy(customers.segment_expr().alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"Champions": 8, "Loyal": 16, "Recent": 8, "At Risk": 16, "Lost": 4, "Needs Attention": 12}


def test_cohort_offsets_count_calendar_months(spark):
    m = spark.createDataFrame([("c1", "o1", D(2017, 1, 31)), ("c1", "o2", D(2017, 2, 1))], "customer_id string, order_id string, date date")
    cells = {r.cohort_index: r.customers for r in customers.cohort_counts(m).collect()}
    assert cells == {0: 1, 1: 1}


def test_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r.n for r in stats.histogram(df, "x", 5).orderBy("bin").collect()] == [1, 0, 1, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = stats.histogram(const, "x", 2).orderBy("bin").collect()
    assert (rows[0].lo, rows[-1].hi, sum(r.n for r in rows)) == (2.5, 3.5, 2)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert stats.correlations_with(df, "a", ["b"]).first().r is None


def test_mape_keeps_epsilon(spark):
    df = spark.createDataFrame([(0.0, 1.0)], "revenue double, lag_7 double")
    assert evaluation.baseline_metrics(df).first().MAPE == pytest.approx(1e10)


def test_fold_sizes(spark):
    start = D(2020, 1, 1)
    fm = spark.createDataFrame([(start + dt.timedelta(days=i), float(i), float(i)) for i in range(14)], "date date, revenue double, lag_7 double")
    folds = evaluation.cv_folds(fm, 5)
    sizes = {(r.fold, r.role): r.n for r in folds.groupBy("fold", "role").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert [sizes[(f, "train")] for f in range(1, 6)] == [4, 6, 8, 10, 12]
    assert all(sizes[(f, "test")] == 2 for f in range(1, 6))
    last_train = folds.where("role = 'train'").groupBy("fold").agg(F.max("date").alias("d"))
    first_test = folds.where("role = 'test'").groupBy("fold").agg(F.min("date").alias("t"))
    assert all(r.d < r.t for r in last_train.join(first_test, "fold").collect())
    with pytest.raises(ValueError):
        evaluation.fold_bounds(5, 5)


def test_global_rank_matches_sorting(spark):
    rows = [(f"k{i:03d}", i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, f int").repartition(7)
    ranked = {r.k: r.rank for r in stats.global_rank(df, ["f", "k"]).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda kv: (kv[1], kv[0])))}
    assert ranked == expected


def test_exact_quantiles_match_linear_interpolation(spark):
    values = [float((i * 37) % 101) for i in range(101)] + [5.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    n, qs = stats.exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.9])
    s = sorted(values)
    for q, got in zip([0.1, 0.25, 0.5, 0.9], qs):
        pos = q * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        assert got == pytest.approx(s[lo] + (s[hi] - s[lo]) * (pos - lo))


def test_ingest_counts_repeats_and_quarantines_bad_rows(spark, tmp_path):
    from orderlens.plans.ingest import ingest_table

    rows = [
        dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp=ts("2017-01-01 10:00")),
        dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp=ts("2017-01-01 10:00")),
        dict(order_id=None, customer_id="c2", order_status="delivered", order_purchase_timestamp=ts("2017-01-02 10:00")),
        dict(order_id=None, customer_id="c2", order_status="delivered", order_purchase_timestamp=ts("2017-01-02 10:00")),
        dict(order_id="o3", customer_id="c3", order_status=" Delivered", order_purchase_timestamp=None),
        dict(order_id="o4", customer_id="c4", order_status="shipped", order_purchase_timestamp=ts("2017-01-04 10:00")),
    ]
    df = make_table(spark, "purchase_orders", rows)
    out = str(tmp_path / "ingest")
    summary = ingest_table(df, "purchase_orders", out).first()
    assert (summary.rows_read, summary.repeated, summary.quarantined, summary.rows_written) == (6, 2, 2, 2)
    bad = {r.rule for r in spark.read.parquet(f"{out}/quarantine/purchase_orders.parquet").collect()}
    assert bad == {"null order_id", "null order_purchase_timestamp"}
    clean = {r.order_status for r in spark.read.parquet(f"{out}/clean/purchase_orders.parquet").collect()}
    assert clean == {"delivered", "shipped"}
