"""Forecasts of future days, worked out by hand with simple stand-ins for a trained model."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from orderlens.operators import forecast, series
from orderlens.plans import forecasting

LAST = dt.date(2018, 12, 10)


class Formula:
    """Predicts a formula of the features, so that every day can be checked."""

    def __init__(self, formula):
        self.formula = formula

    def transform(self, df):
        return df.withColumn("prediction", F.expr(self.formula).cast("double"))


def _series(spark, revenue):
    rows = [(k, LAST - dt.timedelta(len(values) - 1 - i), float(v)) for k, values in revenue.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "shop string, date date, revenue double").repartition(3)


def test_forecasts_feed_the_features_of_later_days(spark):
    revenue = {"a": [(7 * k) % 31 for k in range(40)], "b": [100 + k for k in range(31)], "short": [5] * 30}
    formula = Formula("rolling_mean_7 + lag_30 / 2 + rolling_std_14 + 3 * is_holiday + dayofweek")
    got = forecast.forecast_revenue(_series(spark, revenue), 33, ["shop"], fit=lambda features: formula).collect()
    assert {r.shop for r in got} == {"a", "b"} and len(got) == 66
    found = {(r.shop, r.date): r for r in got}
    for shop in ("a", "b"):
        known = list(revenue[shop])
        for ahead in range(1, 34):
            day = LAST + dt.timedelta(ahead)
            holiday = (day.month, day.day) in ((12, 25), (1, 1))
            known.append(statistics.mean(known[-7:]) + known[-30] / 2 + statistics.stdev(known[-14:]) + 3 * holiday + day.weekday())
            row = found[shop, day]
            assert row.horizon == ahead and math.isclose(row.predicted, known[-1], rel_tol=1e-9)
            assert row.baseline == revenue[shop][-7:][(ahead - 1) % 7]


def test_too_few_days_fail(spark):
    with pytest.raises(ValueError, match="30 days"):
        forecast.forecast_revenue(_series(spark, {"a": [1] * 30}).drop("shop"))


def test_series_go_on_to_a_common_day(spark):
    sales = spark.sql("SELECT * FROM VALUES ('a', DATE'2018-01-01', 5BD), ('b', DATE'2018-01-03', 1BD) t(k, date, payment_value)")
    got = [(r.k, r.date.day, r.revenue) for r in series.daily_series(sales, ["k"], until=dt.date(2018, 1, 3)).orderBy("k", "date").collect()]
    assert got == [("a", 1, 5.0), ("a", 2, 0.0), ("a", 3, 0.0), ("b", 3, 1.0)]


def test_revenue_forecast_repeats_the_last_week_and_itself(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    daily = forecasting.daily(spark, source).orderBy("date").collect()
    got = forecasting.revenue_forecast(spark, source, str(tmp_path / "out")).orderBy("horizon").collect()
    assert [r.horizon for r in got] == list(range(1, 31))
    assert [r.date for r in got] == [daily[-1].date + dt.timedelta(h) for h in range(1, 31)]
    assert [r.baseline for r in got] == [daily[-7 + h % 7].revenue for h in range(30)]
    trained = [r.revenue for r in daily[30:]]
    assert all(min(trained) <= r.predicted <= max(trained) for r in got)
    assert got == forecasting.revenue_forecast(spark, source, str(tmp_path / "out")).orderBy("horizon").collect()


def test_replayed_forecasts_know_nothing_of_later_days(spark):
    days = _series(spark, {"a": [(5 * k) % 37 + k for k in range(110)]}).drop("shop")
    formula = Formula("rolling_mean_14 + lag_7")
    got = forecast.replay_forecasts(days, (30, 60), fit=lambda features: formula).orderBy("start_date", "horizon").collect()
    assert len(got) == 60 and {r.start_date for r in got} == {LAST - dt.timedelta(30), LAST - dt.timedelta(60)}
    actual = {r.date: r.revenue for r in days.collect()}
    assert all(r.actual == actual[r.date] and r.date == r.start_date + dt.timedelta(r.horizon) for r in got)
    alone = forecast.forecast_revenue(days.where(F.col("date") <= F.lit(LAST - dt.timedelta(60))), fit=lambda features: formula)
    assert [(r.baseline, r.predicted) for r in got[:30]] == [(r.baseline, r.predicted) for r in alone.orderBy("horizon").collect()]
