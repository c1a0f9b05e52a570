"""Revenue forecasts for the days after the last known one.

A model that knows yesterday's revenue can only look one day ahead. Further days are
forecast in turn: each forecast joins the series as if it were revenue, and the next
day's lags and rolling figures read it. All series of a keyed table step forward
together, so that the number of rounds is the number of days, whatever the number of
series. A round reads the last 30 days of each series and is checkpointed.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import DEFAULT_HOLIDAY_YEARS, holiday_calendar
from orderlens.operators import models
from orderlens.operators.features import LAGS, WINDOWS, calendar_features, feature_matrix, holiday_features, lag_features, rolling_features
from orderlens.runtime import cut_lineage

HORIZON = 30
#: Days that the features of one day look back.
MEMORY = max(*LAGS, *WINDOWS)

#: Rows that one task of a fit works on.
TRAINING_ROWS = 5000


def repeated_week(daily: DataFrame, last: dt.date, days: int = HORIZON, keys: Sequence[str] = ()) -> DataFrame:
    """The naive forecast: keys, date and ``baseline``, the week up to ``last`` again and again."""
    week = daily.where((F.col("date") > F.date_sub(F.lit(last), 7)) & (F.col("date") <= F.lit(last)))
    again = week.withColumn("_weeks", F.explode(F.sequence(F.lit(1), F.lit(math.ceil(days / 7)))))
    moved = again.select(*keys, F.date_add("date", F.col("_weeks") * 7).alias("date"), F.col("revenue").cast("double").alias("baseline"))
    return moved.where(F.col("date") <= F.date_add(F.lit(last), days))


def step_forward(daily: DataFrame, model: Model, last: dt.date, days: int = HORIZON, keys: Sequence[str] = ()) -> DataFrame:
    """keys, date and ``predicted`` for each of the ``days`` days after ``last``, by ``model``.

    Every series of ``daily`` must reach from 30 days before the first forecast day to
    ``last``; rows after ``last`` are ignored. The holiday calendar reaches as far as the forecast.
    """
    end = last + dt.timedelta(days)
    holidays = holiday_calendar(daily.sparkSession, DEFAULT_HOLIDAY_YEARS[0], max(DEFAULT_HOLIDAY_YEARS[1], end.year + 1))
    coming = daily.sparkSession.range(1, days + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("date"))
    coming = cut_lineage(holiday_features(calendar_features(coming), holidays))
    back = F.datediff(F.lit(last), "date") + 1
    recent = daily.where((F.col("date") > F.date_sub(F.lit(last), MEMORY)) & (F.col("date") <= F.lit(last)))
    known = cut_lineage(recent.select(*keys, "date", F.col("revenue").cast("double").alias("revenue"), back.alias("_back")))
    # ``_back`` counts days from the day to forecast. Every round thus has the same plan and reuses its compiled code.
    for _ in range(days):
        tomorrow = F.date_add("date", 1).alias("date"), F.lit(None).cast("double").alias("revenue"), F.lit(0).alias("_back")
        window = known.where(F.col("_back") <= MEMORY).unionByName(known.where("_back = 1").select(*keys, *tomorrow))
        today = rolling_features(lag_features(window, keys=keys), keys=keys).where("_back = 0")
        scored = model.transform(models.assemble(today.join(F.broadcast(coming), "date")))
        both = known.unionByName(scored.select(*keys, "date", F.col("prediction").alias("revenue"), "_back"))
        known = cut_lineage(both.withColumn("_back", F.col("_back") + 1))
    return known.where(F.col("date") > F.lit(last)).select(*keys, "date", F.col("revenue").alias("predicted"))


def forecast_revenue(
    daily: DataFrame, days: int = HORIZON, keys: Sequence[str] = (), fit: Callable[[DataFrame], Model] = models.fit_forest
) -> DataFrame:
    """Forecasts for the ``days`` days after the last one of ``daily``, a gap-free daily series.

    One model learns from the feature matrix of all series. Columns: keys, date, horizon
    (1 is the first day), ``baseline`` (the last week repeated) and ``predicted``. With
    keys every series must end on the same day. A series of 30 days or fewer has no features
    and gives no rows; if none is longer the call fails.
    """
    features = cut_lineage(feature_matrix(daily, keys))
    last, rows = features.agg(F.max("date"), F.count(F.lit(1))).first()
    if last is None:
        raise ValueError(f"a forecast needs more than {MEMORY} days of revenue")
    long_enough = daily
    if keys:
        long_enough = daily.join(features.where(F.col("date") == F.lit(last)).select(*keys), list(keys), "left_semi")
        # A fit depends on the order of its rows, so many series are dealt out in a fixed way.
        dealt = features.repartition(math.ceil(rows / TRAINING_ROWS), *keys, "date")
        features = cut_lineage(dealt.sortWithinPartitions(*keys, "date"))
    predicted = step_forward(long_enough, fit(features), last, days, keys)
    both = predicted.join(repeated_week(long_enough, last, days, keys), [*keys, "date"])
    return both.select(*keys, "date", F.datediff("date", F.lit(last)).alias("horizon"), "baseline", "predicted")


def replay_forecasts(
    daily: DataFrame, days_back: Sequence[int], days: int = HORIZON, fit: Callable[[DataFrame], Model] = models.fit_forest
) -> DataFrame:
    """``forecast_revenue`` as it would have been made so many ``days_back`` from the last day, with what came.

    Columns: start_date (the last day known then), horizon, date, actual, baseline, predicted.
    The starts don't depend on each other, so their fits and rounds run side by side.
    """
    last = daily.agg(F.max("date")).first()[0]
    if last is None:
        raise ValueError("no revenue to forecast from")

    def replay(start: dt.date) -> DataFrame:
        made = forecast_revenue(daily.where(F.col("date") <= F.lit(start)), days, fit=fit)
        return made.join(daily.select("date", F.col("revenue").alias("actual")), "date").select(
            F.lit(start).alias("start_date"), "horizon", "date", "actual", "baseline", "predicted"
        )

    starts = [last - dt.timedelta(back) for back in days_back]
    with ThreadPoolExecutor(max_workers=max(len(starts), 1)) as pool:
        return reduce(DataFrame.unionByName, pool.map(replay, starts))
