"""Gap-free daily revenue series.

Revenue is summed per day (and per optional key such as state or category)
with map-side partial aggregation, so the shuffle carries at most one row per
key, day and map task. Missing days are generated from each key's own first
and last day with ``sequence`` and filled with 0 through a left join, which
keeps the total unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def revenue_by_day(master: DataFrame, keys: Sequence[str] = (), value: str = "payment_value") -> DataFrame:
    """Sum of ``value`` per key and calendar day, over rows with a non-null date and keys."""
    rows = master
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(F.sum(value).alias("revenue"))
    )


def fill_days(
    per_day: DataFrame, keys: Sequence[str] = (), values: Sequence[str] = ("revenue",), until: dt.date | None = None
) -> DataFrame:
    """Every day from each key's first to last day; days without a row get 0 in ``values``.

    With ``until`` every key goes on to that day, which must not lie before any row.

    Each day is followed by the days up to the next one, so ``per_day`` (one row per
    key and day) is read once. Without keys the window holds one row per day. Output:
    keys, date and the values as doubles; row order is not guaranteed.
    """
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("date") if until is None else F.lit(until))
    days = per_day.withColumn("_last", last).withColumn("_day", F.explode(F.sequence("date", "_last")))
    filled = [
        F.when(F.col("_day") == F.col("date"), F.coalesce(F.col(v).cast("double"), F.lit(0.0))).otherwise(0.0).alias(v) for v in values
    ]
    return days.select(*keys, F.col("_day").alias("date"), *filled)


def daily_series(master: DataFrame, keys: Sequence[str] = (), until: dt.date | None = None) -> DataFrame:
    """Item-grain daily revenue, gap-filled from the first to the last day of each key, or ``until`` a day."""
    return fill_days(revenue_by_day(master, keys), keys, until=until)


def daily_revenue_order_grain(master: DataFrame) -> DataFrame:
    """Daily revenue counting each order's payment once, beside the item-grain figure.

    An order's payment total repeats on each of its rows, so one row per
    (order, day) carries it once. Columns: date, revenue, item_grain_revenue.
    """
    per_order = (
        master.where(F.col("date").isNotNull())
        .groupBy("order_id", "date")
        .agg(F.first("payment_value").alias("order_payment"), F.sum("payment_value").alias("item_sum"))
    )
    per_day = per_order.groupBy("date").agg(
        F.sum("order_payment").alias("revenue"), F.sum("item_sum").alias("item_grain_revenue")
    )
    return fill_days(per_day, values=("revenue", "item_grain_revenue"))


def daily_summary(daily: DataFrame) -> DataFrame:
    """Days, mean and maximum daily revenue, and the number of zero-revenue days."""
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("revenue").alias("mean_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.count_if(F.col("revenue") == 0).alias("zero_days"),
    )
