"""Profiles and revenue roll-ups of the fact table and the daily series.

Revenue is the item-grain sum of ``payment_value`` (an order's payment counts
once per item row) unless stated otherwise. Sums are taken in decimal, which
is exact and order-independent, and converted to double at the end; rankings
break ties on the exact sums. Every roll-up is one partial-then-final
aggregation, so the shuffle carries at most one row per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import DEFAULT_HOLIDAY_YEARS, day_name, holiday_calendar, month_start
from orderlens.operators.facts import order_grain_share
from orderlens.operators.stats import exact_quantiles, histogram


def _revenue():
    return F.sum("payment_value")


def master_overview(master: DataFrame) -> DataFrame:
    """Rows, first and last day, and exact distinct orders, customers and categories."""
    return master.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("category_en").alias("categories"),
    )


def approx_master_overview(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``master_overview``, with the distinct counts from HyperLogLog++ sketches.

    Sketches merge map-side, so no key is shuffled; ``rsd`` is the relative
    standard deviation of each estimate.
    """
    return master.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.approx_count_distinct("order_id", rsd).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("category_en", rsd).alias("categories"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and null percentage (half-up, 2 decimals) of every column, in column order."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    stacked = ", ".join(f"{i}, '{c}', `_{i}`" for i, c in enumerate(cols))
    long = counts.selectExpr("_rows", f"stack({len(cols)}, {stacked}) as (_pos, column_name, null_count)")
    pct = F.when(
        F.col("_rows") > 0,
        F.expr("(20000 * null_count + _rows) div (2 * _rows)") / 100,  # whole numbers round half up once
    ).otherwise(F.lit(0))
    return long.orderBy("_pos").select("column_name", F.col("null_count").cast("long").alias("null_count"), pct.cast("double").alias("null_pct"))


def payment_describe(master: DataFrame, col: str = "payment_value") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of ``col``."""
    keys = [c for c in ("order_id", "order_item_id") if c in master.columns]
    n, (p25, p50, p75) = exact_quantiles(master, col, [0.25, 0.5, 0.75], spread_by=keys)
    x = F.col(col)
    return master.agg(
        F.count(x).alias("n"),
        (F.sum(x).cast("double") / F.count(x)).alias("mean"),
        F.stddev_samp(x.cast("double")).alias("std"),
        F.min(x).cast("double").alias("min"),
        F.lit(p25).cast("double").alias("p25"),
        F.lit(p50).cast("double").alias("p50"),
        F.lit(p75).cast("double").alias("p75"),
        F.max(x).cast("double").alias("max"),
    )


def approx_payment_quartiles(master: DataFrame, col: str = "payment_value", accuracy: int = 10_000) -> DataFrame:
    """n, min, max and quartiles of ``col`` from ``percentile_approx``.

    Each quartile is an actual value whose rank is within n / accuracy of the
    exact one; the sketch merges map-side with bounded memory.
    """
    x = F.col(col).cast("double")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return master.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max")
    ).select("n", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def revenue_by_hour(master: DataFrame) -> DataFrame:
    """Revenue per calendar day and hour, in columns named as in the fact table.

    The calendar bounds its size. Roll-ups over dates and hours give the same from it as
    from the fact table.
    """
    return master.groupBy("date", "dayofweek", "hour").agg(_revenue().alias("payment_value"))


def monthly_revenue(master: DataFrame) -> DataFrame:
    """Revenue per calendar month with rows (month = first day); empty months are absent."""
    return (
        master.groupBy(month_start("date").alias("month"))
        .agg(_revenue().alias("_rev"))
        .select("month", F.col("_rev").cast("double").alias("revenue"))
    )


def peak_month(master: DataFrame) -> DataFrame:
    """The month with the highest revenue, the earliest on a tie."""
    monthly = master.groupBy(month_start("date").alias("month")).agg(_revenue().alias("_rev"))
    return monthly.orderBy(F.desc("_rev"), "month").limit(1).select("month", F.col("_rev").cast("double").alias("revenue"))


def weekday_revenue(master: DataFrame) -> DataFrame:
    """Revenue per weekday (Monday 0) with its Mon..Sun label."""
    return master.groupBy("dayofweek").agg(_revenue().alias("_rev")).select(
        "dayofweek", day_name("dayofweek").alias("day_name"), F.col("_rev").cast("double").alias("revenue")
    )


def weekday_hour_revenue(master: DataFrame) -> DataFrame:
    """Revenue per (weekday, hour) cell with rows, also in millions; empty cells are absent."""
    return master.groupBy("dayofweek", "hour").agg(_revenue().alias("_rev")).select(
        "dayofweek",
        "hour",
        F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev").cast("double") / 1_000_000.0).alias("revenue_millions"),
    )


def weekday_hour_pivot(cells: DataFrame) -> DataFrame:
    """The 7 x 24 heat-map view of ``weekday_hour_revenue`` in millions; empty cells are NULL."""
    return cells.groupBy("dayofweek").pivot("hour", list(range(24))).agg(F.first("revenue_millions")).orderBy("dayofweek")


def _ranked(df: DataFrame, order, n: int | None = None) -> DataFrame:
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_categories(master: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` categories (exact text) with the most revenue; rank 1 highest, ties by name."""
    per_cat = master.where(F.col("category_en").isNotNull()).groupBy("category_en").agg(_revenue().alias("_rev"))
    top = _ranked(per_cat, [F.desc("_rev"), F.asc("category_en")], n)
    return top.select("rank", "category_en", F.col("_rev").cast("double").alias("revenue"))


def top_categories_order_grain(master: DataFrame, n: int = 15) -> DataFrame:
    """As ``top_categories`` with each order's payment split equally over its rows."""
    shares = order_grain_share(master).where(F.col("category_en").isNotNull())
    per_cat = shares.groupBy("category_en").agg(F.round(F.sum("share"), 6).alias("_rev"))
    top = _ranked(per_cat, [F.desc("_rev"), F.asc("category_en")], n)
    return top.select("rank", "category_en", F.col("_rev").cast("double").alias("revenue"))


def category_monthly_revenue(master: DataFrame) -> DataFrame:
    """Revenue, item rows and distinct orders per (month, category); NULL category is its own group."""
    return master.groupBy(month_start("date").alias("month"), "category_en").agg(
        _revenue().cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
    )


def payment_histogram(master: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width histogram of payment_value over fact rows."""
    return histogram(master, "payment_value", bins)


def payment_log_histogram(master: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width histogram of ln(1 + payment_value) over fact rows."""
    return histogram(master.select(F.log1p(F.col("payment_value").cast("double")).alias("x")), "x", bins)


def month_seasonality(daily: DataFrame) -> DataFrame:
    """Mean daily revenue per month of the year over all days, zero days included."""
    return daily.groupBy(F.month("date").alias("month")).agg(F.avg("revenue").alias("mean_revenue"))


def weekend_effect(daily: DataFrame) -> DataFrame:
    """Days and mean daily revenue on weekdays (0) and weekends (1)."""
    return daily.groupBy((F.weekday("date") >= 5).cast("int").alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("revenue").alias("mean_revenue")
    )


def holiday_lift(daily: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Mean revenue on holidays and on other days, and the lift in percent.

    Pre- and post-holiday days count as normal days. The holiday table is nine
    rows per year, so it is broadcast.
    """
    cal = holidays if holidays is not None else holiday_calendar(daily.sparkSession, *DEFAULT_HOLIDAY_YEARS)
    marked = daily.join(F.broadcast(cal.select(F.col("holiday").alias("date"), F.lit(1).alias("_h"))), "date", "left")
    is_h = F.col("_h").isNotNull()
    means = marked.agg(
        F.avg(F.when(~is_h, F.col("revenue"))).alias("normal_mean"),
        F.avg(F.when(is_h, F.col("revenue"))).alias("holiday_mean"),
    )
    return means.select(
        "normal_mean",
        "holiday_mean",
        F.when(F.col("normal_mean") != 0, (F.col("holiday_mean") / F.col("normal_mean") - 1.0) * 100.0).alias("lift_pct"),
    )
