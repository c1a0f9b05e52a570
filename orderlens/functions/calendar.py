"""Calendar expressions: purchase-time parts, elapsed days and day features.

Weekdays run from Monday = 0 to Sunday = 6 (``F.weekday``), weeks are ISO
weeks, and timestamps are zone-less local time, so no time-zone shift applies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Fixed-date national holidays as (month, day), observed every year.
FIXED_HOLIDAYS: tuple[tuple[int, int], ...] = (
    (1, 1),
    (4, 21),
    (5, 1),
    (9, 7),
    (10, 12),
    (11, 2),
    (11, 15),
    (12, 25),
)

DEFAULT_HOLIDAY_YEARS = (2016, 2018)

# Three-letter weekday labels, Monday first.
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def purchase_parts(ts: str | Column) -> list[Column]:
    """date, year, month, quarter, hour and dayofweek (Monday 0) of a timestamp."""
    t = _c(ts)
    return [
        F.to_date(t).alias("date"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.quarter(t).alias("quarter"),
        F.hour(t).alias("hour"),
        F.weekday(t).alias("dayofweek"),
    ]


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored on exact elapsed time.

    Two hours across midnight give 0 and one hour early gives -1; NULL when
    either side is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def calendar_columns(d: str | Column = "date") -> list[Column]:
    """Calendar descriptors of a date column with cyclical month and weekday encodings."""
    day = _c(d)
    two_pi = F.lit(2.0 * math.pi)
    month = F.month(day)
    dow = F.weekday(day)
    return [
        month.alias("month"),
        F.quarter(day).alias("quarter"),
        dow.alias("dayofweek"),
        F.dayofmonth(day).alias("day"),
        (dow >= 5).cast("int").alias("is_weekend"),
        F.datediff(F.last_day(day), day).alias("days_to_month_end"),
        F.weekofyear(day).alias("week_of_year"),
        F.sin(two_pi * month / 12.0).alias("month_sin"),
        F.cos(two_pi * month / 12.0).alias("month_cos"),
        F.sin(two_pi * dow / 7.0).alias("dayofweek_sin"),
        F.cos(two_pi * dow / 7.0).alias("dayofweek_cos"),
    ]


def holiday_calendar(
    spark: SparkSession,
    first_year: int = DEFAULT_HOLIDAY_YEARS[0],
    last_year: int = DEFAULT_HOLIDAY_YEARS[1],
) -> DataFrame:
    """Holiday dates of ``first_year`` to ``last_year``: the fixed dates plus Black Friday.

    Black Friday is the day after the fourth Thursday of November, that is the
    day after the first Thursday after 21 November. The table holds nine rows
    per year, so it is always small enough to broadcast.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y"))
    fixed = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(d).alias("d")) for m, d in FIXED_HOLIDAYS])
    fixed_days = years.select(F.explode(fixed).alias("md"), "y").select(
        F.make_date("y", F.col("md.m"), F.col("md.d")).alias("holiday")
    )
    black_friday = years.select(
        F.date_add(F.next_day(F.make_date("y", F.lit(11), F.lit(21)), "Thu"), 1).alias("holiday")
    )
    return fixed_days.unionByName(black_friday).distinct()


def holiday_flags_table(holidays: DataFrame) -> DataFrame:
    """One row per date near a holiday with its is_holiday, is_pre_holiday, is_post_holiday flags.

    A date is pre-holiday when the next day is a holiday and post-holiday when
    the previous day is; the flags are independent.
    """
    h = holidays.select(F.col("holiday").alias("d"))
    marks = (
        h.select("d", F.lit(1).alias("h"), F.lit(0).alias("pre"), F.lit(0).alias("post"))
        .unionByName(h.select(F.date_sub("d", 1).alias("d"), F.lit(0).alias("h"), F.lit(1).alias("pre"), F.lit(0).alias("post")))
        .unionByName(h.select(F.date_add("d", 1).alias("d"), F.lit(0).alias("h"), F.lit(0).alias("pre"), F.lit(1).alias("post")))
    )
    return marks.groupBy("d").agg(
        F.max("h").alias("is_holiday"),
        F.max("pre").alias("is_pre_holiday"),
        F.max("post").alias("is_post_holiday"),
    )


def month_start(d: str | Column) -> Column:
    return F.trunc(_c(d), "month")


def month_index(d: str | Column) -> Column:
    """Months since year 0: differences count calendar months (31 Jan to 1 Feb is 1)."""
    day = _c(d)
    return F.year(day) * 12 + F.month(day)


def day_name(dow: str | Column) -> Column:
    """Mon..Sun label of a Monday-0 weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), _c(dow) + 1)
