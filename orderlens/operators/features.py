"""Model features of a daily revenue series.

All series operators accept ``keys``: with none they treat the input as one
series, with keys (state, category, ...) each key is its own series and the
windows partition across the cluster by key. Lags and rolling frames count
rows, which equal days on a gap-filled series; today's revenue never enters
its own features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import DEFAULT_HOLIDAY_YEARS, calendar_columns, holiday_calendar, holiday_flags_table

LAGS = (7, 14, 30)
WINDOWS = (7, 14, 30)

# The 19 model inputs, in the order models receive them.
FEATURE_COLS: tuple[str, ...] = (
    "lag_7",
    "lag_14",
    "lag_30",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_14",
    "rolling_mean_30",
    "rolling_std_30",
    "month_sin",
    "month_cos",
    "dayofweek_sin",
    "dayofweek_cos",
    "quarter",
    "is_weekend",
    "is_holiday",
    "is_pre_holiday",
    "is_post_holiday",
    "days_to_month_end",
    "week_of_year",
)
TARGET_COL = "revenue"

FEATURE_MATRIX_COLUMNS: tuple[str, ...] = (
    "date",
    "revenue",
    "lag_7",
    "lag_14",
    "lag_30",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_14",
    "rolling_std_14",
    "rolling_mean_30",
    "rolling_std_30",
    "month",
    "quarter",
    "dayofweek",
    "day",
    "is_weekend",
    "days_to_month_end",
    "week_of_year",
    "month_sin",
    "month_cos",
    "dayofweek_sin",
    "dayofweek_cos",
    "is_holiday",
    "is_pre_holiday",
    "is_post_holiday",
)

CALENDAR_COLUMNS = (
    "month",
    "quarter",
    "dayofweek",
    "day",
    "is_weekend",
    "days_to_month_end",
    "week_of_year",
    "month_sin",
    "month_cos",
    "dayofweek_sin",
    "dayofweek_cos",
)


def _window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date")


def lag_features(daily: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``lag_k``: revenue k rows earlier in date order, NULL for the first k rows."""
    w = _window(keys)
    return daily.select("*", *[F.lag("revenue", k).over(w).cast("double").alias(f"lag_{k}") for k in lags])


def rolling_features(daily: DataFrame, windows: Sequence[int] = WINDOWS, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``rolling_mean_k`` and ``rolling_std_k`` over the k rows before each day.

    The day itself is excluded; both stay NULL until k earlier rows exist, since
    Spark would otherwise evaluate the partial frames at the start.
    """
    w = _window(keys)
    cols = []
    for k in windows:
        frame = w.rowsBetween(-k, -1)
        full = F.count("revenue").over(frame) == k
        cols.append(F.when(full, F.avg("revenue").over(frame)).alias(f"rolling_mean_{k}"))
        cols.append(F.when(full, F.stddev_samp("revenue").over(frame)).alias(f"rolling_std_{k}"))
    return daily.select("*", *cols)


def calendar_features(daily: DataFrame) -> DataFrame:
    """Adds month, quarter, weekday (Monday 0), day, weekend flag, days to month end,
    ISO week and the sine/cosine encodings of month and weekday."""
    return daily.select("*", *calendar_columns("date"))


def holiday_features(
    daily: DataFrame,
    holidays: DataFrame | None = None,
    years: tuple[int, int] = DEFAULT_HOLIDAY_YEARS,
) -> DataFrame:
    """Adds is_holiday, is_pre_holiday (tomorrow is one) and is_post_holiday (yesterday was).

    ``holidays`` is a one-column table of holiday dates (``holiday``); by default
    the calendar of ``years``. The flag table has three rows per holiday at most,
    so it is broadcast.
    """
    spark: SparkSession = daily.sparkSession
    cal = holidays if holidays is not None else holiday_calendar(spark, *years)
    flags = F.broadcast(holiday_flags_table(cal))
    joined = daily.join(flags, daily["date"] == flags["d"], "left").drop("d")
    return joined.select(
        *[c for c in daily.columns],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("is_holiday", "is_pre_holiday", "is_post_holiday")],
    )


def feature_table(
    daily: DataFrame,
    keys: Sequence[str] = (),
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Lag, rolling, calendar and holiday features for every day, warm-up kept."""
    df = lag_features(daily.select(*keys, "date", "revenue"), keys=keys)
    df = rolling_features(df, keys=keys)
    df = calendar_features(df)
    df = holiday_features(df, holidays)
    return df.select(*keys, *FEATURE_MATRIX_COLUMNS)


def feature_matrix(daily: DataFrame, keys: Sequence[str] = (), holidays: DataFrame | None = None) -> DataFrame:
    """The model input table: ``feature_table`` without rows holding any NULL (the warm-up)."""
    return feature_table(daily, keys, holidays).dropna(how="any")


def design_matrix(features: DataFrame) -> DataFrame:
    """date, ``features`` (array of the 19 inputs in model order) and ``label`` (revenue)."""
    return features.select(
        "date",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLS]).alias("features"),
        F.col(TARGET_COL).cast("double").alias("label"),
    )


def feature_overview(features: DataFrame) -> DataFrame:
    """Rows, column and feature counts and the date range of a feature matrix."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(FEATURE_MATRIX_COLUMNS)).alias("n_columns"),
        F.lit(len(FEATURE_COLS)).alias("n_features"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
