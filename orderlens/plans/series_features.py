"""Daily series and feature jobs: the series, its features, correlations and
calendar effects, and the feature-and-segment job end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import customers, features, reports, series, stats
from orderlens.operators.features import FEATURE_COLS, TARGET_COL
from orderlens.functions.metrics import pearson
from orderlens.plans.common import daily, master, write_table
from orderlens.plans.common import features as checkpointed_features
from orderlens.runtime import cut_lineage, finish_run, output_dir


def daily_series(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Build the gap-free daily revenue series and write it."""
    path = output_dir(spark, "daily_series", out)
    return finish_run(write_table(daily(spark, source_dir), path), path)


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.daily_summary(daily(spark, source_dir))


def daily_series_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled daily revenue per customer state, each over its own first to last day."""
    return series.daily_series(master(spark, source_dir), keys=["customer_state"])


def daily_series_by_category(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Gap-filled daily revenue per product category, each over its own first to last day; written."""
    root = output_dir(spark, "daily_series_by_category", out)
    return finish_run(write_table(series.daily_series(master(spark, source_dir), keys=["category_en"]), f"{root}/daily_series_by_category"), root)


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.lag_features(daily(spark, source_dir)).select("date", "revenue", "lag_7", "lag_14", "lag_30")


def rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = [f"rolling_{s}_{k}" for k in features.WINDOWS for s in ("mean", "std")]
    return features.rolling_features(daily(spark, source_dir)).select("date", "revenue", *cols)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.calendar_features(daily(spark, source_dir).select("date")).select("date", *features.CALENDAR_COLUMNS)


def holiday_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.holiday_features(daily(spark, source_dir).select("date")).select(
        "date", "is_holiday", "is_pre_holiday", "is_post_holiday"
    )


def feature_matrix(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Build the model input table (warm-up dropped) and write it."""
    path = output_dir(spark, "feature_matrix", out)
    return finish_run(write_table(features.feature_matrix(daily(spark, source_dir)), path), path)


def feature_matrix_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature matrix of each category's own gap-filled daily series.

    Windows partition by category, so categories are spread over the cluster
    and no lag or rolling frame crosses from one category into another.
    """
    per_cat = series.daily_series(master(spark, source_dir), keys=["category_en"])
    return features.feature_matrix(per_cat, keys=["category_en"])


def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.design_matrix(features.feature_matrix(daily(spark, source_dir)))


def feature_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.feature_overview(features.feature_matrix(daily(spark, source_dir)))


def autocorrelation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.autocorrelation(cut_lineage(daily(spark, source_dir)), 60)


def lag_correlation_of(lagged: DataFrame) -> DataFrame:
    pairs = lagged.where(F.col("lag_7").isNotNull() & F.col("revenue").isNotNull())
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), pearson("revenue", "lag_7").alias("r")).select(
        "pairs", F.when(F.col("pairs") >= 2, F.col("r")).alias("r")
    )


def lag_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of revenue and its value seven days earlier, over days that have both."""
    return lag_correlation_of(features.lag_features(daily(spark, source_dir)))


def target_correlation_of(fm: DataFrame) -> DataFrame:
    corr = stats.correlations_with(fm, TARGET_COL, FEATURE_COLS)
    w = Window.orderBy(F.desc_nulls_last("r"), F.asc("feature"))
    return corr.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "r")


def target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of each model feature with revenue; rank 1 highest, NULL last."""
    return target_correlation_of(features.feature_matrix(daily(spark, source_dir)))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower triangle of the Pearson matrix of the 19 model features and revenue."""
    return stats.correlation_pairs(checkpointed_features(spark, source_dir), [*FEATURE_COLS, TARGET_COL])


def month_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_seasonality(daily(spark, source_dir))


def weekend_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekend_effect(daily(spark, source_dir))


def holiday_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_lift(daily(spark, source_dir))


def feature_segment_report(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The feature-and-segment job end to end.

    Writes the fact table, daily series and feature matrix, then from the
    written tables the autocorrelation, lag correlation, month seasonality,
    weekend effect, holiday lift, correlation matrix, customer segments and
    the segment counts and revenue, each under ``out/<name>``. Returns the
    target correlations, which are also written.
    """
    root = output_dir(spark, "feature_segment_report", out)
    fact = write_table(master(spark, source_dir), f"{root}/master_table")
    day = write_table(series.daily_series(fact), f"{root}/daily_series")
    fm = write_table(features.feature_matrix(day), f"{root}/feature_matrix")
    segs = write_table(customers.rfm_segments(fact), f"{root}/rfm_segments")
    outputs = {
        "autocorrelation": stats.autocorrelation(day, 60),
        "lag_correlation": lag_correlation_of(features.lag_features(day)),
        "month_seasonality": reports.month_seasonality(day),
        "weekend_effect": reports.weekend_effect(day),
        "holiday_lift": reports.holiday_lift(day),
        "correlation_matrix": stats.correlation_pairs(fm, [*FEATURE_COLS, TARGET_COL]),
        "segment_counts": customers.segment_counts(segs),
        "segment_revenue": customers.segment_revenue(segs),
    }
    for name, df in outputs.items():
        write_table(df, f"{root}/{name}")
    return finish_run(write_table(target_correlation_of(fm), f"{root}/target_correlation"), root)
