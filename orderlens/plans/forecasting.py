"""Forecast jobs: baseline metrics, expanding-window backtests of the MLlib
regressors, hold-out predictions, importances and residuals.

The feature matrix is checkpointed once per job, since every fold and fit
reads it. Folds are independent, so their fits run as concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.metrics import error_metrics
from orderlens.operators import evaluation, forecast, models, series, stats
from orderlens.plans.common import daily, features, master, write_table
from orderlens.runtime import cut_lineage, finish_run, output_dir

FOLDS = 5
HOLDOUT_DAYS = 90
REPLAYED_STARTS = (30, 60, 90, 120, 150)
FOLD_PARALLELISM = 5


def baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.baseline_metrics(features(spark, source_dir))


def cv_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.cv_folds(features(spark, source_dir), FOLDS)


def cv_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.cv_metrics(features(spark, source_dir), evaluation.lag7_forecaster, FOLDS)


def cv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.cv_summary(cv_metrics(spark, source_dir))


def holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.holdout_metrics(features(spark, source_dir), HOLDOUT_DAYS)


def ridge_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.cv_metrics(features(spark, source_dir), models.ridge_forecaster(), FOLDS, FOLD_PARALLELISM)


def random_forest_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.cv_metrics(features(spark, source_dir), models.forest_forecaster(), FOLDS, FOLD_PARALLELISM)


def gradient_boosting_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.cv_metrics(features(spark, source_dir), models.boosting_forecaster(), FOLDS, FOLD_PARALLELISM)


def holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest forecasts of the last 90 feature days after training on the earlier days."""
    return evaluation.holdout_predictions(features(spark, source_dir), models.forest_forecaster(), HOLDOUT_DAYS)


def forest_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the forest on the last 90 feature days after training on the earlier days."""
    return evaluation.holdout_metrics(features(spark, source_dir), HOLDOUT_DAYS, models.forest_forecaster())


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 most important inputs of the forest fitted on every feature day."""
    fm = features(spark, source_dir)
    return models.feature_importance(models.fit_forest(fm), spark, top=15)


def residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-sample forest predictions and residuals for every feature day."""
    fm = features(spark, source_dir)
    return models.in_sample_residuals(models.fit_forest(fm), fm)


def residual_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.histogram(residuals(spark, source_dir), "residual", 50)


def _mean_errors(metrics: DataFrame) -> DataFrame:
    return metrics.agg(*[F.avg(m).alias(m) for m in evaluation.METRICS])


def model_comparison_of(fm: DataFrame, fold_metrics: dict[str, DataFrame]) -> DataFrame:
    named = [("baseline_lag7", "all_rows", evaluation.baseline_metrics(fm))]
    named += [(name, "test_folds", _mean_errors(m)) for name, m in fold_metrics.items()]
    return evaluation.comparison_rows(named)


def _fold_metrics(fm: DataFrame) -> dict[str, DataFrame]:
    """Fold metrics of the three regressors; the three backtests are submitted
    together, so the short ridge and forest fits overlap the long boosting run."""
    forecasters = {
        "ridge": models.ridge_forecaster(),
        "random_forest": models.forest_forecaster(),
        "gradient_boosting": models.boosting_forecaster(),
    }
    with ThreadPoolExecutor(max_workers=len(forecasters)) as pool:
        futures = {
            name: pool.submit(evaluation.cv_metrics, fm, f, FOLDS, FOLD_PARALLELISM) for name, f in forecasters.items()
        }
        return {name: fut.result() for name, fut in futures.items()}


def regressor_summary_of(fold_metrics: dict[str, DataFrame]) -> DataFrame:
    """Mean and spread over the folds of each regressor's errors."""
    rows = [evaluation.cv_summary(m).select(F.lit(name).alias("model"), "*") for name, m in fold_metrics.items()]
    return reduce(DataFrame.unionByName, rows)


def regressor_cv_summary(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whether a regressor is steady over the folds; the fold metrics are written as well."""
    root = output_dir(spark, "regressor_cv_summary", out)
    found = _fold_metrics(features(spark, source_dir))
    written = {name: write_table(m, f"{root}/cv_metrics_{name}") for name, m in found.items()}
    return finish_run(write_table(regressor_summary_of(written), f"{root}/regressor_cv_summary"), root)


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean errors of the baseline (all feature days) and the three regressors (test folds)."""
    fm = features(spark, source_dir)
    return model_comparison_of(fm, _fold_metrics(fm))


def forecast_backtest(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The modelling job end to end.

    Writes per-fold metrics of every model, their mean and spread, the forest's hold-out predictions
    for the last 90 days, its feature importances and in-sample residuals under
    ``out/<name>``, and returns the model comparison, which is also written.
    """
    root = output_dir(spark, "forecast_backtest", out)
    fm = features(spark, source_dir)
    fold_metrics = {name: write_table(m, f"{root}/cv_metrics_{name}") for name, m in _fold_metrics(fm).items()}
    write_table(regressor_summary_of(fold_metrics), f"{root}/regressor_cv_summary")
    write_table(evaluation.cv_metrics(fm, evaluation.lag7_forecaster, FOLDS), f"{root}/cv_metrics_baseline_lag7")
    write_table(
        evaluation.holdout_predictions(fm, models.forest_forecaster(), HOLDOUT_DAYS), f"{root}/holdout_predictions"
    )
    forest = models.fit_forest(fm)
    write_table(models.feature_importance(forest, spark, top=15), f"{root}/feature_importance")
    resid = write_table(models.in_sample_residuals(forest, fm), f"{root}/residuals")
    write_table(stats.histogram(resid, "residual", 50), f"{root}/residual_histogram")
    return finish_run(write_table(model_comparison_of(fm, fold_metrics), f"{root}/model_comparison"), root)


def revenue_forecast(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Revenue of the 30 days after the last sale day, by a forest trained on all history, written for planning."""
    path = output_dir(spark, "revenue_forecast", out)
    found = forecast.forecast_revenue(cut_lineage(daily(spark, source_dir)))
    return finish_run(write_table(found.select("date", "horizon", "baseline", "predicted"), path), path)


def category_revenue_forecast(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Each category's revenue of the 30 days after the last sale day of the whole shop, written for purchasing.

    One forest learns from all categories. Categories first sold in the last 30 days are left out.
    """
    path = output_dir(spark, "category_revenue_forecast", out)
    sales = cut_lineage(master(spark, source_dir).groupBy("category_en", "date").agg(F.sum("payment_value").alias("payment_value")))
    last = sales.agg(F.max("date")).first()[0]
    days = cut_lineage(series.daily_series(sales, ["category_en"], until=last))
    return finish_run(write_table(forecast.forecast_revenue(days, keys=["category_en"]), path), path)


def forecast_horizon_backtest(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """How far ahead the revenue forecast can be trusted: forecasts from five past days, and their errors by horizon."""
    root = output_dir(spark, "forecast_horizon_backtest", out)
    made = write_table(forecast.replay_forecasts(cut_lineage(daily(spark, source_dir)), REPLAYED_STARTS), f"{root}/forecasts")
    errors = [made.groupBy("horizon").agg(*error_metrics("actual", c)).select(F.lit(name).alias("model"), "*") for name, c in (("forest", "predicted"), ("baseline", "baseline"))]
    write_table(reduce(DataFrame.unionByName, errors), f"{root}/errors_by_horizon")
    return finish_run(made, root)
