"""Time-ordered evaluation of daily revenue forecasts.

A forecaster is a callable ``(train, test) -> DataFrame`` returning ``date``,
``actual`` and ``predicted`` for the test rows; ``lag7_forecaster`` predicts
the revenue of seven days earlier, and ``orderlens.operators.models`` wraps
MLlib regressors the same way.

The feature matrix has one row per day, so its size is bounded by the calendar
span rather than by the order volume; numbering its rows by date with a
single window is cheap at any input scale. Folds follow an expanding window:
for n rows and k folds, size = n div (k + 1), fold f tests rows
[n - (k + 1 - f) size, n - (k - f) size) and trains on all earlier rows, so
training dates always precede test dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.metrics import error_metrics

Forecaster = Callable[[DataFrame, DataFrame], DataFrame]

METRICS = ("MAE", "RMSE", "MAPE")


def lag7_forecaster(train: DataFrame, test: DataFrame) -> DataFrame:
    """The naive forecast: revenue equals revenue seven days earlier."""
    return test.select("date", F.col("revenue").cast("double").alias("actual"), F.col("lag_7").cast("double").alias("predicted"))


def number_rows(features: DataFrame) -> tuple[DataFrame, int]:
    """Adds ``_i`` (0-based position by date) and returns the row count."""
    numbered = features.withColumn("_i", (F.row_number().over(Window.orderBy("date")) - 1).cast("long"))
    n = features.count()
    return numbered, n


def fold_bounds(n: int, k: int = 5) -> list[tuple[int, int, int]]:
    """(fold, test_start, test_end) positions of the k expanding-window folds of n rows."""
    if n < k + 1:
        raise ValueError(f"need at least {k + 1} rows for {k} folds, got {n}")
    size = n // (k + 1)
    return [(f, n - (k + 1 - f) * size, n - (k - f) * size) for f in range(1, k + 1)]


def cv_folds(features: DataFrame, k: int = 5) -> DataFrame:
    """One row per fold and day it uses: fold, date, role ('train' or 'test')."""
    numbered, n = number_rows(features)
    bounds = fold_bounds(n, k)
    folds = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.lit(s).alias("s"), F.lit(e).alias("e")) for f, s, e in bounds]))
    expanded = numbered.select("date", "_i", folds.alias("_fold"))
    role = F.when(F.col("_i") < F.col("_fold.s"), "train").when(F.col("_i") < F.col("_fold.e"), "test")
    return (
        expanded.select(F.col("_fold.f").cast("int").alias("fold"), "date", role.alias("role"))
        .where(F.col("role").isNotNull())
    )


def baseline_metrics(features: DataFrame) -> DataFrame:
    """Error of the lag-7 forecast over every feature row: rows, MAE, RMSE, MAPE."""
    rows = features.where(F.col("lag_7").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("rows"), *error_metrics("revenue", "lag_7"))


def _fold_frames(features: DataFrame, k: int):
    numbered, n = number_rows(features)
    for fold, start, end in fold_bounds(n, k):
        train = numbered.where(F.col("_i") < start).drop("_i")
        test = numbered.where((F.col("_i") >= start) & (F.col("_i") < end)).drop("_i")
        yield fold, start, end - start, train, test


def backtest_predictions(
    features: DataFrame,
    forecaster: Forecaster = lag7_forecaster,
    k: int = 5,
    parallelism: int = 1,
) -> DataFrame:
    """Test-row predictions of every fold: fold, train_rows, test_rows, date, actual, predicted.

    Folds are independent, so with ``parallelism`` > 1 their fits are submitted
    from a thread pool and run as concurrent Spark jobs.
    """
    frames = list(_fold_frames(features, k))

    def run(item):
        fold, train_rows, test_rows, train, test = item
        pred = forecaster(train, test)
        return pred.select(
            F.lit(fold).cast("int").alias("fold"),
            F.lit(train_rows).cast("long").alias("train_rows"),
            F.lit(test_rows).cast("long").alias("test_rows"),
            "date",
            "actual",
            "predicted",
        )

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            parts = list(pool.map(run, frames))
    else:
        parts = [run(item) for item in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics_by_fold(predictions: DataFrame) -> DataFrame:
    """fold, train_rows, test_rows, MAE, RMSE, MAPE from fold predictions."""
    return predictions.groupBy("fold", "train_rows", "test_rows").agg(*error_metrics("actual", "predicted")).select(
        "fold", "train_rows", "test_rows", *METRICS
    )


def cv_metrics(
    features: DataFrame,
    forecaster: Forecaster = lag7_forecaster,
    k: int = 5,
    parallelism: int = 1,
) -> DataFrame:
    """Per-fold errors of ``forecaster`` on the test rows of each expanding-window fold."""
    return metrics_by_fold(backtest_predictions(features, forecaster, k, parallelism))


def cv_summary(metrics: DataFrame) -> DataFrame:
    """Unweighted mean and population standard deviation of each metric over folds."""
    aggs = []
    for m in METRICS:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_pop(m).alias(f"std_{m}")]
    return metrics.agg(*aggs)


def holdout_split(features: DataFrame, n_test: int = 90) -> tuple[DataFrame, DataFrame, int, int]:
    """First n - n_test rows by date for training, the last n_test for testing."""
    numbered, n = number_rows(features)
    if not 0 < n_test < n:
        raise ValueError(f"hold-out of {n_test} rows needs 0 < {n_test} < {n}")
    cut = n - n_test
    train = numbered.where(F.col("_i") < cut).drop("_i")
    test = numbered.where(F.col("_i") >= cut).drop("_i")
    return train, test, cut, n_test


def holdout_predictions(features: DataFrame, forecaster: Forecaster, n_test: int = 90) -> DataFrame:
    """date, actual, predicted for the last ``n_test`` days after fitting on the earlier ones."""
    train, test, _, _ = holdout_split(features, n_test)
    return forecaster(train, test).select("date", "actual", "predicted")


def holdout_metrics(features: DataFrame, n_test: int = 90, forecaster: Forecaster = lag7_forecaster) -> DataFrame:
    """train_rows, test_rows and the errors of ``forecaster`` on the last ``n_test`` days."""
    train, test, n_train, n_test = holdout_split(features, n_test)
    pred = forecaster(train, test)
    return pred.agg(*error_metrics("actual", "predicted")).select(
        F.lit(n_train).cast("long").alias("train_rows"), F.lit(n_test).cast("long").alias("test_rows"), *METRICS
    )


def comparison_rows(named: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Stack (model, scope, one-row metrics) into one table: model, scope, MAE, RMSE, MAPE."""
    parts = [df.select(F.lit(name).alias("model"), F.lit(scope).alias("scope"), *METRICS) for name, scope, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
