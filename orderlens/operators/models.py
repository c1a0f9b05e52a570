"""MLlib forecasters for the daily revenue series.

Each ``*_forecaster`` returns a callable ``(train, test) -> (date, actual,
predicted)`` for ``orderlens.operators.evaluation``. Settings:

- ridge: features standardised with the training rows' mean and population
  standard deviation, penalty ``alpha * |w|^2`` on the standardised weights and
  an unpenalised intercept. MLlib's normal-equation solver scales its penalty by
  the label's standard deviation and the row count, so ``regParam`` is set to
  ``alpha * std_pop(y) / n`` on each training set, which gives that exact
  minimiser (a constant feature gets weight 0).
- random forest: 300 trees, depth 10, at least 5 rows per leaf, bootstrap
  samples, every feature a split candidate, seed 42.
- gradient boosting: 300 depth-4 trees on 80% subsamples, seed 42. MLlib fits
  each tree to twice the residual of the squared loss, so ``stepSize`` is half
  the learning rate to shrink each stage by the learning rate.

Training sets have one row per day, so they are small at any input scale;
they are cached in a few partitions to keep the per-iteration cost of the tree
learners low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.evaluation import Forecaster
from orderlens.operators.features import FEATURE_COLS, TARGET_COL
from orderlens.runtime import shared_root

VECTOR = "_features"
LABEL = "_label"

FOREST_PARAMS = dict(
    numTrees=300,
    maxDepth=10,
    minInstancesPerNode=5,
    featureSubsetStrategy="all",
    subsamplingRate=1.0,
    bootstrap=True,
    seed=42,
)
BOOSTING_PARAMS = dict(maxIter=300, maxDepth=4, learning_rate=0.05, subsamplingRate=0.8, seed=42)
RIDGE_ALPHA = 1.0


def assemble(df: DataFrame, features: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Adds the feature vector and the double label used by the learners."""
    cast = df.select("*", *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)])
    vec = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(features))], outputCol=VECTOR, handleInvalid="error")
    out = vec.transform(cast).withColumn(LABEL, F.col(TARGET_COL).cast("double"))
    return out.drop(*[f"_x{i}" for i in range(len(features))])


def _training_set(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """The assembled training rows, cached in the partitions they come in.

    Bootstrap samples depend on the partitions, so these are left alone. The
    feature matrix has one row per day and comes in one partition.
    """
    return assemble(train, features).select(VECTOR, LABEL).cache()


def _predict(model, test: DataFrame, features: Sequence[str]) -> DataFrame:
    scored = model.transform(assemble(test, features))
    return scored.select("date", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))


def ridge_estimator(train: DataFrame, alpha: float = RIDGE_ALPHA) -> LinearRegression:
    """LinearRegression whose objective equals standardised ridge with penalty ``alpha``."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(LABEL).alias("sy")).first()
    n, sy = stats["n"], stats["sy"] or 0.0
    reg = alpha * sy / n if n else 0.0
    return LinearRegression(
        featuresCol=VECTOR,
        labelCol=LABEL,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        solver="normal",
    )


def fit_ridge(train: DataFrame, features: Sequence[str] = FEATURE_COLS, alpha: float = RIDGE_ALPHA):
    data = _training_set(train, features)
    try:
        return ridge_estimator(data, alpha).fit(data)
    finally:
        data.unpersist()


def forest_estimator(**overrides) -> RandomForestRegressor:
    params = {**FOREST_PARAMS, **overrides}
    return RandomForestRegressor(featuresCol=VECTOR, labelCol=LABEL, maxMemoryInMB=1024, cacheNodeIds=True, **params)


def boosting_estimator(**overrides) -> GBTRegressor:
    """Boosted trees; MLlib gives the first tree weight 1, so the learning rate holds from the second on."""
    params = {**BOOSTING_PARAMS, **overrides}
    rate = params.pop("learning_rate")
    return GBTRegressor(
        featuresCol=VECTOR,
        labelCol=LABEL,
        lossType="squared",
        stepSize=rate / 2.0,
        maxMemoryInMB=1024,
        cacheNodeIds=False,
        checkpointInterval=10,
        **params,
    )


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURE_COLS, **overrides):
    data = _training_set(train, features)
    try:
        return forest_estimator(**overrides).fit(data)
    finally:
        data.unpersist()


def fit_boosting(train: DataFrame, features: Sequence[str] = FEATURE_COLS, **overrides):
    """Fit the boosted ensemble; every 10 stages the running predictions are
    checkpointed to the shared folder, which keeps the lineage of a 300-stage
    fit short enough to serialise and to recompute after an executor loss."""
    shared_root(train.sparkSession)
    data = _training_set(train, features)
    try:
        return boosting_estimator(**overrides).fit(data)
    finally:
        data.unpersist()


def ridge_forecaster(alpha: float = RIDGE_ALPHA, features: Sequence[str] = FEATURE_COLS) -> Forecaster:
    def run(train: DataFrame, test: DataFrame) -> DataFrame:
        return _predict(fit_ridge(train, features, alpha), test, features)

    return run


def forest_forecaster(features: Sequence[str] = FEATURE_COLS, **overrides) -> Forecaster:
    def run(train: DataFrame, test: DataFrame) -> DataFrame:
        return _predict(fit_forest(train, features, **overrides), test, features)

    return run


def boosting_forecaster(features: Sequence[str] = FEATURE_COLS, **overrides) -> Forecaster:
    def run(train: DataFrame, test: DataFrame) -> DataFrame:
        return _predict(fit_boosting(train, features, **overrides), test, features)

    return run


def feature_importance(model, spark: SparkSession, features: Sequence[str] = FEATURE_COLS, top: int = 15) -> DataFrame:
    """The ``top`` features by impurity importance: rank (1 highest, ties by name), feature, importance.

    MLlib normalises the importances of a tree ensemble to sum to 1. The table
    has one row per model input, so it is built on the driver.
    """
    values = model.featureImportances.toArray().tolist()
    rows = sorted(zip(features, [float(v) for v in values]), key=lambda fv: (-fv[1], fv[0]))[:top]
    return spark.createDataFrame(
        [(i + 1, f, v) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double"
    )


def in_sample_residuals(model, features_df: DataFrame, features: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """date, actual, predicted and residual (actual - predicted) of ``model`` on its own rows."""
    pred = _predict(model, features_df, features)
    return pred.select("date", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))
