"""MLlib forecasters: ridge equals the closed form; tree ensembles learn a planted signal."""

import datetime as dt

import numpy as np
import pytest

from orderlens.operators import evaluation, models
from orderlens.operators.features import FEATURE_COLS


def _planted(spark, n=160, seed=7):
    """Seeded synthetic feature rows (made up for the test): revenue follows lag_7 plus noise."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, len(FEATURE_COLS)))
    X[:, FEATURE_COLS.index("is_holiday")] = 0.0
    y = 50.0 * X[:, 0] + rng.normal(scale=1.0, size=n) + 100.0
    start = dt.date(2020, 1, 1)
    rows = [(start + dt.timedelta(days=i), float(y[i]), *[float(v) for v in X[i]]) for i in range(n)]
    schema = "date date, revenue double, " + ", ".join(f"{c} double" for c in FEATURE_COLS)
    return spark.createDataFrame(rows, schema), X, y


def _ridge_closed_form(Xtr, ytr, Xte, alpha=1.0):
    mu, sd = Xtr.mean(0), Xtr.std(0)
    safe = np.where(sd > 0, sd, 1.0)
    Z = np.where(sd > 0, (Xtr - mu) / safe, 0.0)
    Zte = np.where(sd > 0, (Xte - mu) / safe, 0.0)
    w = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ (ytr - ytr.mean()))
    return ytr.mean() + Zte @ w


def test_ridge_matches_closed_form(spark):
    df, X, y = _planted(spark)
    pred = evaluation.holdout_predictions(df, models.ridge_forecaster(), 40).orderBy("date").toPandas()
    expected = _ridge_closed_form(X[:120], y[:120], X[120:])
    assert np.allclose(pred["predicted"].values, expected, rtol=1e-8, atol=1e-6)


@pytest.mark.parametrize("fit", [models.fit_forest, models.fit_boosting])
def test_tree_ensembles_find_planted_signal(spark, fit):
    df, X, y = _planted(spark)
    overrides = {"numTrees": 20} if fit is models.fit_forest else {"maxIter": 20}
    model = fit(df, **overrides)
    resid = models.in_sample_residuals(model, df).toPandas()
    assert np.mean(np.abs(resid["residual"])) < np.mean(np.abs(y - y.mean()))
    imp = models.feature_importance(model, spark, top=19).toPandas()
    assert imp.iloc[0]["feature"] == FEATURE_COLS[0]
    assert imp["importance"].sum() == pytest.approx(1.0)
    again = models.in_sample_residuals(fit(df, **overrides), df).toPandas()
    assert np.allclose(resid["predicted"].values, again["predicted"].values)


def test_backtest_folds_train_before_test(spark):
    df, _, _ = _planted(spark, n=60)
    preds = evaluation.backtest_predictions(df, models.ridge_forecaster(), k=5, parallelism=2).toPandas()
    assert sorted(preds["fold"].unique()) == [1, 2, 3, 4, 5]
    assert (preds.groupby("fold")["test_rows"].first() == 10).all()
    assert list(preds.groupby("fold")["train_rows"].first()) == [10, 20, 30, 40, 50]
