"""Queries without a fixed output: approximate statistics within their stated
error of the exact values, and model outputs obeying their laws."""

import math

import numpy as np
import pytest

from orderlens.operators.features import FEATURE_COLS
from orderlens.plans import customer_jobs, exploration, forecasting
from orderlens.plans.sql import prelude
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


def _exact(source, body):
    return duckdb_rows(source, prelude() + body)[1]


def test_approx_master_overview_within_five_percent(spark, source):
    got = exploration.approx_master_overview(spark, source).first()
    rows, first, last, orders, custs, cats = _exact(
        source,
        "SELECT count(*), min(date), max(date), count(DISTINCT order_id), count(DISTINCT customer_id), "
        "count(DISTINCT category_en) FROM master",
    )[0]
    assert (got.rows, got.first_date, got.last_date) == (rows, first, last)
    for est, exact in ((got.orders, orders), (got.customers, custs), (got.categories, cats)):
        assert abs(est - exact) <= 0.05 * exact


def test_approx_payment_quartiles_rank_error(spark, source):
    got = exploration.approx_payment_quartiles(spark, source).first()
    values = sorted(float(r[0]) for r in _exact(source, "SELECT payment_value FROM master WHERE payment_value IS NOT NULL"))
    n = len(values)
    assert got.n == n and got.min == values[0] and got.max == values[-1]
    for q, v in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
        assert v in values
        le = sum(1 for x in values if x <= v)
        ge = sum(1 for x in values if x >= v)
        assert le >= (q - 0.01) * n and ge >= (1 - q - 0.01) * n


def test_approx_cohort_counts_within_error(spark, source):
    got = {(r.cohort_month, r.cohort_index): r.customers for r in customer_jobs.approx_cohort_counts(spark, source).collect()}
    exact = {(m, i): c for m, i, c in _exact(source, "SELECT cohort_month, cohort_index, customers FROM cohorts")}
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert got[k] == c if c < 100 else abs(got[k] - c) <= 0.05 * c


def test_approx_rfm_scores_follow_shared_edges(spark, source):
    got = customer_jobs.approx_rfm_scores(spark, source).toPandas()
    exact = {r[0]: r for r in _exact(source, "SELECT customer_id, recency, frequency, monetary, F_score FROM rfm_s")}
    assert len(got) == len(exact)
    for col, score, flip in (("recency", "R_score", True), ("monetary", "M_score", False)):
        vals = np.sort(np.array([float(r[1 if col == "recency" else 3]) for r in exact.values()]))
        for b in (1, 2, 3):
            bucket = 5 - got[score] if flip else got[score]
            below = got.loc[bucket <= b, col].max()
            above = got.loc[bucket > b, col].min()
            lo = np.quantile(vals, 0.25 * b - 0.01)
            hi = np.quantile(vals, 0.25 * b + 0.01)
            edge_lo = max(lo, below if not math.isnan(below) else lo)
            edge_hi = min(hi, above if not math.isnan(above) else hi)
            assert edge_lo <= edge_hi + 1e-9
    for r in got.itertuples():
        e = exact[r.customer_id]
        assert (r.recency, r.frequency, r.F_score) == (e[1], e[2], e[4])
        assert r.monetary == pytest.approx(e[3])


def test_forest_backtest_laws(spark, source):
    rows = forecasting.random_forest_cv(spark, source).orderBy("fold").collect()
    assert [r.fold for r in rows] == [1, 2, 3, 4, 5]
    for r in rows:
        assert all(math.isfinite(v) for v in (r.MAE, r.RMSE, r.MAPE)) and 0 <= r.MAE <= r.RMSE
    again = forecasting.random_forest_cv(spark, source).orderBy("fold").collect()
    assert [r.MAE for r in rows] == [r.MAE for r in again]


def test_holdout_predictions_stay_in_training_range(spark, source):
    pred = forecasting.holdout_predictions(spark, source).toPandas()
    fm = forecasting.features(spark, source).orderBy("date").toPandas()
    train = fm.iloc[: len(fm) - 90]
    assert len(pred) == 90 and set(pred["date"]) == set(fm.iloc[-90:]["date"])
    assert pred["predicted"].between(train["revenue"].min() - 1e-6, train["revenue"].max() + 1e-6).all()


def test_importance_and_residual_laws(spark, source):
    imp = forecasting.feature_importance(spark, source).toPandas()
    assert list(imp["rank"]) == list(range(1, 16))
    assert imp["feature"].is_unique and set(imp["feature"]) <= set(FEATURE_COLS)
    assert (imp["importance"] >= 0).all() and imp["importance"].is_monotonic_decreasing and imp["importance"].sum() <= 1 + 1e-9
    res = forecasting.residuals(spark, source).toPandas()
    assert np.allclose(res["residual"], res["actual"] - res["predicted"])
    hist = forecasting.residual_histogram(spark, source).toPandas()
    assert len(hist) == 50 and hist["n"].sum() == len(res)


def test_model_comparison_laws(spark, source):
    rows = {r.model: r for r in forecasting.model_comparison(spark, source).collect()}
    assert set(rows) == {"baseline_lag7", "ridge", "random_forest", "gradient_boosting"}
    assert rows["baseline_lag7"].scope == "all_rows"
    for name in ("ridge", "random_forest", "gradient_boosting"):
        r = rows[name]
        assert r.scope == "test_folds"
        assert all(math.isfinite(v) for v in (r.MAE, r.RMSE, r.MAPE)) and 0 <= r.MAE <= r.RMSE
    base = forecasting.baseline_metrics(spark, source).first()
    assert rows["baseline_lag7"].MAE == pytest.approx(base.MAE)


def test_ridge_cv_matches_closed_form_per_fold(spark, source):
    fm = forecasting.features(spark, source).orderBy("date").toPandas()
    X = fm[list(FEATURE_COLS)].astype(float).values
    y = fm["revenue"].values
    n = len(fm)
    size = n // 6
    got = {r.fold: r for r in forecasting.ridge_cv(spark, source).collect()}
    for f in range(1, 6):
        s, e = n - (6 - f) * size, n - (5 - f) * size
        mu, sd = X[:s].mean(0), X[:s].std(0)
        safe = np.where(sd > 0, sd, 1.0)
        Z = np.where(sd > 0, (X[:s] - mu) / safe, 0.0)
        Zt = np.where(sd > 0, (X[s:e] - mu) / safe, 0.0)
        w = np.linalg.solve(Z.T @ Z + np.eye(Z.shape[1]), Z.T @ (y[:s] - y[:s].mean()))
        err = y[s:e] - (y[:s].mean() + Zt @ w)
        assert (got[f].train_rows, got[f].test_rows) == (s, e - s)
        assert got[f].MAE == pytest.approx(np.mean(np.abs(err)), rel=1e-8)
        assert got[f].RMSE == pytest.approx(np.sqrt(np.mean(err**2)), rel=1e-8)


def test_pivot_views_match_long_tables(spark, source):
    heat = exploration.weekday_hour_heatmap(spark, source).toPandas().set_index("dayofweek")
    cells = exploration.weekday_hour_revenue(spark, source).toPandas()
    assert len(heat.columns) == 24 and heat.notna().sum().sum() == len(cells)
    for r in cells.itertuples():
        assert heat.loc[r.dayofweek, str(r.hour)] == pytest.approx(r.revenue_millions)
    matrix = customer_jobs.cohort_retention_matrix(spark, source).toPandas().set_index("cohort_month")
    long = customer_jobs.cohort_retention(spark, source).toPandas()
    assert matrix.notna().sum().sum() == len(long)
    for r in long.itertuples():
        assert matrix.loc[r.cohort_month, str(r.cohort_index)] == pytest.approx(r.retention)
