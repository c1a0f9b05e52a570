"""Plan properties: no Python in the hot path, pushdown and pruning, order independence."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators import facts, features, series
from orderlens.plans import common


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_table_plan_stays_in_the_jvm(spark, data_dir):
    m = common.master(spark, f"{data_dir}/sf0.001")
    plan = _plan(m)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_status_filter_reaches_the_scan(spark, data_dir):
    m = common.master(spark, f"{data_dir}/sf0.001")
    text = m._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in text
    assert "seller_id" not in text


def test_results_ignore_input_partitioning(spark, data_dir):
    t = common.tables(spark, f"{data_dir}/sf0.01")
    shuffled = {k: v.repartition(5) for k, v in t.items()}
    a = series.daily_series(facts.build_master(t)).orderBy("date").collect()
    b = series.daily_series(facts.build_master(shuffled)).orderBy("date").collect()
    assert a == b


def test_gap_filling_keeps_the_total(spark, data_dir):
    m = common.master(spark, f"{data_dir}/sf0.01")
    total = m.agg(F.sum("payment_value")).first()[0]
    assert series.daily_series(m).agg(F.sum("revenue")).first()[0] == pytest.approx(float(total), rel=1e-12)


def test_keyed_features_equal_separate_runs(spark, data_dir):
    m = common.master(spark, f"{data_dir}/sf0.01").cache()
    keyed = features.feature_matrix(series.daily_series(m, ["customer_state"]), keys=["customer_state"])
    state = keyed.groupBy("customer_state").count().orderBy(F.desc("count")).first()[0]
    alone = features.feature_matrix(series.daily_series(m.where(F.col("customer_state") == state)))
    assert keyed.where(F.col("customer_state") == state).drop("customer_state").orderBy("date").collect() == alone.orderBy("date").collect()
