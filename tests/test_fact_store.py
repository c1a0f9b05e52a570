"""Merges into the incrementally maintained fact table rebuild only months with new rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import facts
from orderlens.streaming import fact_store
from tests.fixtures import seven_orders

NOV, JAN = dt.date(2017, 11, 1), dt.date(2018, 1, 1)


def _same(got, want):
    return sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_rows_seen_before_rebuild_nothing(spark, tmp_path):
    tables, root = seven_orders(spark), str(tmp_path)
    assert fact_store.merge_batch(spark, root, 0, tables) == [NOV, JAN]
    assert fact_store.merge_batch(spark, root, 1, tables) == []
    moved = tables["customers"].where("customer_id = 'c2'").withColumn("customer_id", F.lit("c9"))
    assert fact_store.merge_batch(spark, root, 2, {"customers": moved}) == []
    assert _same(fact_store.fact_table(spark, root), facts.build_master(tables))


def test_late_rows_rebuild_their_month(spark, tmp_path):
    """The payment of January's order and one customer come after all else."""
    tables, root = seven_orders(spark), str(tmp_path)
    late, c3 = F.col("order_id") == "o7", F.col("customer_id") == "c3"
    first = tables | {"order_payments": tables["order_payments"].where(~late), "customers": tables["customers"].where(~c3)}
    fact_store.merge_batch(spark, root, 0, first)
    assert fact_store.merge_batch(spark, root, 1, {"order_payments": tables["order_payments"]}) == [JAN]
    assert fact_store.merge_batch(spark, root, 2, {"customers": tables["customers"]}) == [NOV]
    assert _same(fact_store.fact_table(spark, root), facts.build_master(tables))


def test_only_orders_with_new_rows_are_recomputed(spark, tmp_path, monkeypatch):
    """First comes a cancelled order, which makes no facts; o5 and a payment of o1 come last."""
    tables, root = seven_orders(spark), str(tmp_path)
    static = {t: tables.pop(t) for t in fact_store.DIMENSIONS}
    cancelled, o5 = F.col("order_id") == "o4", F.col("order_id") == "o5"
    last = {t: o5 for t in tables} | {"order_payments": F.expr("order_id = 'o1' AND payment_sequential = 2")}
    built, build = [], fact_store.build_master

    def spy(scoped, **kwargs):
        built.append({r[0] for r in scoped["purchase_orders"].select("order_id").collect()})
        return build(scoped, **kwargs)

    monkeypatch.setattr(fact_store, "build_master", spy)
    fact_store.merge_batch(spark, root, 0, {t: df.where(cancelled) for t, df in tables.items()}, static)
    fact_store.merge_batch(spark, root, 1, {t: df.where(~cancelled & ~last[t]) for t, df in tables.items()}, static)
    assert fact_store.merge_batch(spark, root, 2, {t: df.where(last[t]) for t, df in tables.items()}, static) == [NOV]
    assert built[2] == {"o1", "o5"}
    assert _same(fact_store.fact_table(spark, root), facts.build_master(tables | static))


def test_a_stopped_merge_counts_as_not_seen(spark, tmp_path, monkeypatch):
    """The rows of a merge that died come again under another id."""
    tables, root = seven_orders(spark), str(tmp_path)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(fact_store, "build_master", stop)
        with pytest.raises(RuntimeError):
            fact_store.merge_batch(spark, root, 0, tables)
    assert fact_store.merge_batch(spark, root, 1, tables) == [NOV, JAN]
    assert _same(fact_store.fact_table(spark, root), facts.build_master(tables))


def test_tables_without_repeats_are_not_searched_for_them(spark):
    tables = {name: df.distinct().localCheckpoint() for name, df in seven_orders(spark).items()}
    once, searched = facts.build_master(tables, repeats=False), facts.build_master(tables)
    assert _same(once, searched)
    steps = [df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") for df in (once, searched)]
    assert steps == [1, 4]  # payments per order, and a search in each of three tables


@pytest.mark.parametrize("most", [0, 10])
def test_few_repeats_are_dropped_exactly(spark, monkeypatch, most):
    monkeypatch.setattr(fact_store, "MOST_REPEATED", most)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), ("b", None)], "k string, v int")
    assert _same(fact_store._drop_few_repeats(rows), rows.distinct())
