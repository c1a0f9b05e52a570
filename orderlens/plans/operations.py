"""Jobs that write reports for finance, marketplace management and logistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import operations
from orderlens.plans.common import master, tables, write_table
from orderlens.runtime import finish_run, output_dir


def payment_reconciliation(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """List every order that was paid more or less than its items cost, for finance."""
    path = output_dir(spark, "payment_reconciliation", out)
    return finish_run(write_table(operations.payment_reconciliation(tables(spark, source_dir)), path), path)


def seller_scorecard(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Sales and punctuality of every seller, for managing the marketplace."""
    path = output_dir(spark, "seller_scorecard", out)
    return finish_run(write_table(operations.seller_scorecard(tables(spark, source_dir)), path), path)


def delivery_performance(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Where and when orders arrive later than promised."""
    path = output_dir(spark, "delivery_performance", out)
    return finish_run(write_table(operations.delivery_performance(tables(spark, source_dir)), path), path)


def products_bought_together(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Products that are bought in one order more often than by chance, for promotions and bundles."""
    path = output_dir(spark, "products_bought_together", out)
    return finish_run(write_table(operations.products_bought_together(master(spark, source_dir)), path), path)
