"""Exploration jobs: the fact table, its profiles and revenue roll-ups.

Each function takes the session and the folder of raw tables and returns a
DataFrame; jobs that write take an optional output folder, by default a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import facts, reports, series
from orderlens.plans.common import master, tables, write_table
from orderlens.runtime import cut_lineage, finish_run, output_dir


def master_table(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Build the item-level fact table from the raw tables and write it."""
    path = output_dir(spark, "master_table", out)
    return finish_run(write_table(master(spark, source_dir), path), path)


def fact_table_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which join or filter keeps raw orders and items out of the fact table, with their money."""
    return facts.fact_table_losses(tables(spark, source_dir))


def order_payments_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.order_payment_totals(tables(spark, source_dir)["order_payments"])


def product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return facts.product_categories(t["products"], t["category_translation"])


def purchase_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.purchase_time_parts(tables(spark, source_dir)["purchase_orders"])


def delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.delivery_days(tables(spark, source_dir)["purchase_orders"])


def master_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.master_overview(master(spark, source_dir))


def approx_master_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_master_overview(master(spark, source_dir))


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.missing_profile(master(spark, source_dir))


def _payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment of each fact row, checkpointed because several passes read it."""
    return cut_lineage(master(spark, source_dir).select("order_id", "order_item_id", "payment_value"))


def payment_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_describe(_payments(spark, source_dir))


def approx_payment_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_payment_quartiles(master(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue(master(spark, source_dir))


def peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.peak_month(master(spark, source_dir))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_revenue(master(spark, source_dir))


def weekday_hour_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_hour_revenue(master(spark, source_dir))


def weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 7 x 24 weekday-by-hour revenue view in millions; cells without sales are NULL."""
    return reports.weekday_hour_pivot(reports.weekday_hour_revenue(master(spark, source_dir)))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_categories(master(spark, source_dir))


def top_categories_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_categories_order_grain(master(spark, source_dir))


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_monthly_revenue(master(spark, source_dir))


def payment_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_histogram(_payments(spark, source_dir))


def payment_log_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_log_histogram(_payments(spark, source_dir))


def daily_revenue_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.daily_revenue_order_grain(master(spark, source_dir))


def exploration_report(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The exploration job end to end.

    Builds and writes the fact table, then from the written table writes the
    missing-value profile, payment description, monthly revenue and peak
    month, weekday and weekday-by-hour revenue, top categories and the two
    payment histograms, each under ``out/<name>``. Returns the overview row,
    which is also written.
    """
    root = output_dir(spark, "exploration_report", out)
    fact = write_table(master(spark, source_dir), f"{root}/master_table")
    hours = cut_lineage(reports.revenue_by_hour(fact))  # one scan serves the four roll-ups over time
    outputs = {
        "missing_profile": reports.missing_profile(fact),
        "payment_describe": reports.payment_describe(fact),
        "monthly_revenue": reports.monthly_revenue(hours),
        "peak_month": reports.peak_month(hours),
        "weekday_revenue": reports.weekday_revenue(hours),
        "weekday_hour_revenue": reports.weekday_hour_revenue(hours),
        "top_categories": reports.top_categories(fact),
        "payment_histogram": reports.payment_histogram(fact),
        "payment_log_histogram": reports.payment_log_histogram(fact),
    }
    for name, df in outputs.items():
        write_table(df, f"{root}/{name}")
    return finish_run(write_table(reports.master_overview(fact), f"{root}/master_overview"), root)
