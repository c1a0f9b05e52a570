"""Ingest job: read the raw tables by declared schema, validate, de-duplicate,
quarantine rows with missing keys, and write clean tables.

For each table: a missing declared column fails the job; rows that exactly
equal an earlier row (all columns, NULLs equal) are dropped; the remaining rows
that break a rule go to a quarantine table with the rule they broke; the rest
are written as the clean table. Text is kept as read. Each run writes into a
fresh run folder, so running the job again on the same input, or after a stop,
writes the same tables again without touching an earlier run's output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.facts import build_master
from orderlens.plans.common import tables, write_table
from orderlens.runtime import finish_run, latest_run, output_dir
from orderlens.sources.tables import read_tables

# Columns that must be present for a row to be usable, per table, in the order checked.
REQUIRED_VALUES: dict[str, tuple[str, ...]] = {
    "purchase_orders": ("order_id", "order_purchase_timestamp"),
    "order_items": ("order_id", "price"),
    "order_payments": ("order_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "category_translation": ("product_category_name",),
}


def broken_rule(table: str):
    """The first rule a row breaks (for example ``null order_id``), or NULL."""
    expr = F.lit(None).cast("string")
    for c in reversed(REQUIRED_VALUES[table]):
        expr = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(expr)
    return expr


def _write_counted(rows: DataFrame, path: str) -> tuple[int, int]:
    """Write each distinct row once; returns how many rows were read and how many written.

    Copies are counted while they are dropped, and the counts are summed up in the tasks
    that write, whose results Spark takes once even if a task is repeated.
    """
    counts = Observation()
    once = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    totals = F.sum("_copies").alias("read"), F.count(F.lit(1)).alias("written")
    once.observe(counts, *totals).drop("_copies").write.parquet(path)
    return counts.get["read"] or 0, counts.get["written"]


def ingest_table(df: DataFrame, table: str, out: str) -> DataFrame:
    """Clean one conformed table into ``out/clean`` and ``out/quarantine``, where other jobs can read it.

    Returns its one-row summary: table_name, rows_read, repeated, quarantined,
    rows_written. Rows with a missing key are rare, so the filter that picks them leaves
    little for the second write.
    """
    rule = broken_rule(table)
    read, written = _write_counted(df.where(rule.isNull()), f"{out}/clean/{table}.parquet")
    broken, quarantined = _write_counted(df.withColumn("rule", rule).where(F.col("rule").isNotNull()), f"{out}/quarantine/{table}.parquet")
    return df.sparkSession.createDataFrame(
        [(table, read + broken, read + broken - written - quarantined, quarantined, written)],
        "table_name string, rows_read bigint, repeated bigint, quarantined bigint, rows_written bigint",
    )


def _ingest(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    result = reduce(DataFrame.unionByName, [ingest_table(df, name, root) for name, df in raw.items()])
    return finish_run(write_table(result.coalesce(1), f"{root}/summary"), root)


def ingest_raw_tables(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Ingest all six raw tables of ``source_dir``; returns one summary row per table."""
    return _ingest(spark, tables(spark, source_dir), output_dir(spark, "ingest_raw_tables", out))


def csv_to_fact_table(
    spark: SparkSession, source_dir: str, out: str | None = None, null_values: Sequence[str] = ("", "NA"), line_breaks: bool = True
) -> DataFrame:
    """From the six raw CSV exports to the written fact table, by way of clean tables.

    Exports have a header and may hold their columns in any order. Fields that equal one of
    ``null_values`` are NULL; quoted fields may hold line breaks unless ``line_breaks`` is
    off, which lets several tasks share a large file. The clean tables stand under
    ``out/ingest``, and the fact table is built from the last ingest that finished there.
    """
    root = output_dir(spark, "csv_to_fact_table", out)
    raw = read_tables(spark, source_dir, "csv", null_values=null_values, options={"multiLine": str(line_breaks).lower()})
    base = out or root
    _ingest(spark, raw, output_dir(spark, "ingest", f"{base}/ingest"))
    clean = read_tables(spark, f"{latest_run(spark, f'{base}/ingest')}/clean")
    return finish_run(write_table(build_master(clean, repeats=False), f"{root}/master_table"), root)
