"""Marketplace order analytics on Spark.

The package turns six raw marketplace exports (orders, order items, payments,
products, customers and a category translation) into an item-level fact table,
and from it builds revenue roll-ups, a gap-free daily revenue series with model
features, customer RFM segments and cohort retention, and time-ordered forecast
backtests. Every operator takes and returns Spark DataFrames built from
``pyspark.sql.functions`` and MLlib, so Catalyst plans the work and the cluster
runs it.

Layout:

- ``orderlens.sources``: declared schemas, table readers, the ingest job.
- ``orderlens.functions``: column expressions (calendar parts, holidays,
  error metrics, guarded correlation).
- ``orderlens.operators``: DataFrame -> DataFrame operators (facts, series,
  features, reports, statistics, customers, evaluation, models).
- ``orderlens.plans``: end-to-end batch jobs that read, build and write.
- ``orderlens.streaming``: incremental maintenance of the fact table and its
  revenue roll-ups.
"""

__version__ = "0.1.0"
