"""An incrementally maintained fact table with revenue roll-ups.

Layout under ``root`` (all partitioned by purchase month, ``fact_month``):

- ``raw/purchase_orders/batch=<id>/fact_month=<m>``: orders as received;
- ``raw/order_items/...`` and ``raw/order_payments/...``: items and payments as
  received, filed under the purchase month of their order. Those whose order has
  not arrived yet wait without a month; each batch takes along all that still wait;
- ``raw/<dimension>/batch=<id>``: product, customer and translation rows;
- ``fact/fact_month=<m>``: the fact table;
- ``rollups/<name>/fact_month=<m>``: per-month partial roll-ups (daily,
  monthly and weekday-by-hour revenue with row counts).

- ``begun`` and ``merged``: the ids of the batches whose merge has begun, and has ended.

``merge_batch`` writes the batch's raw rows under its batch id, files each
incoming or waiting item and payment under its order's month (or lets it wait on),
and collects the months the batch can change: months that got orders, items or
payments which no merged batch had brought before, and months of orders reached
through new customer or product rows. Only those months are replaced, with
dynamic partition overwrite; their roll-up partitions are rebuilt from the new
fact rows. In these months only orders that the batch has rows of are recomputed, and the fact
rows of all others are kept. The months are recomputed whole, from all their raw rows, if
customers, products or translations came too, if a merge was stopped or is repeated,
or if very many orders came in parts. Every step is a deterministic function of the raw rows of batches
up to the current one, so replaying a batch after a stop, or applying the same
batch twice, leaves the same tables. Rows arriving late only touch their month.

Readers get a whole roll-up by summing the per-month partials, which hold at
most one row per day, month or weekday-hour cell of each month.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_start
from orderlens.operators.facts import DELIVERED, MASTER_COLUMNS, ORDER_COLUMNS, build_master, find_hot_keys
from orderlens.operators.series import fill_days
from orderlens.runtime import cut_lineage
from orderlens.sources.tables import TABLE_SCHEMAS, conform

PART = "fact_month"
DIMENSIONS = ("products", "customers", "category_translation")

#: Columns of the raw tables that the fact table is built from.
FACT_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchase_orders": ORDER_COLUMNS,
    "order_items": ("order_id", "order_item_id", "product_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_value"),
}
#: Most hashes of repeated rows, or of orders that came in parts, that are sent to every task, some 16 MB.
MOST_REPEATED = 1_000_000

ROLLUP_KEYS: dict[str, tuple[str, ...]] = {
    "daily": ("date",),
    "monthly": ("month",),
    "weekday_hour": ("dayofweek", "hour"),
}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder yet, or an empty one
            return None
        raise


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in TABLE_SCHEMAS[table]))


def _ids(spark: SparkSession, path: str) -> set:
    df = _read_parquet(spark, path)
    return {r[0] for r in df.distinct().collect()} if df is not None else set()


def _by_order(df: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """The rows of ``df`` whose order is (``left_semi``) or isn't (``left_anti``) among the hashes ``orders``."""
    return df.join(F.broadcast(orders), F.xxhash64("order_id") == F.col("_order"), how)


def _raw(
    spark: SparkSession, root: str, table: str, months: list | None = None, batch_id: int | None = None, late: DataFrame | None = None
) -> DataFrame | None:
    """Raw rows of ``table`` received so far, repeats included (optionally of ``months`` only).

    With ``late`` only the rows of batch ``batch_id``, and earlier rows of those orders.
    """
    df = _read_parquet(spark, f"{root}/raw/{table}")
    if df is None:
        return None
    if months is not None and PART in df.columns:
        df = df.where(F.col(PART).isin(months))
    if late is not None:
        now = F.col("batch") == batch_id
        df = df.where(now).unionByName(_by_order(df.where(~now), late, "left_semi"))
    return conform(df.drop("batch", PART), table)


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The current fact table, in the column order of the batch fact table."""
    df = _read_parquet(spark, f"{root}/fact")
    if df is None:
        raise FileNotFoundError(f"no fact table under {root}")
    return df.select(*MASTER_COLUMNS)


def _write_months(df: DataFrame, path: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    writer.partitionBy(PART).parquet(path)


def _months(df: DataFrame | None) -> set:
    return {r[0] for r in df.select(PART).distinct().collect() if r[0] is not None} if df is not None else set()


def _new_rows(spark: SparkSession, root: str, table: str, batch_id: int, by: str, months: set | None = None) -> DataFrame | None:
    """The values of ``by`` in raw rows of this batch that no other merged batch holds.

    Rows are told apart by 96 bits of hashes, so that whole rows need not be shuffled.
    """
    df = _read_parquet(spark, f"{root}/raw/{table}")
    if df is None:
        return None
    ended = _ids(spark, f"{root}/merged") - {batch_id}
    begun = {r[0] for r in df.select("batch").distinct().collect()}
    if months is not None:
        df = df.where(F.col(PART).isin(months))
    columns = [F.col(f"`{c}`") for c in df.columns if c not in ("batch", PART)]
    known = ~F.col("batch").isin(begun - ended)
    rows = df.where(known | (F.col("batch") == batch_id)).groupBy(by, F.xxhash64(*columns), F.hash(*columns))
    return rows.agg(F.max(known).alias("_known")).where(~F.col("_known")).select(by).distinct()


def _file(spark: SparkSession, root: str, batch_id: int, table: str, rows: DataFrame) -> set:
    """Write a batch's ``rows`` under their months; returns the months that got new rows."""
    path = f"{root}/raw/{table}/batch={batch_id}"
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(PART).parquet(path)
    months = _months(_read_parquet(spark, path))
    return _months(_new_rows(spark, root, table, batch_id, PART, months)) if months else months


def _waiting(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame | None:
    """The rows that still waited for their order after the latest batch before ``batch_id``."""
    df = _read_parquet(spark, f"{root}/raw/{table}")
    if df is None:
        return None
    prev = df.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
    if prev is None:
        return None
    return conform(df.where((F.col("batch") == prev) & F.col(PART).isNull()).drop("batch", PART), table)


def _file_linked(spark: SparkSession, root: str, batch_id: int, table: str, incoming: DataFrame | None, index: DataFrame) -> set:
    """File incoming and waiting rows of ``table`` under their order's month; the rest go on waiting.

    Returns the months that got new rows.
    """
    parts = [d for d in (incoming, _waiting(spark, root, table, batch_id)) if d is not None]
    if not parts:
        return set()
    rows = reduce(DataFrame.unionByName, parts).where(F.col("order_id").isNotNull())
    return _file(spark, root, batch_id, table, rows.join(index, "order_id", "left"))


def _late_orders(spark: SparkSession, root: str, batch_id: int, months: list) -> DataFrame | None:
    """Hashes of the orders that came before and of which this batch has rows too; None if very many.

    Items and payments wait for their order, so an order came before if its own row did.
    """
    parts = []
    for table in FACT_COLUMNS:
        df = _read_parquet(spark, f"{root}/raw/{table}")
        if df is not None:
            before = F.col("batch") != batch_id
            rows = df.where(F.col(PART).isin(months) & (~before | F.lit(table == "purchase_orders")))
            parts.append(rows.select(F.xxhash64("order_id").alias("_order"), before.alias("_before")))
    orders = reduce(DataFrame.unionByName, parts).groupBy("_order").agg(F.bool_or("_before").alias("_old"), F.bool_and("_before").alias("_only"))
    late = cut_lineage(orders.where("_old AND NOT _only").select("_order"))
    return late if late.count() <= MOST_REPEATED else None


def _drop_few_repeats(df: DataFrame) -> DataFrame:
    """One row of each group of equal rows of ``df``.

    Few raw rows come again, so only those whose hash occurs twice are shuffled whole.
    """
    marked = df.withColumn("_mark", F.xxhash64(*df.columns))
    again = cut_lineage(marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark"))
    if again.count() > MOST_REPEATED:
        return df.distinct()
    again = F.broadcast(again)
    repeated = marked.join(again, "_mark", "left_semi").distinct()
    return marked.join(again, "_mark", "left_anti").unionByName(repeated).drop("_mark")


def merge_batch(
    spark: SparkSession,
    root: str,
    batch_id: int,
    batch: Mapping[str, DataFrame],
    static: Mapping[str, DataFrame] | None = None,
    hot_keys: dict | None = None,
) -> list:
    """Merge one batch of raw rows into the store at ``root``; returns the months rewritten.

    ``batch`` maps table names to the batch's rows (any subset of the six raw
    tables). ``static`` supplies tables that never arrive in batches, such as
    fixed dimension tables of a stream. ``hot_keys`` carries the buyers and products with
    very many rows from one merge to the next: pass an empty dict to have them found.
    """
    static = dict(static or {})
    batch = {t: conform(df, t) for t, df in batch.items()}
    affected: set = set()
    begun = _ids(spark, f"{root}/begun")
    current = batch_id not in begun and begun == _ids(spark, f"{root}/merged")  # the fact table holds all earlier rows, and no others
    _note(spark, f"{root}/begun", batch_id)

    if "purchase_orders" in batch:
        dated = batch["purchase_orders"].withColumn(PART, month_start(F.to_date("order_purchase_timestamp")))
        affected |= _file(spark, root, batch_id, "purchase_orders", dated)
    for table in DIMENSIONS:
        if table in batch:
            batch[table].write.mode("overwrite").parquet(f"{root}/raw/{table}/batch={batch_id}")

    orders_raw = _read_parquet(spark, f"{root}/raw/purchase_orders")
    if orders_raw is not None:
        known = orders_raw.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.collect_set(PART).alias("_months"))
        index = known.select("order_id", F.explode("_months").alias(PART)).persist()
    else:
        index = spark.createDataFrame([], f"order_id string, {PART} date")
    for table in ("order_items", "order_payments"):
        affected |= _file_linked(spark, root, batch_id, table, batch.get(table), index)
    index.unpersist()

    dims = {}
    for table in DIMENSIONS:
        found = _raw(spark, root, table)
        if found is not None:
            found = found.distinct()
        if table in static:
            base = conform(static[table], table)
            found = base if found is None else base.unionByName(found).distinct()
        dims[table] = found if found is not None else _empty(spark, table)

    open_months = _months(orders_raw) - affected  # changed customers and products can reach no others
    if "customers" in batch and open_months:
        reached = orders_raw.join(_new_rows(spark, root, "customers", batch_id, "customer_id"), "customer_id", "left_semi")
        affected |= _months(reached)
    product_keys = []
    if "products" in batch and open_months:
        product_keys.append(_new_rows(spark, root, "products", batch_id, "product_id"))
    if "category_translation" in batch and open_months:
        names = _new_rows(spark, root, "category_translation", batch_id, "product_category_name")
        product_keys.append(dims["products"].join(names, "product_category_name", "left_semi").select("product_id"))
    items_raw = _read_parquet(spark, f"{root}/raw/order_items")
    if product_keys and items_raw is not None:
        keys = product_keys[0] if len(product_keys) == 1 else product_keys[0].unionByName(product_keys[1])
        sold = items_raw.select("product_id", PART).distinct()  # a best-seller has one row a month here
        affected |= _months(sold.join(keys, "product_id", "left_semi"))

    months = sorted(affected)
    if not months:
        _note(spark, f"{root}/merged", batch_id)
        return []
    facts = _read_parquet(spark, f"{root}/fact") if current and not set(DIMENSIONS) & set(batch) else None
    late = _late_orders(spark, root, batch_id, months) if facts is not None else None
    scoped = dict(dims)
    for table in ("purchase_orders", "order_items", "order_payments"):
        found = _raw(spark, root, table, months, batch_id, late)
        scoped[table] = found if found is not None else _empty(spark, table)
    scoped["purchase_orders"] = scoped["purchase_orders"].where(F.col("order_status") == DELIVERED)
    if hot_keys is None:
        hot_keys = {}
    if not hot_keys:
        hot_keys.update(find_hot_keys(scoped))
    once = scoped | {t: _drop_few_repeats(scoped[t].select(*columns)) for t, columns in FACT_COLUMNS.items()}
    fresh = build_master(once, hot_keys=hot_keys, repeats=False).withColumn(PART, month_start("date"))
    if late is not None:
        fresh = fresh.unionByName(_by_order(facts.where(F.col(PART).isin(months)), late, "left_anti"))
    _write_months(fresh, f"{root}/fact")
    written = _read_parquet(spark, f"{root}/fact")
    if written is not None:  # no order may be delivered and paid yet
        for name, partial in rollup_partials(written.where(F.col(PART).isin(months))).items():
            _write_months(partial, f"{root}/rollups/{name}")
    _note(spark, f"{root}/merged", batch_id)
    return months


def _note(spark: SparkSession, path: str, batch_id: int) -> None:
    """Add a batch's id to the list at ``path``."""
    spark.range(1).select(F.lit(batch_id).cast("long").alias("batch")).coalesce(1).write.mode("append").parquet(path)


def rollup_partials(fact: DataFrame) -> dict[str, DataFrame]:
    """Per-month partial sums and row counts of the revenue roll-ups."""
    rev = F.sum("payment_value").alias("revenue")
    rows = F.count(F.lit(1)).alias("rows")
    return {
        "daily": fact.groupBy(PART, "date").agg(rev, rows),
        "monthly": fact.groupBy(PART, month_start("date").alias("month")).agg(rev, rows),
        "weekday_hour": fact.groupBy(PART, "dayofweek", "hour").agg(rev, rows),
    }


def rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The whole roll-up ``name``: its keys, revenue (double) and rows, over all months."""
    keys = ROLLUP_KEYS[name]
    parts = spark.read.parquet(f"{root}/rollups/{name}")
    return (
        parts.groupBy(*keys)
        .agg(F.sum("revenue").alias("_rev"), F.sum("rows").alias("rows"))
        .where(F.col("rows") > 0)
        .select(*keys, F.col("_rev").cast("double").alias("revenue"), "rows")
    )


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled daily revenue from the first to the last day with fact rows."""
    return fill_days(rollup(spark, root, "daily").select("date", "revenue"))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rollup(spark, root, "monthly").select("month", "revenue")


def weekday_hour_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rollup(spark, root, "weekday_hour").select("dayofweek", "hour", "revenue")
