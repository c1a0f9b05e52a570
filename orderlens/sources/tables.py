"""Declared schemas of the six raw marketplace tables and their readers.

Columns are matched by name, never by position: a file may hold its columns in
any order and may carry extra columns, which are kept. A missing declared column
fails the read. Declared columns are cast to their declared type by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns and Spark SQL types of each raw table, in the exports' own order.
TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "purchase_orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ],
    "order_items": [
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "decimal(12,2)"),
        ("freight_value", "decimal(12,2)"),
    ],
    "order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(12,2)"),
    ],
    "products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "int"),
        ("product_description_length", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "bigint"),
    ],
    "customers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "category_translation": [
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ],
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Columns whose values identify a row: rows that agree on them are copies of each other.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "purchase_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "category_translation": ("product_category_name",),
}


class MissingColumnError(ValueError):
    """A raw table lacks a declared column."""


def ddl(table: str) -> str:
    """The declared schema of ``table`` as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in TABLE_SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check that ``df`` has every declared column of ``table`` and cast them by name.

    Declared columns come first in declared order, extra columns follow as read.
    """
    declared = TABLE_SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    missing = [c for c, _ in declared if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks required column(s) {missing}")
    names = {c.lower() for c, _ in declared}
    cols: list[Column] = [F.col(f"`{present[c.lower()]}`").cast(t).alias(c) for c, t in declared]
    cols += [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    null_values: Iterable[str] = ("",),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one raw table from ``path`` and conform it to its declared schema.

    CSV files are read as text with a header and converted by column name, so a
    reordered file is still read correctly; the tokens in ``null_values`` become
    NULL, and a malformed value becomes NULL instead of failing the read. Files
    are split across tasks; pass ``options={"multiLine": "true"}`` for files
    whose quoted fields contain line breaks (such files are read whole per task).
    """
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"')
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.csv(path)
        tokens = list(null_values)
        if tokens:
            raw = raw.select(
                *[
                    F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                    for c in raw.columns
                ]
            )
        declared = {c.lower(): t for c, t in TABLE_SCHEMAS[table]}
        present = {c.lower(): c for c in raw.columns}
        missing = [c for c in declared if c not in present]
        if missing:
            raise MissingColumnError(f"table {table!r} lacks required column(s) {missing}")
        raw = raw.select(
            *[
                F.expr(f"try_cast(`{c}` AS {declared[c.lower()]})").alias(c) if c.lower() in declared else F.col(f"`{c}`")
                for c in raw.columns
            ]
        )
        return conform(raw, table)
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return conform(reader.load(path), table)


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_tables(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    names: Iterable[str] = TABLE_NAMES,
    paths: Mapping[str, str] | None = None,
    null_values: Iterable[str] = ("",),
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read the raw tables named ``names`` from ``source_dir`` (``<table>.<fmt>``).

    ``paths`` overrides the location of individual tables; the last two are those of ``read_table``.
    """
    paths, tokens = dict(paths or {}), tuple(null_values)
    return {n: read_table(spark, paths.get(n, table_path(source_dir, n, fmt)), n, fmt, tokens, options) for n in names}
