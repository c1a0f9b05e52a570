"""Structured Streaming maintenance of the fact table and its roll-ups.

Orders, items and payments arrive as three file streams. They are unioned
into one tagged stream so a single query, with a single checkpoint, sees every
micro-batch of all three; ``foreachBatch`` splits the batch by table and hands
it to ``fact_store.merge_batch`` under the micro-batch id. Spark records the
batch's offsets before running it and its commit after, and replays an
uncommitted batch with the same id and rows after a restart; the merge is
idempotent per batch id, so the written tables end with no lost or doubled
rows. No watermark is used: an order's items or payments may arrive weeks
before or after it, and late rows still update their own month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.tables import TABLE_SCHEMAS, ddl
from orderlens.streaming import fact_store

STREAMED = ("purchase_orders", "order_items", "order_payments")
TAG = "_table"


def _struct_type(table: str) -> str:
    return "struct<" + ", ".join(f"`{c}`: {t}" for c, t in TABLE_SCHEMAS[table]) + ">"


def tagged_stream(spark: SparkSession, sources: Mapping[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """One stream of all streamed tables: a table tag plus one struct column per table."""
    parts = []
    for table in STREAMED:
        raw = (
            spark.readStream.schema(ddl(table))
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(sources[table])
        )
        cols = [F.lit(table).alias(TAG)]
        for other in STREAMED:
            if other == table:
                cols.append(F.struct(*[F.col(f"`{c}`") for c, _ in TABLE_SCHEMAS[table]]).alias(other))
            else:
                cols.append(F.lit(None).cast(_struct_type(other)).alias(other))
        parts.append(raw.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Batches after which buyers and products with very many rows are looked for again.
HOT_KEY_BATCHES = 50


def merge_micro_batch(root: str, static: Mapping[str, DataFrame]):
    """The ``foreachBatch`` function: split a micro-batch by table and merge it."""
    hot_keys: dict = {}

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id % HOT_KEY_BATCHES == 0:
            hot_keys.clear()
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            tables = {t: batch.where(F.col(TAG) == t).select(f"{t}.*") for t in STREAMED}
            fact_store.merge_batch(spark, root, batch_id, tables, static, hot_keys)
        finally:
            batch.unpersist()

    return run


def start(
    spark: SparkSession,
    sources: Mapping[str, str],
    static: Mapping[str, DataFrame],
    root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the maintenance query writing under ``root``; its checkpoint is ``root/_checkpoint``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs continuously with the given ``processing_time`` trigger.
    Restarting with the same ``root`` resumes after the last committed batch.
    """
    writer = (
        tagged_stream(spark, sources, max_files_per_trigger)
        .writeStream.foreachBatch(merge_micro_batch(root, static))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
