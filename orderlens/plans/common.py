"""Shared steps of the batch jobs: reading sources, building and writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.facts import build_master
from orderlens.operators.features import feature_matrix
from orderlens.operators.series import daily_series
from orderlens.runtime import cut_lineage
from orderlens.sources.tables import read_tables


#: Session setting that names the format of the raw tables: ``parquet`` (if unset) or ``csv``.
INPUT_FORMAT = "spark.orderlens.input.format"
#: Texts that mean NULL in CSV files, with commas between them, beside the empty field.
NULL_TOKENS = "spark.orderlens.input.nullTokens"
#: Whether quoted CSV fields may hold line breaks (``true``). Each file is then read by one task.
LINE_BREAKS = "spark.orderlens.input.lineBreaks"


def tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six raw tables of ``source_dir``, read as the session's settings say, in their declared schemas."""
    fmt = spark.conf.get(INPUT_FORMAT, "parquet")
    if fmt != "csv":
        return read_tables(spark, source_dir, fmt)
    tokens = ["", *(t for t in spark.conf.get(NULL_TOKENS, "").split(",") if t)]
    return read_tables(spark, source_dir, fmt, null_values=tokens, options={"multiLine": spark.conf.get(LINE_BREAKS, "false")})


def master(spark: SparkSession, source_dir: str, materialise: bool = False) -> DataFrame:
    """The fact table built from ``source_dir``; checkpointed when ``materialise``.

    Materialise when several jobs read the table, so the joins run once.
    """
    df = build_master(tables(spark, source_dir))
    return cut_lineage(df) if materialise else df


def daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_series(master(spark, source_dir))


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature matrix, checkpointed: model fits and fold splits read it many times."""
    return cut_lineage(feature_matrix(daily(spark, source_dir)))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Jobs write into a fresh run folder (``runtime.output_dir``), so the path
    never holds an earlier table; the file committer publishes files only when
    the job commits, so a stopped run leaves no table behind a success marker.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
