"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlens.runtime import output_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and read it back.

    Later steps then read the same rows however often they run, also after an
    executor is lost.
    """
    path = output_dir(df.sparkSession, f"text/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, rows: int = 1000, size: str = "512k") -> None:
    """Send at most ``rows`` texts and about ``size`` bytes at a time to Python, unless the session has its own limits.

    Spark's defaults of 10,000 rows and 64 MB suit numbers; as many texts, with what
    is computed from them, take a good part of an executor's memory on both sides.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting) == "67108864b":  # Spark's default
        spark.conf.set(setting, size)


def fresh_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def numbered(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` with a never-null bigint that tells its rows apart, and that column's name.

    A unique whole-number id is used as it is. With null or repeated ids the rows
    are numbered and written once, so that every later read sees the same numbers.
    """
    name = fresh_name(docs.columns, "_row")
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        rows, ids = docs.select(id_col).agg(F.count(F.lit(1)), F.countDistinct(id_col)).first()
        if rows == ids:
            return docs.withColumn(name, F.col(id_col).cast("long")), name
    return materialise(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
