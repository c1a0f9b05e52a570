"""Session-level helpers: where jobs write, and how lineage is cut.

Jobs write intermediate and output tables under the shared folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at storage every
executor can reach; it is read from the session and never replaced. Only a
local-mode session without the setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="orderlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for one run's output tables of job ``name``.

    The folder is ``<base>/run-<id>``, or under the shared folder when no base
    is given. Each run writes into its own new folder, so a rerun never removes
    or overwrites the tables of an earlier run, and a stopped run leaves only
    its own incomplete folder behind.
    """
    root = base.rstrip("/") if base else f"{shared_root(spark)}/orderlens/{name}"
    return f"{root}/run-{uuid.uuid4().hex}"


def finish_run(result: DataFrame, run_dir: str) -> DataFrame:
    """List ``run_dir`` beside it as a finished run, and return ``result``.

    Call it after a run's last table is committed; a stopped run is never listed.
    """
    base = run_dir.rpartition("/")[0]
    row = result.sparkSession.range(1).select(F.lit(run_dir).alias("run_dir"), F.current_timestamp().alias("finished_at"))
    row.coalesce(1).write.mode("append").parquet(f"{base}/finished-runs")
    return result


def latest_run(spark: SparkSession, base: str) -> str:
    """The folder of the last finished run that wrote under ``base``."""
    runs = spark.read.parquet(f"{base.rstrip('/')}/finished-runs")
    return runs.agg(F.max_by("run_dir", "finished_at")).first()[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed blocks.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
