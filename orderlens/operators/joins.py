"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the fact rows makes one task do a third of the work. A key is hot
when it holds more than one task's fair share, ``1 / buckets`` of the rows.

``hot_key_buckets`` finds hot keys in two cheap passes over the key column:
Spark's frequent-items sketch proposes candidates (every key above the share
is among them; at most ``buckets`` candidates, memory bounded the same way),
then one aggregation counts them exactly (and all other rows as one group,
which gives the total), dropping false candidates. Each hot key gets
``ceil(count * buckets / total)`` salt buckets, so its rows are split into
pieces no larger than a fair share.

``salted_join`` adds a salt to each fact row of a hot key (a hash of columns
that identify the row, so a recomputed task sees the same split) and repeats
the matching dimension rows once per salt bucket; other keys keep salt 0. The
per-key bucket table has at most ``buckets`` rows and is broadcast, and the
repeated dimension rows number at most about twice ``buckets`` per distinct
dimension row of a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlens.runtime import shuffle_partitions

SALT = "_salt"
NB = "_buckets"
#: Least share of rows that the frequent-items sketch can be asked for. With more
#: buckets than its inverse, keys between the fair share and this one stay whole.
MIN_SUPPORT = 1e-4


def hot_key_buckets(df: DataFrame, key: str, buckets: int | None = None) -> dict:
    """Hot keys of ``df[key]`` mapped to the number of salt buckets each needs."""
    n = int(buckets or shuffle_partitions(df.sparkSession))
    if n <= 1:
        return {}
    keys = df.select(key).where(F.col(key).isNotNull())
    row = keys.freqItems([key], max(1.0 / n, MIN_SUPPORT)).first()
    candidates = [k for k in (row[0] if row else []) if k is not None]
    if not candidates:
        return {}
    # One aggregation counts each candidate and, under a NULL group, all other rows.
    grouped = keys.groupBy(F.when(F.col(key).isin(candidates), F.col(key)).alias("_k")).count().collect()
    total = sum(c for _, c in grouped)
    share = total / n
    return {k: min(n, math.ceil(c / share)) for k, c in grouped if k is not None and c > share}


def _bucket_table(df: DataFrame, key: str, hot: Mapping) -> DataFrame:
    key_type = df.schema[key].dataType
    schema = StructType([StructField(key, key_type, False), StructField(NB, IntegerType(), False)])
    return F.broadcast(df.sparkSession.createDataFrame([(k, int(b)) for k, b in hot.items()], schema))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Mapping | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` with hot keys split over salt buckets.

    ``hot`` maps hot keys to their bucket counts (see ``hot_key_buckets``);
    with none the join is a plain join. ``spread_by`` names fact columns whose
    hash picks a hot row's bucket.
    """
    if not hot:
        return fact.join(dim, key, how)
    table = _bucket_table(fact, key, hot)
    salted_fact = (
        fact.join(table, key, "left")
        .withColumn(
            SALT,
            F.when(F.col(NB).isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col(NB)))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop(NB)
    )
    salted_dim = (
        dim.join(table, key, "left")
        .withColumn(
            SALT,
            F.explode(F.when(F.col(NB).isNotNull(), F.sequence(F.lit(0), F.col(NB) - 1)).otherwise(F.array(F.lit(0)))),
        )
        .drop(NB)
    )
    return salted_fact.join(salted_dim, [key, SALT], how).drop(SALT)
