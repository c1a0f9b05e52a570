"""Distributed ranking, exact quantiles, histograms and correlations.

``global_rank`` numbers rows 1..n in a total order without a single-task
window: rows are range-partitioned on the order columns (balanced by
sampling), sorted inside each partition, and given their position inside the
partition; the sorted data is checkpointed so that the per-partition counts
and the positions come from the same materialised rows, and a small table of
per-partition offsets (one row per partition, broadcast) turns positions into
global ranks.

Exact quantiles use that rank: only the two rows around each quantile
position reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.metrics import pearson
from orderlens.runtime import cut_lineage

_POS_BITS = 33


def global_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col`` (bigint, 1..n): the row's position in ascending ``order_cols`` order.

    Ties in ``order_cols`` are numbered in an unspecified but consistent order;
    give a unique last column to make ranks deterministic.
    """
    cols = list(order_cols)
    placed = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    placed = cut_lineage(placed)
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _POS_BITS)
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + local + 1).cast("long"))
        .drop("_pid", "_mono", "_off")
    )


def rank_within(df: DataFrame, groups: Sequence[str], order_cols: Sequence[str], rank_col: str, count_col: str) -> DataFrame:
    """Adds each row's position (1..n) within its group, and the group's n, to all rows at once.

    The rows are sorted once by group and order, so a group may be of any size. There
    must be few groups: one row for each is broadcast.
    """
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(count_col))
    earlier = F.sum(count_col).over(Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*groups, count_col, F.coalesce(earlier, F.lit(0)).alias("_before"))
    ranked = global_rank(df, [*groups, *order_cols], rank_col).join(F.broadcast(offsets), list(groups))
    return ranked.withColumn(rank_col, F.col(rank_col) - F.col("_before")).drop("_before")


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], spread_by: Sequence[str] = ()
) -> tuple[int, list[float | None]]:
    """Count of non-null ``col`` and its quantiles at ``probs``, linearly interpolated.

    Position ``q * (n - 1)`` counts from 0 over the sorted values; the result
    lies between the two values around it. Returns (n, quantiles); quantiles are
    None when n is 0. ``spread_by`` names columns that identify a row; their
    hash orders equal values, so a value shared by many rows is split across
    range partitions instead of landing in one sort task. It never changes the
    result, only the balance.
    """
    tie = F.xxhash64(*[F.col(c) for c in spread_by]) if spread_by else F.lit(0)
    x = df.select(F.col(col).cast("double").alias("x"), tie.alias("_tie")).where(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    ranked = global_rank(x, ["x", "_tie"], "_r")
    n = ranked.count()
    if n == 0:
        return 0, [None for _ in probs]
    wanted = {}
    for q in probs:
        pos = q * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        wanted[q] = (lo, hi, pos - lo)
    ranks = sorted({r + 1 for lo, hi, _ in wanted.values() for r in (lo, hi)})
    values = {r: v for r, v in ranked.where(F.col("_r").isin(ranks)).select("_r", "x").collect()}
    out = []
    for q in probs:
        lo, hi, frac = wanted[q]
        a, b = values[lo + 1], values[hi + 1]
        out.append(a + (b - a) * frac)
    return n, out


def bucket_expr(x: str, edges: Sequence[float | None]):
    """1 + the number of edges strictly below ``x``: equal values share a bucket."""
    terms = [F.when(F.col(x) > F.lit(e), 1).otherwise(0) for e in edges if e is not None]
    total = F.lit(1)
    for t in terms:
        total = total + t
    return total.cast("int")


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` from its minimum to its maximum.

    Columns: bin, lo, hi, n. Bins are [lo, hi) with the last one closed, empty
    bins are kept, and a constant column is widened by 0.5 on each side. Nulls
    are skipped, so the counts sum to the number of non-null values.
    """
    x = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo0, hi0 = x.agg(F.min("x"), F.max("x")).first()
    spark = df.sparkSession
    bin_ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo0 is None:
        return bin_ids.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("n"))
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    width = (hi0 - lo0) / bins

    def edge(b):
        return F.lit(lo0) + b.cast("double") * F.lit(width)

    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo0)) / F.lit(width)).cast("int"), F.lit(0)), F.lit(bins - 1))
    below = F.col("x") < edge(F.col("_g"))
    above = (F.col("x") >= edge(F.col("_g") + 1)) & (F.col("_g") < bins - 1)
    assigned = (
        x.withColumn("_g", guess)
        .withColumn("bin", F.when(below, F.col("_g") - 1).when(above, F.col("_g") + 1).otherwise(F.col("_g")))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        F.broadcast(bin_ids)
        .join(assigned, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lo"),
            edge(F.col("bin") + 1).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def correlations_with(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """One row per feature with its Pearson r against ``target`` (NULL when either is constant)."""
    row = df.agg(*[pearson(f, target).alias(f) for f in features])
    stacked = ", ".join(f"'{f}', `{f}`" for f in features)
    return row.selectExpr(f"stack({len(features)}, {stacked}) as (feature, r)")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower triangle of the Pearson matrix: (row_col, col_col, r) with col_col before row_col.

    Rows with a NULL in any of ``columns`` are skipped. The matrix comes from
    MLlib's distributed covariance (one pass, partial sums merged in a tree),
    so the work grows with the rows and the k x k result is small; a constant
    column gives NULL.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(columns)
    clean = df.select(*[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)]).dropna()
    vec = VectorAssembler(inputCols=[f"_c{i}" for i in range(len(cols))], outputCol="_v").transform(clean).select("_v")
    spark = df.sparkSession
    schema = "row_col string, col_col string, r double"
    if clean.limit(2).count() < 2:
        rows = [(cols[i], cols[j], None) for i in range(len(cols)) for j in range(i)]
        return spark.createDataFrame(rows, schema)
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    rows = []
    for i in range(len(cols)):
        for j in range(i):
            v = float(matrix[i][j])
            rows.append((cols[i], cols[j], None if math.isnan(v) else v))
    return spark.createDataFrame(rows, schema)


def autocorrelation(daily: DataFrame, max_lag: int = 60) -> DataFrame:
    """Autocorrelation of ``revenue`` in date order at lags 1..max_lag (only lags < n).

    acf(h) = sum_t (x_t - m)(x_{t+h} - m) / sum_t (x_t - m)^2 with the whole
    series' mean m; band95 and band99 are 1.959964 and 2.575829 over sqrt(n).
    The series is one row per day, so the window runs over a small table.
    """
    w = Window.orderBy("date")
    stats = daily.agg(F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("m")).first()
    n, m = stats["n"], stats["m"]
    lags = [h for h in range(1, max_lag + 1) if h < (n or 0)]
    spark = daily.sparkSession
    if not lags:
        return spark.createDataFrame([], "lag int, acf double, band95 double, band99 double")
    centred = daily.select((F.col("revenue") - F.lit(m)).alias("c"), "date")
    with_leads = centred.select("c", *[F.lead("c", h).over(w).alias(f"l{h}") for h in lags])
    sums = with_leads.agg(
        F.sum(F.col("c") * F.col("c")).alias("den"),
        *[F.sum(F.col("c") * F.col(f"l{h}")).alias(f"s{h}") for h in lags],
    )
    stacked = ", ".join(f"{h}, s{h}" for h in lags)
    return sums.selectExpr("den", f"stack({len(lags)}, {stacked}) as (lag, num)").select(
        F.col("lag").cast("int").alias("lag"),
        F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("acf"),
        F.lit(1.959964 / math.sqrt(n)).alias("band95"),
        F.lit(2.575829 / math.sqrt(n)).alias("band99"),
    )
