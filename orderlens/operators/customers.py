"""Customer analytics: RFM scores and segments, and monthly cohorts.

Customers are buyer accounts (``customer_id``). Per-customer measures come from
one partial-then-final aggregation, which stays balanced even when one account
holds a large share of the rows. Frequency ranks use the distributed global
rank, and quartile edges are exact interpolated quantiles (recency through
Spark's percentile aggregate, whose buffer is bounded by the days in the data;
money through the distributed rank), so nothing is collected per customer on
the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_index, month_start
from orderlens.operators.stats import bucket_expr, exact_quantiles, global_rank, rank_within
from orderlens.runtime import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)

RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_total")


def rfm_base(master: DataFrame) -> DataFrame:
    """recency (days from the last purchase day to the day after the overall last day),
    frequency (distinct orders) and monetary (item-grain payment sum) per customer.

    The per-customer table is checkpointed: the overall last day is read from it
    (one row per customer instead of one per item), and scores reuse it.
    """
    per_customer = cut_lineage(
        master.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("_last"),
            F.countDistinct("order_id").alias("frequency"),
            F.sum("payment_value").alias("_money"),
        )
    )
    latest = per_customer.agg(F.max("_last")).first()[0]
    snapshot = F.date_add(F.lit(latest), 1) if latest is not None else F.lit(None).cast("date")
    return per_customer.select(
        "customer_id",
        F.datediff(snapshot, F.col("_last")).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("_money").cast("double").alias("monetary"),
    )


def frequency_rank(rfm: DataFrame) -> DataFrame:
    """1-based position of each customer by frequency, then customer_id (byte order)."""
    return global_rank(rfm.select("customer_id", "frequency"), ["frequency", "customer_id"], "freq_rank")


def f_score(rank: str = "freq_rank", n: str = "_n"):
    """Quartile of a frequency rank r among n: max(1, (4(r - 1) + n - 2) div (n - 1)); 1 when n = 1."""
    return F.when(
        F.col(n) <= 1, F.lit(1)
    ).otherwise(F.greatest(F.lit(1), F.expr(f"(4 * ({rank} - 1) + {n} - 2) div ({n} - 1)"))).cast("int")


def _approx_quantiles(df: DataFrame, col: str, accuracy: int) -> list[float | None]:
    """Quartiles interpolated between the estimated values on both sides of their position."""
    x = F.col(col).cast("double")
    n = df.agg(F.count(x)).first()[0]
    if not n:
        return [None] * len(QUARTILES)
    places = [q * (n - 1) for q in QUARTILES]
    levels = [(min(int(p) + k, n - 1) + 0.5) / n for p in places for k in (0, 1)]
    values = df.agg(F.percentile_approx(x, levels, accuracy)).first()[0]
    return [a + (b - a) * (p - int(p)) for p, a, b in zip(places, values[::2], values[1::2], strict=True)]


def quartile_edges(rfm: DataFrame, approx_accuracy: int | None = None) -> dict[str, list[float | None]]:
    """Quartile edges of recency and monetary: exact, or from ``percentile_approx``."""
    if approx_accuracy:
        return {c: _approx_quantiles(rfm, c, approx_accuracy) for c in ("recency", "monetary")}
    # Recency is a whole number of days, so the exact percentile aggregate holds at
    # most one entry per day of the data span however many customers there are.
    # Monetary values are nearly all distinct, so they go through the distributed rank.
    recency = rfm.agg(F.percentile(F.col("recency").cast("double"), list(QUARTILES)).alias("q")).first()["q"]
    monetary = exact_quantiles(rfm, "monetary", QUARTILES, spread_by=["customer_id"])[1]
    return {"recency": list(recency) if recency else [None] * len(QUARTILES), "monetary": monetary}


def _scored(ranked: DataFrame, edges: Mapping[str, Sequence]) -> DataFrame:
    """Adds the three scores and their total to rows with a frequency rank among ``_n``."""
    r = (F.lit(5) - bucket_expr("recency", edges["recency"])).cast("int").alias("R_score")
    m = bucket_expr("monetary", edges["monetary"]).alias("M_score")
    scored = ranked.select("*", r, f_score().alias("F_score"), m)
    return scored.withColumn("RFM_total", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int"))


def rfm_scores(rfm: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """R, F and M scores (1-4) and their total per customer.

    R = 5 - bucket(recency) and M = bucket(monetary), where bucket counts the
    quartile edges strictly below the value; F is the quartile of the frequency
    rank, so ties are split by customer_id.
    """
    edges = quartile_edges(rfm, approx_accuracy)
    ranked = global_rank(rfm, ["frequency", "customer_id"], "freq_rank")
    scored = ranked.withColumn("_n", F.lit(rfm.count()).cast("long"))
    return _scored(scored, edges).select(*RFM_COLUMNS)


def segment_expr(r: str = "R_score", f: str = "F_score", m: str = "M_score"):
    """The first matching segment rule for R, F and M scores."""
    R, Fs, M = F.col(r), F.col(f), F.col(m)
    return (
        F.when((R >= 3) & (Fs >= 3) & (M >= 3), "Champions")
        .when((R >= 3) & (Fs >= 2), "Loyal")
        .when((R >= 3) & (Fs == 1), "Recent")
        .when((R <= 2) & (Fs >= 3), "At Risk")
        .when((R == 1) & (Fs == 1), "Lost")
        .otherwise("Needs Attention")
    )


def rfm_segments(master: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """RFM measures, scores and segment of every customer of the fact table."""
    scores = rfm_scores(rfm_base(master), approx_accuracy)
    return scores.select(*RFM_COLUMNS, segment_expr().alias("segment"))


def _each_month(rows: DataFrame, end: dt.date | None, keys: Sequence[str] = ()) -> DataFrame:
    """Each row of ``rows`` for its month and those up to its key's next row, or to ``end``."""
    following = F.add_months(F.lead("month").over(Window.partitionBy(*keys).orderBy("month")), -1)
    reach = rows.withColumn("_until", F.coalesce(following, F.lit(end).cast("date")))
    return reach.withColumn("month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))).drop("_until")


def monthly_rfm(master: DataFrame) -> DataFrame:
    """RFM measures of every customer as they stood at the end of each month.

    Columns: month (its first day), customer_id, recency, frequency, monetary (decimal).
    A customer appears from the month of the first purchase to the last month of the
    table, months without sales included. An order has one date, so its customer's
    distinct orders add up over months, and no month reads earlier rows again.
    """
    month = month_start("date").alias("month")
    active = master.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull()).groupBy("customer_id", month)
    active = cut_lineage(
        active.agg(F.max("date").alias("_last"), F.countDistinct("order_id").alias("_orders"), F.sum("payment_value").alias("_money"))
    )
    latest = active.groupBy("month").agg(F.max("_last").alias("_latest"))
    end = latest.agg(F.max("month")).first()[0]
    so_far = Window.partitionBy("customer_id").orderBy("month")
    measured = active.select(
        "customer_id",
        "month",
        F.max("_last").over(so_far).alias("_last"),
        F.sum("_orders").over(so_far).alias("frequency"),
        F.sum("_money").over(so_far).alias("monetary"),
    )
    held = _each_month(measured, end, ["customer_id"])
    months = _each_month(latest, end)  # a row per calendar month
    recency = F.datediff(F.date_add("_latest", 1), "_last").cast("int").alias("recency")
    return held.join(F.broadcast(months), "month").select("month", "customer_id", recency, "frequency", "monetary")


def monthly_segments(master: DataFrame) -> DataFrame:
    """``monthly_rfm`` with the scores and segment of ``rfm_segments`` within each month.

    Two distributed sorts rank the customers of all months at once. Quartile edges are one
    row per month.
    """
    rfm = cut_lineage(monthly_rfm(master))
    spent = rank_within(rfm.select("month", F.col("monetary").cast("double").alias("x"), F.xxhash64("customer_id").alias("_tie")), ["month"], ["x", "_tie"], "_r", "_n")
    around = []
    for i, q in enumerate(QUARTILES):
        place = F.lit(q) * (F.col("_n") - 1)
        for side, at in (("low", F.floor(place)), ("high", F.least(F.floor(place) + 1, F.col("_n") - 1))):
            around.append(F.max(F.when(F.col("_r") - 1 == at, F.col("x"))).alias(f"_{side}{i}"))
        around.append(F.max(place - F.floor(place)).alias(f"_part{i}"))
    money = [(F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_part{i}")).alias(f"_money{i}") for i in range(len(QUARTILES))]
    money_edges = spent.groupBy("month").agg(*around).select("month", *money)
    day_edges = rfm.groupBy("month").agg(F.percentile(F.col("recency").cast("double"), list(QUARTILES)).alias("_days"))
    ranked = rank_within(rfm, ["month"], ["frequency", "customer_id"], "freq_rank", "_n")
    placed = ranked.join(F.broadcast(money_edges), "month").join(F.broadcast(day_edges), "month").withColumn("monetary", F.col("monetary").cast("double"))
    places = range(len(QUARTILES))
    edges = {"recency": [F.col("_days")[i] for i in places], "monetary": [F.col(f"_money{i}") for i in places]}
    return _scored(placed, edges).select("month", *RFM_COLUMNS, segment_expr().alias("segment"))


def segment_migration(monthly: DataFrame) -> DataFrame:
    """Customers and their spend by month and movement between segments, from ``monthly_segments``.

    ``from_segment`` is the segment a month earlier, NULL for customers who are new.
    """
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = monthly.select("month", before.alias("from_segment"), F.col("segment").alias("to_segment"), "monetary")
    return moves.groupBy("month", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double").alias("monetary"),
    )


def segment_outcomes(master: DataFrame, days: int = 90) -> DataFrame:
    """What the customers of each segment bought in the last ``days`` days, scored by what was known before.

    Customers who first bought in those days have no segment. ``master`` is read several times.
    """
    latest = master.agg(F.max("date")).first()[0]
    cut = F.date_sub(F.lit(latest).cast("date"), days)
    scored = rfm_segments(master.where(F.col("date") <= cut)).select("customer_id", "segment", F.col("monetary").cast("decimal(38,2)").alias("_past"))
    later = master.where((F.col("date") > cut) & F.col("customer_id").isNotNull()).groupBy("customer_id")
    bought = later.agg(F.countDistinct("order_id").alias("_orders"), F.sum("payment_value").alias("_spent"))
    return scored.join(bought, "customer_id", "full").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_past").cast("double"), F.lit(0.0)).alias("past_monetary"),
        F.count("_orders").alias("buyers"),
        (F.count("_orders") * 100.0 / F.count(F.lit(1))).cast("double").alias("buyers_pct"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("later_orders"),
        F.coalesce(F.sum("_spent").cast("double"), F.lit(0.0)).alias("later_revenue"),
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment; rank 1 the largest, ties by segment name."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.orderBy(F.desc("customers"), F.asc("segment"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "segment", "customers")


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Total monetary value per segment; rank 1 the smallest, ties by segment name."""
    totals = segments.groupBy("segment").agg(F.sum(F.col("monetary").cast("decimal(38,2)")).alias("_m"))
    w = Window.orderBy(F.asc("_m"), F.asc("segment"))
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "segment", F.col("_m").cast("double").alias("monetary"))


def segment_points(segments: DataFrame) -> DataFrame:
    """Recency and monetary value of each customer with its segment (the scatter table)."""
    return segments.select("customer_id", "segment", "recency", "monetary")


def segments_by_state(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and monetary value per (customer_state, segment); NULL state is its own group."""
    states = customers.select("customer_id", "customer_state")
    joined = segments.select("customer_id", "segment", "monetary").join(states, "customer_id", "left")
    return joined.groupBy("customer_state", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double").alias("monetary"),
    )


def customer_months(master: DataFrame) -> DataFrame:
    """One row per (customer, active month) with the customer's cohort month.

    Each customer's set of active months is gathered in one aggregation; the
    set is bounded by the number of months in the data and merges map-side, so
    a customer with very many rows costs no more than one with few.
    """
    sets = (
        master.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("date")).alias("_months"))
    )
    return sets.select(
        "customer_id", F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("active_month")
    )


def cohort_counts(master: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort_month, cohort_index); index 0 is the cohort size."""
    cm = customer_months(master)
    idx = (month_index("active_month") - month_index("cohort_month")).cast("int")
    return cm.groupBy("cohort_month", idx.alias("cohort_index")).agg(F.count(F.lit(1)).alias("customers"))


def approx_cohort_counts(master: DataFrame) -> DataFrame:
    """As ``cohort_counts``.

    Gathering each customer's months already leaves one row per customer in a
    cell, so that an exact count costs no more than an estimate.
    """
    return cohort_counts(master)


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Adds ``retention`` = 100 * customers / the cohort's index-0 customers.

    The counts table has one row per cohort and offset, so the per-cohort window
    is small.
    """
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "cohort_index",
        "customers",
        F.try_divide(F.col("customers") * 100.0, size).alias("retention"),
    )


def retention_matrix(retention: DataFrame) -> DataFrame:
    """The pivoted view: one row per cohort month, one column per observed offset; gaps are NULL."""
    offsets = [r[0] for r in retention.select("cohort_index").distinct().orderBy("cohort_index").collect()]
    return retention.groupBy("cohort_month").pivot("cohort_index", offsets).agg(F.first("retention")).orderBy("cohort_month")
