"""Aggregate expressions for forecast errors and correlations.

All ratios use ``try_divide`` so that a zero denominator yields NULL instead of
an ANSI-mode error, and correlations of a constant column are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_EPS = 1e-8


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def error_metrics(actual: str | Column, predicted: str | Column, eps: float = MAPE_EPS) -> list[Column]:
    """MAE, RMSE and MAPE (percent, divisor actual + eps) as aggregate columns.

    The eps keeps the divisor from being zero: a zero-revenue day with a positive
    forecast contributes about forecast * 1e10 percent.
    """
    y = _c(actual).cast("double")
    p = _c(predicted).cast("double")
    err = y - p
    return [
        F.avg(F.abs(err)).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        (F.avg(F.abs(F.try_divide(err, y + F.lit(eps)))) * 100.0).alias("MAPE"),
    ]


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for a constant column."""
    x = _c(a).cast("double")
    y = _c(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xm = F.when(both, x)
    ym = F.when(both, y)
    denom = F.stddev_samp(xm) * F.stddev_samp(ym)
    return F.when(denom > 0, F.try_divide(F.covar_samp(xm, ym), denom))
