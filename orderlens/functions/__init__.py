"""Column expressions shared by the operators."""

from orderlens.functions.calendar import (
    DAY_NAMES,
    FIXED_HOLIDAYS,
    calendar_columns,
    day_name,
    elapsed_days,
    holiday_calendar,
    holiday_flags_table,
    month_index,
    month_start,
    purchase_parts,
)
from orderlens.functions.metrics import MAPE_EPS, error_metrics, pearson

__all__ = [
    "DAY_NAMES",
    "FIXED_HOLIDAYS",
    "MAPE_EPS",
    "calendar_columns",
    "day_name",
    "elapsed_days",
    "error_metrics",
    "holiday_calendar",
    "holiday_flags_table",
    "month_index",
    "month_start",
    "pearson",
    "purchase_parts",
]
