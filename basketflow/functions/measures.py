"""Business measures and labels shared by the star schema and the reports."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Lower-cased order statuses that mean the order completed or was canceled.
COMPLETED_STATUSES = ["delivered"]
CANCELED_STATUSES = ["canceled", "unavailable"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_flags(status: ColumnOrName) -> tuple[Column, Column]:
    """``(is_completed, is_canceled)``; both false for a NULL status."""
    s = F.lower(_col(status))
    completed = F.coalesce(s.isin(COMPLETED_STATUSES), F.lit(False))
    canceled = F.coalesce(s.isin(CANCELED_STATUSES), F.lit(False))
    return completed, canceled


def sum_or_zero(*cols: ColumnOrName) -> Column:
    """Sum of the columns with NULL counted as 0 (never NULL)."""
    total = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places as ``decimal(18, scale)``.

    NULL when the denominator is NULL or not positive. Whole units of the last
    place are counted exactly, since decimal division would round a first time.
    """
    n, d = _col(numerator).cast("decimal(28,6)"), _col(denominator).cast("decimal(28,6)")
    units = F.call_function("div", F.abs(n) * (2 * 10**scale) + d, d * 2)
    signed = F.when(n < 0, -units).otherwise(units).cast("decimal(18,0)")
    return F.when(d > 0, (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(18,{scale})"))


def first_matching_label(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_today(c: ColumnOrName) -> Column:
    """True for rows dated today (the session's current date)."""
    return F.to_date(_col(c)) == F.current_date()
