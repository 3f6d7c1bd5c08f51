"""Calendar arithmetic: integer date keys, calendar parts and boundary counts.

Date keys are computed arithmetically (``yyyymmdd``), never looked up, so
dates outside the calendar dimension still get a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# English month names, January first; independent of the session locale.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# English day names, Monday first (ISO weekday order).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: ColumnOrName) -> Column:
    """``year*10000 + month*100 + day`` of a date or timestamp as an int; NULL stays NULL."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: ColumnOrName) -> Column:
    """The date of a ``yyyymmdd`` key."""
    k = _col(c)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def month_text(c: ColumnOrName) -> Column:
    """``yyyy-MM`` text of a date or timestamp, independent of locale and zone."""
    d = F.to_date(_col(c))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def day_of_week(c: ColumnOrName, week_start: str = "monday") -> Column:
    """Weekday number 1..7 starting on Monday (default) or Sunday."""
    monday_based = F.weekday(_col(c)) + 1
    if week_start == "monday":
        return monday_based
    if week_start == "sunday":
        return (monday_based % 7) + 1
    raise ValueError(f"week_start must be 'monday' or 'sunday', not {week_start!r}")


def calendar_columns(c: ColumnOrName, week_start: str = "monday") -> list[Column]:
    """The calendar dimension's ten columns for a date column."""
    d = _col(c)
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    days = F.array(*[F.lit(x) for x in DAY_NAMES])
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.element_at(months, F.month(d)).alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        day_of_week(d, week_start).cast("smallint").alias("day_of_week"),
        F.element_at(days, F.weekday(d) + 1).alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed count of midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed count of hour boundaries crossed (10:59:59 to 11:00:00 is 1)."""
    s, e = _col(start), _col(end)
    return days_between(s, e) * 24 + F.hour(e) - F.hour(s)
