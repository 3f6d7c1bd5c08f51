"""Text-to-type parsers for the raw feeds.

Every parser validates the text with a pattern first and then uses
``try_cast``, so a malformed value becomes NULL instead of failing the job
(ANSI mode makes a plain ``cast`` throw). All work stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional surrounding spaces, optional sign, ASCII digits only.
INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Plain decimal text: optional surrounding spaces, sign, dot fraction, exponent.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# ISO date with an optional time of day and an optional fraction of a second.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Strip U+0020 spaces at both ends; an empty result becomes NULL.

    Tabs, carriage returns and inner spaces are kept, as is case.
    """
    trimmed = F.trim(_col(c), F.lit(" "))
    return F.nullif(trimmed, F.lit(""))


def try_int(c: ColumnOrName) -> Column:
    """Integer text within 32-bit range, else NULL (``1.5``, ``1,250``, ``12kg`` are NULL)."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c, F.lit(" ")).try_cast("int"))


def try_small_int(c: ColumnOrName, low: int = 0, high: int = 255) -> Column:
    """Integer text within ``low..high`` as a smallint, else NULL."""
    value = try_int(c)
    return F.when(value.between(low, high), value.cast("smallint"))


def try_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places.

    NULL when the text is not plain decimal notation or the rounded value
    does not fit ``decimal(precision, scale)``. Exponents such as ``1e2`` are
    accepted; locale forms such as ``12,90`` or ``R$ 45.00`` are not.
    """
    c = _col(c)
    return F.when(
        c.rlike(DECIMAL_PATTERN),
        F.trim(c, F.lit(" ")).try_cast(f"decimal({precision},{scale})"),
    )


def try_money(c: ColumnOrName) -> Column:
    """Money as ``decimal(18,2)``."""
    return try_decimal(c, 18, 2)


def _unrounded_timestamp(c: Column) -> Column:
    """The date and time of day without the fraction; the text is matched only once, because that takes most of the time."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def try_timestamp(c: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd HH:mm:ss[.f]`` (or a date alone) as a whole-second ``timestamp_ntz``.

    A fraction of half a second or more rounds up to the next second. The
    value must be a real calendar time (no Feb 30, no 24:00:00). The result
    is a wall-clock time with no zone, so the session time zone never
    changes it.
    """
    c = _col(c)
    whole_seconds = _unrounded_timestamp(c)
    # The pattern fixes where the first digit of the fraction stands.
    return F.when(F.substring(c, 21, 1) >= F.lit("5"), whole_seconds + F.expr("INTERVAL 1 SECOND")).otherwise(whole_seconds)


def try_date(c: ColumnOrName) -> Column:
    """The calendar date of an ISO date or date-time text, else NULL.

    The time of day is dropped without rounding; the whole text must still be
    a valid ISO date-time.
    """
    return _unrounded_timestamp(_col(c)).cast("date")
