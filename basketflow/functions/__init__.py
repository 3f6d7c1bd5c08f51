"""Column-level building blocks: text parsing, calendar arithmetic and measures."""

from basketflow.functions.parsing import (
    clean_text,
    try_date,
    try_decimal,
    try_int,
    try_money,
    try_small_int,
    try_timestamp,
)
from basketflow.functions.calendar import (
    calendar_columns,
    date_from_key,
    date_key,
    days_between,
    hours_between,
    month_text,
)
from basketflow.functions.measures import (
    first_matching_label,
    safe_ratio,
    status_flags,
    sum_or_zero,
)

__all__ = [
    "clean_text",
    "try_date",
    "try_decimal",
    "try_int",
    "try_money",
    "try_small_int",
    "try_timestamp",
    "calendar_columns",
    "date_from_key",
    "date_key",
    "days_between",
    "hours_between",
    "month_text",
    "first_matching_label",
    "safe_ratio",
    "status_flags",
    "sum_or_zero",
]
