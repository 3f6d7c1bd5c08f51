"""Reusable DataFrame operators: dedupe, exact global ranking, lookups and checks."""

from basketflow.operators.dedupe import content_order, dedupe, dedupe_losers
from basketflow.operators.ranking import with_global_row_number, with_ntiles, with_surrogate_key
from basketflow.operators.relational import bounded_broadcast, lookup, orphans, scalar, stack

__all__ = [
    "content_order",
    "dedupe",
    "dedupe_losers",
    "with_global_row_number",
    "with_ntiles",
    "with_surrogate_key",
    "bounded_broadcast",
    "lookup",
    "orphans",
    "scalar",
    "stack",
]
