"""Where data comes from and goes to: raw feeds, CSV files and warehouse tables."""

from basketflow.sources.feeds import FEEDS, feed_schema, raw_table_name, read_feeds
from basketflow.sources.warehouse import Warehouse, checkpoint_dir, default_warehouse

__all__ = [
    "FEEDS",
    "feed_schema",
    "raw_table_name",
    "read_feeds",
    "Warehouse",
    "checkpoint_dir",
    "default_warehouse",
]
