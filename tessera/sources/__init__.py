"""Declared schemas, feed readers, table sinks and the model store."""

from tessera.sources.feeds import FEED_SCHEMAS, load_source, read_feed, resolve_column
from tessera.sources.sinks import read_table, write_table

__all__ = ["FEED_SCHEMAS", "load_source", "read_feed", "read_table", "resolve_column", "write_table"]
