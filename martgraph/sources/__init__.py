"""Sources: declared schemas and typed readers for the raw feeds and the catalog export."""

from martgraph.sources.tables import Feeds, read_feed, table_path

__all__ = ["Feeds", "read_feed", "table_path"]
