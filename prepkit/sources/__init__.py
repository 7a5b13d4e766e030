"""Declared schemas of the bank tables, readers and table writers."""

from prepkit.sources.tables import SCHEMAS, read_table, table_path
from prepkit.sources.sinks import write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table"]
