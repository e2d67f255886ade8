"""Typed reads and writes of the network tables and feeds."""

from .tables import NetworkTables, load_table, load_tables, read_stream, write_table

__all__ = ["NetworkTables", "load_table", "load_tables", "read_stream", "write_table"]
