"""Readers and writers: Parquet tables, delimited and JSON files, staging loads."""

from meridian.sources.tables import read_if_there, read_table, table_path

__all__ = ["read_if_there", "read_table", "table_path"]
