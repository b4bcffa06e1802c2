"""Readers and writers: Parquet tables with file position, text lines, archive members, table sinks."""

from quarry.sources.tables import POSITION_COLUMNS, read_table, table_path

__all__ = ["POSITION_COLUMNS", "read_table", "table_path"]
