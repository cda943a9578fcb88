"""Readers for the crash tables: parquet, ORC, JSON and header CSV."""
from crashlens.sources.tables import (
    CSV_READ_OPTIONS,
    CSV_TIMESTAMP_FORMAT,
    CrashTables,
    MissingColumnError,
    load_tables,
    read_one,
    read_raw,
    read_table,
    rejected_value_count,
    require_columns,
    table_paths,
    tables_in_folder,
    typed_by_name,
)

__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_TIMESTAMP_FORMAT",
    "CrashTables",
    "MissingColumnError",
    "load_tables",
    "read_one",
    "read_raw",
    "read_table",
    "rejected_value_count",
    "require_columns",
    "table_paths",
    "tables_in_folder",
    "typed_by_name",
]
