"""Raw table schemas, readers and the ingest job."""

from orderlens.sources.tables import (
    ROW_KEYS,
    TABLE_NAMES,
    TABLE_SCHEMAS,
    MissingColumnError,
    conform,
    ddl,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "ROW_KEYS",
    "TABLE_NAMES",
    "TABLE_SCHEMAS",
    "MissingColumnError",
    "conform",
    "ddl",
    "read_table",
    "read_tables",
    "table_path",
]
