"""Input tables: declared schemas, readers and column checks."""

from solvent.sources.schemas import BASE_COLUMNS, REQUIRED_COLUMNS, SCHEMAS
from solvent.sources.tables import (
    InputTables,
    MissingColumnsError,
    missing_columns,
    pick_column,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "BASE_COLUMNS",
    "REQUIRED_COLUMNS",
    "SCHEMAS",
    "InputTables",
    "MissingColumnsError",
    "missing_columns",
    "pick_column",
    "read_table",
    "require_columns",
    "table_path",
]
