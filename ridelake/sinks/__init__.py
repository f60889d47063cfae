"""Table sinks: create, replace and rename, and tables kept in parts per load and source."""

from ridelake.sinks.parts import PartedTable, UnknownLoadError
from ridelake.sinks.tables import (
    TableExistsError,
    TableMissingError,
    create_table,
    create_view,
    ensure_namespace,
    overwrite_table,
    read_table,
    rename_table,
    replace_table,
    table_exists,
    table_properties,
)

__all__ = [
    "PartedTable",
    "TableExistsError",
    "TableMissingError",
    "UnknownLoadError",
    "create_table",
    "create_view",
    "ensure_namespace",
    "overwrite_table",
    "read_table",
    "rename_table",
    "replace_table",
    "table_exists",
    "table_properties",
]
