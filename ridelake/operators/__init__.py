"""Generic ``DataFrame -> DataFrame`` steps."""

from ridelake.operators.columns import (
    MissingColumnsError,
    column_presence,
    derive_columns,
    missing_columns,
    rename_columns,
    require_columns,
    select_columns,
)
from ridelake.operators.rows import (
    exclude_timestamp,
    first_failing,
    keep_latest,
    preview_rows,
    union_all,
)

__all__ = [
    "MissingColumnsError",
    "column_presence",
    "derive_columns",
    "exclude_timestamp",
    "first_failing",
    "keep_latest",
    "missing_columns",
    "preview_rows",
    "rename_columns",
    "require_columns",
    "select_columns",
    "union_all",
]
