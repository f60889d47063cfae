"""Readers for landed files and catalog tables."""

from ridelake.sinks.tables import read_table
from ridelake.sources.files import read_csv_declared, read_csv_inferred, read_parquet

__all__ = ["read_csv_declared", "read_csv_inferred", "read_parquet", "read_table"]
