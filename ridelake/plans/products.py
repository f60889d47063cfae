"""The product catalog job: promote a test table, then store a filtered copy.

The bronze table ``products_test`` is renamed to ``products`` first; then the
rows whose modification stamp is the legacy load time (or missing) are
filtered out and stored as silver ``products_transform``, replaced whole.
Rerunning finds ``products`` already promoted and leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.rows import exclude_timestamp
from ridelake.sinks.tables import TableExistsError, read_table, rename_table, replace_table, table_exists

# The legacy bulk-load stamp that marks catalog rows never really modified.
LEGACY_LOAD_STAMP = "2005-07-01 00:00:00"


def promote_products(spark: SparkSession, bronze: str, staged: str = "products_test", name: str = "products") -> str:
    """Rename ``bronze.staged`` to ``bronze.name`` unless already promoted."""
    source, target = f"{bronze}.{staged}", f"{bronze}.{name}"
    if table_exists(spark, source):
        if table_exists(spark, target):
            raise TableExistsError(f"both {source} and {target} exist; refusing to choose one")
        rename_table(spark, source, target)
    return target


def silver_products(
    spark: SparkSession,
    bronze: str,
    silver: str,
    stamp_column: str = "modified_date",
    stamp: str = LEGACY_LOAD_STAMP,
    table_format: str = "parquet",
) -> DataFrame:
    """Promote the bronze products table, then replace silver ``products_transform``."""
    products = promote_products(spark, bronze)
    kept = exclude_timestamp(read_table(spark, products), stamp_column, stamp)
    target = f"{silver}.products_transform"
    replace_table(kept, target, table_format)
    return read_table(spark, target)
