"""Column-level DataFrame steps: required-column checks, renames, projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs; the message names them."""

    def __init__(self, missing: Sequence[str], context: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{context} is missing required column(s): {', '.join(self.missing)}")


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names with no column of exactly that name (case-sensitive)."""
    present = set(df.columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str], context: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing column.

    Spark's rename and drop silently ignore unknown names, so jobs call this
    before cleaning instead of producing columns of NULLs.
    """
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing, context)
    return df


def column_presence(spark: SparkSession, df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required column with whether ``df`` has it (schema-only, no scan)."""
    present = set(df.columns)
    schema = StructType(
        [StructField("column_name", StringType(), False), StructField("present", BooleanType(), False)]
    )
    return spark.createDataFrame([(name, name in present) for name in required], schema)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename many columns in one projection; every source name must exist."""
    require_columns(df, mapping.keys(), "rename")
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Add or replace columns from Columns or SQL expression text, in one projection."""
    cols = {name: F.expr(e) if isinstance(e, str) else e for name, e in exprs.items()}
    return df.withColumns(cols)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly ``names`` in that order; missing names are an error."""
    require_columns(df, names, "select")
    return df.select(*[F.col(f"`{n}`") for n in names])
