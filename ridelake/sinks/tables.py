"""Catalog table lifecycle: create, replace, overwrite and rename.

Spark's session catalog refuses ``CREATE OR REPLACE TABLE`` for file tables, and
``mode("overwrite").saveAsTable`` drops the old table before the new rows are written, so a
failing query would lose it.  Here a table's name is a view that points at a managed table
with its current version.  Replacing rows and columns writes a new version and then moves the
pointer, which is one catalog step: no file moves, a failed write changes nothing, and
readers find the old rows or the new ones at every moment.  One writer per table at a time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import new_token


# Where a table's name says which versions it has.
VERSION, PREVIOUS = "ridelake.version", "ridelake.previous_version"
# Table formats whose catalogs replace a table atomically (CREATE OR REPLACE).
ATOMIC_REPLACE_FORMATS = ("delta", "iceberg")


class TableExistsError(RuntimeError):
    """Raised when a create would touch a table that already exists."""


class TableMissingError(RuntimeError):
    """Raised when an operation needs a table that does not exist."""


def split_name(name: str) -> tuple[str, str]:
    """``"ns.table"`` -> ``("ns", "table")``; a bare name is in ``default``."""
    parts = name.split(".")
    if len(parts) == 1:
        return "default", parts[0]
    if len(parts) != 2:
        raise ValueError(f"expected namespace.table, got {name!r}")
    return parts[0], parts[1]


def quote(name: str) -> str:
    ns, table = split_name(name)
    return f"`{ns}`.`{table}`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if missing, optionally at an explicit location."""
    if spark.catalog.databaseExists(namespace):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    ns, table = split_name(name)
    return spark.catalog.databaseExists(ns) and spark.catalog.tableExists(f"`{ns}`.`{table}`")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table; a missing table is an error naming it."""
    if not table_exists(spark, name):
        raise TableMissingError(f"table {name} does not exist")
    return spark.table(quote(name))


def _write(
    df: DataFrame,
    name: str,
    fmt: str,
    partition_by: Sequence[str] | None,
    bucket_by: tuple[int, Sequence[str]] | None = None,
    properties: Mapping[str, str] | None = None,
) -> str:
    """Store ``df`` as a new version of a table; a failed write leaves nothing."""
    version = f"{name}__{new_token()}"
    if bucket_by:
        df = df.repartition(bucket_by[0], *bucket_by[1])  # one file per bucket, not one per task and bucket
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, columns = bucket_by
        writer = writer.bucketBy(buckets, *columns).sortBy(*columns)
    try:
        writer.saveAsTable(quote(version))
        set_properties(df.sparkSession, version, properties or {})
    except BaseException:
        _drop_if_exists(df.sparkSession, version)
        raise
    return version


def _point(spark: SparkSession, name: str, version: str, previous: str = "", replace: bool = False) -> None:
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
    known = f"'{VERSION}' = '{version}', '{PREVIOUS}' = '{previous}'"
    spark.sql(f"{verb} {quote(name)} TBLPROPERTIES ({known}) AS SELECT * FROM {quote(version)}")


def stored_as(spark: SparkSession, name: str) -> str:
    """The managed table that holds the rows of ``name`` now."""
    return table_properties(spark, name).get(VERSION, name)


def set_properties(spark: SparkSession, name: str, properties: Mapping[str, str]) -> None:
    if not properties:
        return
    body = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({body})")


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(stored_as(spark, name))}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def table_provider(spark: SparkSession, name: str) -> str:
    """The table's data source (``parquet``, ``orc``, ``delta``, ...), lower-cased."""
    return _details(spark, name).get("Provider", "").lower()


def table_buckets(spark: SparkSession, name: str) -> tuple[int, list[str]] | None:
    """Number and columns of the table's buckets, as :func:`create_table` takes them."""
    details = _details(spark, name)
    columns = re.findall("`([^`]+)`", details.get("Bucket Columns", ""))
    return (int(details["Num Buckets"]), columns) if columns else None


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def create_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
    bucket_by: tuple[int, Sequence[str]] | None = None,
) -> None:
    """Create a managed table from ``df``; an existing table is an error and stays intact.

    ``bucket_by=(n, columns)`` stores rows hashed into ``n`` buckets on
    ``columns`` (sorted within each bucket), so later joins and aggregations on
    those columns read the table without shuffling it.
    """
    spark = df.sparkSession
    ns, _ = split_name(name)
    ensure_namespace(spark, ns)
    if table_exists(spark, name):
        raise TableExistsError(f"table {name} already exists")
    version = _write(df, name, fmt, partition_by, bucket_by, properties)
    try:
        _point(spark, name, version)
    except BaseException:  # such as another create that was faster
        _drop_if_exists(spark, version)
        raise


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    if name:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")


def replace_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
    bucket_by: tuple[int, Sequence[str]] | None = None,
    keep_previous: bool = True,
) -> None:
    """Store ``df`` as ``name``, replacing rows and schema of any table there.

    The version before stays for readers that began on it, until the next replacement or,
    without ``keep_previous``, not at all.  A plain table that this library did not create is
    an error and stays as it is.

    Formats with transactional catalogs (``ATOMIC_REPLACE_FORMATS``) use their
    own atomic ``CREATE OR REPLACE``.
    """
    spark = df.sparkSession
    ns, _ = split_name(name)
    ensure_namespace(spark, ns)
    if fmt.lower() in ATOMIC_REPLACE_FORMATS:
        writer = df.writeTo(quote(name)).using(fmt)
        if partition_by:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        for key, value in (properties or {}).items():
            writer = writer.tableProperty(key, value)
        writer.createOrReplace()
        return
    known = table_properties(spark, name) if table_exists(spark, name) else {VERSION: "", PREVIOUS: ""}
    if VERSION not in known:
        raise TableExistsError(f"{name} exists and was not created here; rename or drop it first")
    version = _write(df, name, fmt, partition_by, bucket_by, properties)
    _point(spark, name, version, known[VERSION] if keep_previous else "", replace=True)
    _drop_if_exists(spark, known[PREVIOUS])
    if not keep_previous:
        _drop_if_exists(spark, known[VERSION])


def overwrite_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Overwrite an existing table's rows and schema; a failed write keeps the old one."""
    if not table_exists(df.sparkSession, name):
        raise TableMissingError(f"table {name} does not exist")
    replace_table(df, name, fmt, partition_by)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table within its namespace; its files stay where they are.

    A missing source, an existing target or a different namespace is an error,
    raised before anything changes, so both tables stay as they were.
    """
    old_ns, _ = split_name(old)
    new_ns, _ = split_name(new)
    if old_ns != new_ns:
        raise ValueError(f"cannot rename {old} to {new}: namespaces differ")
    if not table_exists(spark, old):
        raise TableMissingError(f"table {old} does not exist")
    if table_exists(spark, new):
        raise TableExistsError(f"table {new} already exists")
    if VERSION in table_properties(spark, old):
        spark.sql(f"ALTER VIEW {quote(old)} RENAME TO {quote(new)}")
        return
    # A table made elsewhere: some catalogs move its folder but not its partitions' addresses.
    spark.sql(f"ALTER TABLE {quote(old)} RENAME TO {quote(new)}")
    if any(c.isPartition for c in spark.catalog.listColumns(new)) and table_provider(spark, new) not in ATOMIC_REPLACE_FORMATS:
        spark.sql(f"MSCK REPAIR TABLE {quote(new)} SYNC PARTITIONS")


def create_view(spark: SparkSession, name: str, query: str, replace: bool = False, if_missing: bool = False) -> None:
    """Persist a SQL view in the catalog (used for per-source table names).

    Views resolve their tables by name when read, so a view keeps working after
    the table it selects from is replaced.
    """
    if replace:
        verb = "CREATE OR REPLACE VIEW"
    elif if_missing:
        verb = "CREATE VIEW IF NOT EXISTS"
    else:
        verb = "CREATE VIEW"
    spark.sql(f"{verb} {quote(name)} AS {query}")
