"""Readers for landed files.

CSV exports come one file per landing source, named ``<prefix><n>.csv``; the
source id is taken from each row's file path through the ``_metadata`` column,
so any number of files is read in one distributed scan.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

# CSV settings shared by every landed export: keep spaces, empty fields are NULL, and a
# quote inside a quoted field is doubled, so a backslash is an ordinary character.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
}


def _with_source(df: DataFrame, file_pattern: str | None) -> DataFrame:
    if file_pattern is None:
        return df
    return df.select(source_number(file_pattern).alias("source_id"), *[F.col(f"`{c}`") for c in df.columns])


def source_number(file_pattern: str, file: Column | None = None) -> Column:
    """Source number in each row's file name; a file without one stops the load, naming it."""
    file = F.col("_metadata.file_path") if file is None else file
    number = F.regexp_extract(file, file_pattern, 1).try_cast("int")
    return F.coalesce(number, F.raise_error(F.concat(F.lit("no source number in the name of "), file)).cast("int"))


class CsvHeaderError(ValueError):
    """Raised when a landed CSV header lacks a declared column or lists it elsewhere."""


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of every file; a file's first block is read by one task, in order."""
    seen = set()
    for batch in batches:
        files = batch.column("file")
        new = [file for file in files.unique().to_pylist() if file not in seen]
        seen.update(new)
        yield batch.take(pa.array([files.index(file).as_py() for file in new], pa.int64()))


def header_lines(spark: SparkSession, path: str | list[str]) -> dict[str, str]:
    """The first line of every file under ``path``, found by one Spark job over all of them."""
    place = F.col("_metadata")
    lines = spark.read.text(path).where(place["file_block_start"] == 0).select("value", place["file_path"].alias("file"))
    return {row["file"]: row["value"] for row in lines.mapInArrow(_first_lines, "value string, file string").collect()}


def _names(line: str, separator: str = ",") -> list[str]:
    return next(csv.reader([line.removeprefix("\ufeff")], delimiter=separator), [])


def csv_headers(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """Header names of every CSV file under ``path``."""
    return {file: _names(line) for file, line in sorted(header_lines(spark, path).items())}


def check_csv_headers(headers: dict[str, list[str]], expected: Sequence[str]) -> None:
    """Raise naming the first declared column a header lacks or puts out of order."""
    for file, names in headers.items():
        for position, name in enumerate(expected):
            if name not in names:
                raise CsvHeaderError(f"{file}: header lacks declared column '{name}'")
            if position >= len(names) or names[position] != name:
                raise CsvHeaderError(
                    f"{file}: declared column '{name}' is misplaced "
                    f"(expected at position {position + 1}, found at {names.index(name) + 1})"
                )
        if len(names) != len(expected):
            extra = [n for n in names if n not in expected]
            raise CsvHeaderError(f"{file}: header has undeclared column(s) {', '.join(extra)}")


def read_csv_inferred(
    spark: SparkSession,
    path: str | list[str],
    source_pattern: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header, inferring column types from the values.

    ``multi_line`` reads line breaks inside quoted fields; turn it off for files known to
    have none, which Spark can then split among tasks.

    Inference costs an extra full pass over the files; prefer
    :func:`read_csv_declared` when the layout is known.  With
    ``source_pattern`` (a regex whose first group is the source number in the
    file path) a leading ``source_id`` column is added.
    """
    df = spark.read.options(**_CSV_OPTIONS).options(inferSchema=True, multiLine=multi_line).csv(path)
    return _with_source(df, source_pattern)


def read_csv_declared(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    source_pattern: str | None = None,
    validate_headers: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files against a declared schema, validating every header.

    ``multi_line`` is as in :func:`read_csv_inferred`.

    Every file's header must list the declared names in the declared order;
    otherwise :class:`CsvHeaderError` names the missing or misplaced column
    before anything is loaded, instead of binding values to the wrong column.  The check is
    one pass over the text; without ``validate_headers`` it is left to the tasks that load.
    ``enforceSchema`` stays off as well, so a file landing after the check is
    still validated by Spark when it is read.
    """
    if validate_headers:
        check_csv_headers(csv_headers(spark, path), schema.fieldNames())
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .options(enforceSchema=False, multiLine=multi_line)
        .schema(schema)
        .csv(path)
    )
    return _with_source(df, source_pattern)


def _number(text: Column) -> Column:
    """A number with a decimal comma or point; other text stops the load, whatever the session's settings."""
    value = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    wrong = F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double")
    return F.when(text.isNotNull(), F.coalesce(value, wrong))


def read_csv_layouts(
    spark: SparkSession, path: str | list[str], schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files whose headers name the columns of ``schema`` in any order, among others.

    Fields are separated by commas, or by semicolons as spreadsheets write them, with decimal
    commas.  Files with the same header are read together, so years of small exports make as
    many scans as they have layouts.  A file that lacks a column is a :class:`CsvHeaderError`
    naming both, before anything is loaded.  Rows keep their file's ``_metadata`` as ``file``.
    """
    layouts = defaultdict(list)
    for file, line in sorted(header_lines(spark, path).items()):
        layouts[line].append(unquote(file))
    if not layouts:
        return spark.createDataFrame([], schema).withColumn("file", F.lit(None).cast("struct<file_path:string,file_modification_time:timestamp>"))
    frames = []
    for line, files in layouts.items():
        separator = max(",;", key=lambda s: len({*_names(line, s)} & {*schema.names}))
        names = _names(line, separator)
        for column in schema.names:
            if column not in names:
                raise CsvHeaderError(f"{files[0]}: header lacks declared column '{column}'")
        # Columns are told apart by place: others may repeat a name.
        places = [f"_{n}" for n in range(len(names))]
        rows = spark.read.options(**_CSV_OPTIONS).options(sep=separator, multiLine=multi_line, enforceSchema=True)
        rows = rows.schema(", ".join(f"{place} string" for place in places)).csv(files)
        values = [(F.col(places[names.index(f.name)]), f) for f in schema.fields]
        frames.append(
            rows.select(
                *((_number(v) if isinstance(f.dataType, DoubleType) else v.cast(f.dataType)).alias(f.name) for v, f in values),
                F.struct("_metadata.file_path", "_metadata.file_modification_time").alias("file"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a Parquet dataset with its embedded schema (vectorized, pushdown-capable)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)
