"""Row-level DataFrame steps: filters, unions, previews and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import ntz_literal


def exclude_timestamp(df: DataFrame, column: str, stamp: str) -> DataFrame:
    """Drop rows whose ``column`` equals the NTZ instant ``stamp``, and NULL rows.

    SQL ``<>`` semantics: an unknown value never compares unequal, so NULLs go
    too.  The predicate reaches the Parquet scan as ``IsNotNull`` and
    ``Not(EqualTo)``.
    """
    return df.where(F.col(column) != ntz_literal(stamp))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates (``UNION ALL``).

    Catalyst flattens the chain into one ``Union``; no shuffle is involved.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(DataFrame.unionByName, frames)


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order, so the sample is repeatable.

    Ordering defaults to every column left to right, ascending, nulls first.
    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed by
    a merge of at most ``n`` rows per partition, never a full sort.
    """
    names = list(order_by) if order_by is not None else df.columns
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in names]
    return df.orderBy(*keys).limit(n)


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """One row per ``key`` (NULLs equal): the row greatest by ``order``, then the rest.

    Written as a single aggregation of ``max(struct(order..., rest...))``, so
    Spark combines map-side before the shuffle: a key repeated many times sends
    one partial row per task, not every copy.  Struct ordering puts NULL first,
    so a NULL in an order column loses to any value.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in list(order) + rest])
    best = df.groupBy(*[F.col(f"`{c}`") for c in key]).agg(F.max(packed).alias("_best"))
    out = best.select(*[F.col(f"`{c}`") for c in key], "_best.*")
    return out.select(*[F.col(f"`{c}`") for c in df.columns])


def first_failing(checks: Sequence[tuple[Column, str]]) -> Column:
    """Name of the first failing check, or NULL when every check passes.

    ``checks`` are ``(fails, reason)`` pairs evaluated in order.
    """
    out = None
    for fails, reason in checks:
        out = F.when(fails, F.lit(reason)) if out is None else out.when(fails, F.lit(reason))
    return out
