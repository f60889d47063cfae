"""Helpers that several corpus operators share."""

from __future__ import annotations

from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from ridelake.session import shared_dir

ASCII_SPACE = " \t\n\x0b\x0c\r"


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def ids_and_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` (bigint) and ``text`` (string) of every row, and nothing else.

    Columns that fit are passed on as they are: Spark then sees that two joins of one
    query shuffle the same texts, and does so once.
    """
    docs = docs.select(id_col, text_col)
    if docs.dtypes == [("doc_id", "bigint"), ("text", "string")]:
        return docs
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def without_space(text: Column) -> Column:
    """``text`` less its ASCII white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), ASCII_SPACE, F.coalesce(text, F.lit("")))


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has two bigint columns, one row per link; nulls and self-links are
    ignored.  Returns (id, component_id) for every linked id, ``component_id``
    being the smallest id reachable.  Alternates large-star and small-star steps,
    which turn every component into a star around its smallest id in few rounds,
    however long its chains; each round is saved before the next.
    """
    a, b = links.columns
    edges = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to"))
        .distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("low"))
        large = (
            both.join(least, "id")
            .where("to > id")
            .select(F.col("to").alias("id"), F.least("id", "low").alias("to"))
            .distinct()
        )
        least = large.groupBy("id").agg(F.min("to").alias("low"))
        small = large.join(least, "id")
        edges = saved(
            small.where("to != low").select(F.col("to").alias("id"), F.col("low").alias("to"))
            .union(least)
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("id", F.col("to").alias("component_id"))
        state = now
