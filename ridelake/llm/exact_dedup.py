"""Exact duplicates by progressive refinement: length, then prefix, then full hash."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from ridelake.llm.common import saved, without_space

PREFIX_CHARS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of the text less its ASCII white space."""
    return F.sha2(without_space(text).cast("binary"), 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is removed.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the group's row
    that stays: most characters in the original text, then smallest id), ``group_size``
    and ``kept``.

    Each step compares only what the one before left undecided: rows alone with their
    length, or with their length and first ``prefix_chars`` characters, are unique and
    their whole text is never hashed.  Copies of one text, however many, are counted
    before the shuffle, and the join back splits large groups.

    Null texts count as empty, and empty texts equal each other.  Rows with a null id
    cannot be named by another row: each stays, alone in its group.  Rows repeating an
    id and its text are members of the group like any others and share its ``kept``.
    """
    text = F.col("text")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sizes = saved(
        docs.select("doc_id", without_space(text).alias("squeezed")).select(
            "doc_id",
            F.char_length("squeezed").alias("length"),
            F.xxhash64(F.substring("squeezed", 1, prefix_chars)).alias("prefix"),
        )
    )
    named = sizes.where("doc_id IS NOT NULL")
    for keys in (["length"], ["length", "prefix"]):
        shared = named.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")
        named = named.join(shared, keys, "left_semi")
    open_ids = saved(named.select("doc_id").distinct())

    read = docs.join(open_ids, "doc_id", "left_semi").select(
        "doc_id", F.char_length(F.coalesce(text, F.lit(""))).alias("chars"), text_digest(text).alias("digest")
    )
    read = saved(read)
    groups = read.groupBy("digest").agg(
        F.min(F.struct(-F.col("chars"), "doc_id")).getField("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    decided = read.join(groups, "digest").select("doc_id", "keep_id", "group_size")
    alone = sizes.join(open_ids, "doc_id", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    return decided.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
