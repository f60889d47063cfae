"""Secrets in texts, told apart from widely copied examples by who else holds them."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from ridelake.llm.common import saved

#: kind: (pattern, group that holds the secret, its least length, texts of which every
#: match holds one), in report order.  Most documents lack those texts, and finding that
#: out takes a fraction of the time of a pattern.
BASE_KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        (":", "="),
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, ("AKIA",)),
    "hex": (r"[0-9a-f]{24,}", 0, 24, ()),
}
#: Formats that services give their own keys; reported only where they are not copied around.
ISSUED_KINDS = {
    "issued": (
        r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
        r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        0,
        1,
        ("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "xox", "sk_live_", "AIza", "eyJ", "-----BEGIN"),
    ),
}
FOUND = "array<struct<start:bigint,end:bigint,kind:string,rank:int,secret:bigint>>"


def _found(
    text: Column, kind: str, rank: int, pattern: str, group: int, least: int, parts: tuple[str, ...]
) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` whose secret is long enough.

    The text up to each match's end, from the end of the match before, is one stretch;
    the running sum of the stretches' lengths gives each match's end in code points.
    """
    def every(regex: str, part: int) -> Column:
        return F.regexp_extract_all(text, F.lit(regex), F.lit(part))

    ends = F.aggregate(
        every(f"(?s)\\G.*?(?:{pattern})", 0),
        F.lit([]).cast("array<bigint>"),
        lambda ends, part: F.concat(
            ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + F.char_length(part))
        ),
    )
    rows = F.arrays_zip(ends.alias("end"), every(pattern, 0).alias("match"), every(pattern, group).alias("secret"))
    rows = F.filter(rows, lambda m: F.char_length(m["secret"]) >= least)
    spans = F.transform(
        rows,
        lambda m: F.struct(
            (m["end"] - F.char_length(m["match"])).alias("start"),
            m["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.lit(rank).alias("rank"),
            F.xxhash64(m["secret"]).alias("secret"),
        ),
    )
    likely = reduce(or_, (F.contains(text, F.lit(part)) for part in parts)) if parts else F.lit(True)
    return F.when(likely & text.rlike(pattern), spans.cast(FOUND)).otherwise(F.lit([]).cast(FOUND))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then kind in report order."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 1,
    max_repositories: int = 5,
) -> DataFrame:
    """Find secrets in whole texts and count who holds each of them in the corpus.

    Returns one row per input row: ``doc_id``, ``base`` (spans of the three general
    kinds), ``issued`` (spans of keys in services' own formats, only live ones), ``n_live``
    and ``n_copied`` (distinct secrets of the row that stay with at most ``max_owners``
    owners and in at most ``max_repositories`` repositories, and those that spread further,
    as examples do).  A span has start, end (exclusive, in code points), kind, rank and the
    secret's hash.

    Null texts have no secrets.  A null owner or repository isn't counted as one, so
    repositories alone decide on a secret without a known owner.  Rows that repeat an id
    each get their own spans and the counts of all of them; a row without an id has its own.
    Distinct holders are spread over all tasks before they are
    counted, so a secret in a third of all rows costs no more than others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [(kind, rank, *rule) for rank, (kind, rule) in enumerate((BASE_KINDS | ISSUED_KINDS).items())]
    base, issued = kinds[: len(BASE_KINDS)], kinds[len(BASE_KINDS) :]
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(text_col).alias("text"),
            F.col(repository_col).cast("string").alias("repository"),
            F.col(owner_col).cast("string").alias("owner"),
        ).select(
            "doc_id",
            "repository",
            "owner",
            F.concat(*(_found(text, *k) for k in base)).alias("base"),
            F.concat(*(_found(text, *k) for k in issued)).alias("issued"),
        )
    )
    # A row without an id is known by the secrets that it holds.
    secrets = F.concat("base", "issued")["secret"]
    rows = rows.withColumn("row", F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("~"), F.to_json(secrets))))
    held = rows.where(F.size("base") + F.size("issued") > 0).select(
        "row", "repository", "owner", F.explode(secrets).alias("secret")
    ).distinct()
    holders = held.groupBy("secret").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    is_live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    live = (
        held.select("row", "secret").distinct().join(holders, "secret")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(is_live, F.col("secret"))).alias("live"),
            F.count_if(~is_live).alias("n_copied"),
        )
    )
    none = F.lit([]).cast("array<bigint>")
    return (
        rows.join(live, "row", "left")
        .withColumn("live", F.coalesce("live", none))
        .select(
            "doc_id",
            "base",
            F.filter("issued", lambda s: F.array_contains(F.col("live"), s["secret"])).alias("issued"),
            F.size("live").cast("long").alias("n_live"),
            F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        )
    )
