"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: toxic texts go, then exact copies,
near-copies and documents that hold benchmark passages; what is left is packed.  Every
stage is written to the shared folder before the next begins, so a lost executor or a
restarted job repeats one stage at most.

In every stage null texts count as empty.  Empty texts are copies of each other, so one of
them is packed, as its end token alone.  A table without rows goes through all stages.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import decontamination, exact_dedup, packing, queries, simhash, toxicity
from ridelake.session import run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; of rows that repeat an id, all or none.

    Rows with a null id stay.
    """
    seen = ~queries.held_out(F.col("doc_id"))
    model = toxicity.train(docs.where(seen), queries.table(spark, data_dir, "labels").where(seen))
    return _without(docs, toxicity.toxicity_scores(docs, model).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of a document stored twice.

    Rows with a null id stay, as nothing else could name them.
    """
    kept = _without(docs, exact_dedup.exact_duplicates(docs).where("NOT kept"))
    again = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    once = kept.join(again, "doc_id", "left_anti").select(*docs.columns)
    return once.union(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows with a null id stay."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages; rows with a null id stay."""
    hits = decontamination.benchmark_hits(docs, queries.table(spark, data_dir, "benchmark"))
    return _without(
        docs, hits.withColumn("n_hit", decontamination.hit_words()).where(decontamination.is_contaminated())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the remaining documents' tokens out in training sequences."""
    return packing.pack(docs, queries.tokenizer(), queries.END_ID, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs, folder = queries.table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
