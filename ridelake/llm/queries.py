"""One job per corpus operator over the tables of a data folder.

Each job takes (spark, data_dir), reads whole tables and returns one row per document,
page or piece, with digests that make results comparable without carrying their text.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from ridelake.llm import (
    decontamination,
    embedding_dedup,
    exact_dedup,
    main_text,
    packing,
    personal_data,
    repeated_passages,
    secrets,
    simhash,
    tokens,
    toxicity,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, whole."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def tokenizer() -> str:
    """The tokenizer that counts and packs tokens, from the folder that TOKENIZER_DIR names."""
    return tokens.tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that saw the labels of four fifths."""
    docs, seen = table(spark, data_dir, "documents"), ~held_out(F.col("doc_id"))
    model = toxicity.train(docs.where(seen), table(spark, data_dir, "labels").where(seen))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text.extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of documents by token count, with totals for every context limit."""
    return tokens.token_lengths(table(spark, data_dir, "documents"), tokenizer(), extra_tokens=1)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, and every text's digest."""
    docs = table(spark, data_dir, "documents")
    digests = docs.groupBy("doc_id").agg(F.min(exact_dedup.text_digest(F.col("text"))).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id", "left")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer(), END_ID).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and places, those of the rules and more."""
    docs = table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    order = {kind: rank for rank, kind in enumerate(personal_data.KINDS)}
    ranks = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], ranks[s["kind"]], s["end"], s["kind"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(_count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what remains."""
    found = repeated_passages.remove_repeated(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make it unfit for training."""
    hits = decontamination.benchmark_hits(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", decontamination.is_contaminated())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, their places, and how many look live."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.concat("base", "issued")).alias("spans"),
        "n_live",
        "n_copied",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and fate of every embedding among those of its label."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
