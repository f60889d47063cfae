"""The pipeline drops what each stage is for, keeps clean documents and packs the rest."""

from __future__ import annotations

import random
import zlib

from support import data_dir

import corpus_pipeline
from ridelake.llm import queries


def test_stages_drop_what_they_are_for(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioustrnlm") for _ in range(rng.randrange(2, 9)))
    passage = " ".join(word() for _ in range(40))
    texts = {i: " ".join(word() for _ in range(rng.randrange(30, 120))) for i in range(400)}
    labels = [(i, 1, int(i % 10 == 0)) for i in range(400)]
    for i in range(0, 400, 10):
        texts[i] += " vileword vileword"
    texts |= {1001: texts[1], 1002: texts[2] + " \n", 1003: texts[3] + " " + passage}
    rows = [(i, t, "en", "made up", len(t)) for i, t in texts.items()]
    rows += rows[5:9]  # stored twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = {i for i in range(400) if i % 10} - {2} | {1002}
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(left)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == left
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in packed.collect())


def test_every_query_takes_the_odd_tables(spark):
    folder = data_dir("odd")
    documents = queries.table(spark, folder, "documents").count()
    for query in (
        queries.near_duplicates, queries.toxicity_scores, queries.exact_duplicates, queries.personal_data_spans,
        queries.repeated_passages_removed, queries.benchmark_leaks, queries.secret_spans,
    ):
        assert query(spark, folder).count() == documents, query.__name__
    assert queries.page_texts(spark, folder).count() == queries.table(spark, folder, "pages").count()
    assert queries.token_lengths(spark, folder).agg({"documents": "sum"}).first()[0] == documents
    assert queries.packed_sequences(spark, folder).count() >= documents
