"""Merkle manifests against a tree built from the definition, node by node."""

from __future__ import annotations

import hashlib

import pyspark.sql.functions as F
import pytest

from ridelake.llm import merkle_manifest as merkle


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_tree(digests):
    """Root of a list of digests, and the siblings of each with the places before it."""
    nodes = [(d, [n]) for n, d in enumerate(digests)]
    proofs = [[] for _ in digests]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for place, (_, below) in enumerate(run):
                others = [d for n, (d, _) in enumerate(run) if n != place]
                for leaf in below:
                    proofs[leaf].append((place, "".join(others)))
            above.append((_sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], proofs


def _plain(rows):
    groups = {}
    for doc, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(lang, []).append((doc, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _plain_tree([leaf for _, leaf in groups[g]]) for g in order}
    root, tops = _plain_tree([trees[g][0] for g in order])
    return sorted(
        (str(doc), str(g), leaf, trees[g][0], root, str(own + tops[n]))
        for n, g in enumerate(order)
        for (doc, leaf), own in zip(groups[g], trees[g][1], strict=True)
    )


def _found(df):
    return sorted(
        (str(r["doc_id"]), str(r["lang"]), r["leaf"], r["subroot"], r["root"], str([(s["place"], s["others"]) for s in r["proof"]]))
        for r in df.collect()
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 3}, {"a": 600, "": 65, "é": 9, "b": 1, None: 64, "z": 513}])
@pytest.mark.parametrize("levels", [1, 2, 4])
def test_roots_and_proofs_match_the_definition(spark, sizes, levels):
    rows, doc = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc += 1
            rows.append(((doc * 7919) % 5000 if doc % 11 else None, lang, _sha(str(doc))))
    rows += rows[:3]  # repeated rows
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, leaf string, root_of string")
    found = merkle.manifest(df.repartition(5), block_levels=levels)
    assert _found(found) == _plain(rows)
    checked = found.select(merkle.folded_root("leaf").alias("again"), "root", merkle.proof_digest().alias("p"), "proof")
    for r in checked.collect():
        assert r["again"] == r["root"] and r["p"] == _sha("".join(s["others"] for s in r["proof"]))


def test_leaves_tell_nulls_from_texts_and_columns_apart(spark):
    rows = [(1, "é", None), (1, None, "é"), (1, "-", None), (11, "", ""), (1, "1:", "")]
    df = spark.createDataFrame(rows, "a long, b string, c string").select(merkle.leaf_digest(["a", "b", "c"]).alias("leaf"))
    def part(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    assert [r[0] for r in df.collect()] == [_sha("".join(map(part, r))) for r in rows]


def test_a_changed_row_leads_to_another_root(spark):
    df = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("x").alias("lang"), F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf"))
    changed = merkle.manifest(df).withColumn("leaf", F.sha2(F.concat("leaf", F.lit("!")).cast("binary"), 256))
    assert changed.where(merkle.folded_root("leaf") == F.col("root")).count() == 0


def test_empty_table_has_no_root(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.manifest(df).collect() == []
