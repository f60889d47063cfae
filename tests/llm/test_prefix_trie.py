"""Conversation tries against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyspark.sql.functions as F
import pytest

from ridelake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _plain(rows, extra=()):
    """Nodes of the trie, each conversation inserted turn by turn."""
    conversations = {c: [] for c in extra}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) == len(p) + 1 for q in below)]
        saving = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        found.append((min(convs), len(path), parent, len(convs), len(children), len(leaves), saving, digest))
    return sorted(found, key=lambda r: r[:2])


def _found(trie):
    digests = prefix_trie.end_digests(trie.ends)
    empty = hashlib.sha256(b"").hexdigest()
    rows = trie.nodes.join(digests, prefix_trie.NODE, "left").fillna(empty, ["ends_sha256"]).drop(*prefix_trie.NODE).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: r[:2])


def _made(seed):
    """Made-up chats that share beginnings, with odd turns among them."""
    rng = random.Random(seed)
    texts = ["hello there", "", None, " a\tb  c\x0b", "é x y", "b"]
    rows = []
    for conv in rng.sample(range(-30, 20_000), 60):
        for turn in range(rng.choice([1, 2, 5, 9])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), texts[min(rng.randrange(12), 5)], "x"))
    rows += [(7, None, "user", "b", "x"), (7, None, None, "a", "x"), (None, 1, "user", "b", "x"), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_matches_one_built_in_memory(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "STRETCH", 3)
    monkeypatch.setattr(prefix_trie, "CHUNK", 5)
    rows = _made(band)
    alone = spark.createDataFrame([(500_000,), (1,), (None,)], "conv_id long")
    df = spark.createDataFrame(rows, SCHEMA)
    alone = alone.union(df.select("conv_id"))
    assert _found(prefix_trie.prefix_trie(df, alone, band)) == _plain(rows, extra=(500_000, 1))


def test_long_conversations_and_many_copies(spark):
    turns = spark.range(200).select((F.col("id") % 40).alias("turn"), (F.col("id") / 40).cast("long").alias("conv_id"))
    copies = spark.range(100, 400).select(F.col("id").alias("conv_id"), F.lit(0).cast("long").alias("turn"))
    df = turns.unionByName(copies).withColumns({"role": F.lit("user"), "text": F.concat(F.lit("t "), F.col("turn").cast("string"))})
    rows = [tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()]
    assert _found(prefix_trie.prefix_trie(df, band=3)) == _plain(rows)


def test_no_conversations(spark):
    assert _found(prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))) == []
