"""Trie of shared conversation beginnings, rolled up in bands of depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from ridelake.llm.common import saved

#: Levels of a band: a node passes its values on to so many ancestors at most.
BAND = 16
#: Turn numbers that one task orders at a time; longer conversations spread over several.
STRETCH = 4096
#: Conversations whose ids are joined to one text before they are hashed.
CHUNK = 4096
NODE = ["node_a", "node_b"]


class Trie(NamedTuple):
    """``nodes``, and ``ends``: the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _ordered(turns: DataFrame, order: list[Column]) -> DataFrame:
    """``turns`` with their ``number`` in their conversation, from 1, and the ``stretch`` it was counted in."""
    rows = turns.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62))).cast("long"))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("rows")).select(
        "conv_id", "stretch", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")
    )
    here = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy(*order))
    return rows.withColumn("here", here).join(counts, ["conv_id", "stretch"]).withColumn("number", F.col("before") + F.col("here"))


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` (from 1), ``words`` and a digest of 128 bits for every turn.

    Turns are ordered by ``turn``, nulls first, then role and text.  Null roles and texts are
    empty.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return _ordered(turns, order).select(
        "conv_id",
        F.col("number").alias("turn"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64(F.lit(0), "role", "text").alias("turn_a"),
        F.xxhash64(F.lit(1), "role", "text").alias("turn_b"),
    )


def _prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The node of every conversation at every depth, from the root at 0, and its parent.

    A node is known by the combined hashes of its numbered turns.  Combining is a running
    exclusive or, so stretches of a long conversation can be hashed apart.
    """
    numbered = _ordered(turns, [F.col("turn")])
    terms = numbered.withColumns(
        {"term_a": F.xxhash64("number", "turn_a", "turn_b"), "term_b": F.xxhash64("turn_b", "number", "turn_a")}
    )
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("number")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = terms.groupBy("conv_id", "stretch").agg(F.bit_xor("term_a").alias("a"), F.bit_xor("term_b").alias("b")).select(
        "conv_id", "stretch", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in "ab")
    )
    hashed = terms.withColumns({f"here_{c}": F.bit_xor(f"term_{c}").over(so_far) for c in "ab"}).join(stretches, ["conv_id", "stretch"])
    nodes = {c: F.col(f"here_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    below = hashed.select(
        "conv_id",
        F.col("number").alias("depth"),
        "words",
        *(nodes[c].alias(f"node_{c}") for c in "ab"),
        *(nodes[c].bitwiseXOR(F.col(f"term_{c}")).alias(f"parent_{c}") for c in "ab"),
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = conv_ids.select(
        "conv_id", zero.alias("depth"), zero.alias("words"), *(zero.alias(n) for n in NODE), none.alias("parent_a"), none.alias("parent_b")
    )
    return root.unionByName(below)


def _subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], band: int) -> DataFrame:
    """Sums of ``values`` over every node's subtree.

    ``nodes`` has each node's ``step`` (its depth) and one conversation through it, ``paths``
    the nodes of all conversations.  Values first go to the ancestors within the node's
    band.  The tops of the bands, whose totals are then known but for the bands below, form a
    tree that is ``band`` times flatter and is summed in the same way.  Last, each top passes
    its whole total on to the band above.  So neither the ancestors per node nor the rounds
    grow with the length of conversations, but for the logarithm.
    """
    in_band = F.floor(F.col("step") / band).cast("long")
    bands = paths.groupBy("conv_id", in_band.alias("band")).agg(F.collect_list(F.struct("step", *NODE)).alias("path"))

    def passed_on(frame: DataFrame, upto: Column) -> DataFrame:
        above = F.explode(F.filter("path", lambda node: node["step"] <= upto))
        return frame.join(bands, ["conv_id", "band"]).select(above.alias("node"), *values).select("node.node_a", "node.node_b", *values)

    sums = [F.sum(v).alias(v) for v in values]
    inside = saved(passed_on(nodes.withColumn("band", in_band), F.col("step")).groupBy(*NODE).agg(*sums))
    if (nodes.agg(F.max("step")).first()[0] or 0) < band:
        return inside
    higher = (F.col("step") / band).cast("long")
    tops = nodes.where(F.col("step") % band == 0).withColumn("step", higher).drop(*values)
    top_paths = paths.where(F.col("step") % band == 0).withColumn("step", higher)
    whole = _subtree_sums(tops.join(inside, NODE), top_paths, values, band)
    lower = tops.where("step > 0").join(whole, NODE).withColumn("band", F.col("step") - 1)
    return saved(inside.unionByName(passed_on(lower, F.lit(2**62))).groupBy(*NODE).agg(*sums))


def trie_of(turns: DataFrame, conv_ids: DataFrame | None = None, band: int = BAND) -> Trie:
    """Trie over the turns that :func:`turn_digests` gives; see :func:`prefix_trie`."""
    conv_ids = turns.select("conv_id").distinct() if conv_ids is None else conv_ids.select("conv_id").where("conv_id IS NOT NULL").distinct()
    prefixes = saved(_prefixes(turns, conv_ids))
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.max("words").alias("words"),
        F.max("parent_a").alias("parent_a"),
        F.max("parent_b").alias("parent_b"),
    )
    nodes = saved(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    valued = nodes.select(
        *NODE, "conv_id", F.col("depth").alias("step"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    paths = prefixes.select("conv_id", F.col("depth").alias("step"), *NODE)
    sums = _subtree_sums(valued, paths, ["n_leaves", "saved_tokens"], band)
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(sums, NODE).join(parents, ["parent_a", "parent_b"], "left")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("last.*", "conv_id")
    return Trie(
        full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", *NODE),
        last.select(*NODE, "conv_id"),
    )


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None, band: int = BAND) -> Trie:
    """Every distinct beginning of the conversations, with what sharing it would save.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conv_ids`` may add
    conversations without turns.  Each distinct sequence of first turns is a node, from the
    root, which has none.  A node is named by the smallest ``conv_id`` through it and its
    ``depth``, and has its parent's ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations through it), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included) and ``saved_tokens``: the words that need not be read again if
    each node of its subtree is read once for all conversations through it.  ``ends`` has the
    node where each conversation ends.

    Nulls are handled as :func:`turn_digests` says.  Repeated rows are turns of their own.
    Without conversations there are no nodes, not even a root.
    """
    return trie_of(saved(turn_digests(conversations)), conv_ids, band)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order and joined by commas, of the conversations that end in each node.

    Ids are joined to texts of bounded length first; the task that hashes a node's texts reads
    them one after the other, however many there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    chunk = F.floor(F.col("conv_id") / CHUNK).alias("chunk")
    texts = ends.groupBy(*NODE, chunk).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").mapInArrow(run, "node_a long, node_b long, ends_sha256 string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends_sha256"])
