"""Merkle manifest of a dataset: one root for all rows, and for every row the proof that it is there."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from ridelake.llm.common import saved

FAN_OUT = 8
#: Levels that one task folds at a time, and so the nodes that it holds.
BLOCK_LEVELS = 4
DIGEST_CHARS = 64
PROOF = "array<struct<place:int,others:string>>"


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of a row: SHA-256 over each column's length in bytes, a colon and its text, nulls as "-"."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 over all siblings of a proof, from the leaf's own to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["others"]), "").cast("binary"), 256)


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root that ``leaf`` and its proof lead to; any change to the row changes it."""

    def fold(node: Column, step: Column) -> Column:
        before = step["place"] * DIGEST_CHARS
        left, right = F.substring(step["others"], 1, before), F.substring(step["others"], before + 1, F.length(step["others"]))
        return F.sha2(F.concat(left, node, right).cast("binary"), 256)

    return F.aggregate(proof, F.col(leaf), fold)


class Witnesses:
    """A tree that grows by appending nodes, each with a witness that grows as siblings complete.

    ``runs[level]`` holds the open subtree's finished nodes of that level, each with the
    appended nodes below it.  When a run is full, all below it learn their siblings, and the
    run's parent is appended one level up.
    """

    def __init__(self, levels: int):
        self.levels = levels
        self.runs: list[list[tuple[str, list[int]]]] = [[] for _ in range(levels + 1)]
        self.proofs: list[list[dict]] = []

    def append(self, digest: str) -> None:
        self.proofs.append([])
        self._add(0, digest, [len(self.proofs) - 1])

    def _add(self, level: int, digest: str, below: list[int]) -> None:
        self.runs[level].append((digest, below))
        if len(self.runs[level]) == FAN_OUT and level < self.levels:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for place, (_, below) in enumerate(run):
            step = {"place": place, "others": "".join(digests[:place] + digests[place + 1 :])}
            for node in below:
                self.proofs[node].append(step)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, parent, [node for _, below in run for node in below])

    def close(self) -> str:
        """Complete the subtrees still open, however few nodes they have; returns the root."""
        for level in range(self.levels):
            if self.runs[level]:
                self._complete(level)
        return self.runs[self.levels][0][0]


def _witnesses(block: pd.DataFrame, most: int) -> Witnesses:
    """Append a block's nodes in order.  A block that is a whole tree ends where one node is left."""
    size, levels = int(block["size"].iat[0]), 0
    while levels < most and FAN_OUT**levels < size:
        levels += 1
    tree = Witnesses(levels)
    for digest in block["digest"]:
        tree.append(digest)
    return tree


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``number`` within their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted across tasks, so a tree with a great share of all nodes spreads over
    many; each task numbers its stretch, and the stretches before it are added.
    """
    sort = ["tree", *order]
    # Sorting looks at the nodes twice, so they are worked out before.
    placed = saved(saved(nodes).repartitionByRange(*sort).withColumn("task", F.spark_partition_id()))
    counts = placed.groupBy("tree", "task").agg(F.count("*").alias("rows"))
    all_tasks = Window.partitionBy("tree")
    before = all_tasks.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "tree", "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(all_tasks).alias("size")
    )
    here = Window.partitionBy("tree", "task").orderBy(*order)
    numbered = placed.withColumn("here", F.row_number().over(here)).join(counts, ["tree", "task"])
    return numbered.withColumn("number", F.col("before") + F.col("here") - 1).drop("task", "here", "before")


def _folder(levels: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The root of a block, as a node of the layer above."""

    def fold(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("number")
        size, digest = -(-int(block["size"].iat[0]) // FAN_OUT**levels), _witnesses(block, levels).close()
        return pd.DataFrame({"tree": block["tree"].iat[0], "number": block["block"].iat[0], "size": size, "digest": digest}, index=[0])

    return fold


def _extender(names: list[str], roots: str, levels: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Proofs of a block's nodes: their own within the block, then that of the block's root."""

    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("number")
        tree = _witnesses(block, levels)
        tree.close()
        rest = [{"place": step["place"], "others": step["others"]} for step in above["proof"].iat[0]]
        return block[names].assign(**{roots: above[roots].iat[0], "proof": [own + rest for own in tree.proofs]})

    return extend


def _prove(nodes: DataFrame, roots: str, levels: int) -> DataFrame:
    """``nodes`` (tree, number, size, digest and more) with their ``proof`` and their tree's root as ``roots``.

    Blocks of nodes are folded to their roots, which are appended as the nodes of the next
    layer, until each tree has one.  Then the proofs of block roots go back down and extend
    those of the blocks' own nodes.
    """
    block = F.floor(F.col("number") / FAN_OUT**levels).cast("long")
    layers = [saved(nodes.withColumn("block", block))]
    while True:
        above = layers[-1].groupBy("tree", "block").applyInPandas(_folder(levels), "tree string, number long, size long, digest string")
        layers.append(saved(above.withColumn("block", block)))
        if not layers[-1].where("size > 1").limit(1).count():
            break
    proved = layers.pop().select(
        "tree", F.col("number").alias("block"), F.col("digest").alias(roots), F.lit([]).cast(PROOF).alias("proof")
    )
    while layers:
        layer = layers.pop()
        kept = [c for c in layer.columns if c not in ("size", "block", "digest")]
        types = dict(layer.dtypes)
        schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), f"{roots} string, proof {PROOF}"])
        extended = layer.groupBy("tree", "block").cogroup(proved.groupBy("tree", "block")).applyInPandas(_extender(kept, roots, levels), schema)
        proved = saved(extended.withColumnRenamed("number", "block")) if layers else extended.drop("number")
    return proved


def manifest(
    leaves: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "lang",
    leaf_col: str = "leaf",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Root over all rows, and every row's proof.

    ``leaves`` holds one digest per row (:func:`leaf_digest`).  Each group has a tree over its
    rows in the order of their ids, and the groups' roots, in the order of their names (null
    first, by bytes), make one more.  Every eight neighbours fold into the digest of their
    joined digests, the last few likewise, until one is left.

    Returns the input's columns with ``subroot`` (the group's), ``root`` and ``proof``: from
    the leaf up, its place among its siblings and their digests joined (:func:`folded_root`
    checks it).  Rows with equal ids, null ids included, are ordered by leaf, nulls first.
    Repeated rows are leaves like any others; a table without rows has no root.
    """
    # Text that is never null and sorts as the groups do.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    nodes = leaves.select(F.struct(*leaves.columns).alias("row"), tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"))
    proved = saved(_prove(_numbered(nodes, ["id", "digest"]).drop("id"), "subroot", block_levels))
    groups = proved.select("tree", "subroot").distinct().select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    top = _prove(_numbered(groups, ["group"]), "root", block_levels).select(F.col("group").alias("tree"), "root", F.col("proof").alias("rest"))
    return proved.join(top, "tree").select("row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))
