"""SimHash near-duplicates, joined through vantage-point trees over Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import DataFrame

from ridelake.llm.common import components, ids_and_texts, saved

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints that one shard holds of its own, on average.
SHARD_ROWS = 1 << 16
#: Fingerprints read to place the tree's vantage points and radii: so many per shard, and in all.
SAMPLE_PER_SHARD, SAMPLE_ROWS = 64, 1 << 18
LEAF_ROWS = 256
PART = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text, A-Z lower-cased, over shingles of its words.

    A bit is set where over half of the shingles' XXH64 hashes have it.  Fewer words
    than a shingle's make one shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = np.frombuffer(joined := b" ".join(words), np.uint8)
    gaps = np.flatnonzero(line == 32)
    starts = np.append(0, gaps + 1)
    ends = np.append(gaps, len(line))[min(shingle_words, len(words)) - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), PART):
        spans = zip(starts[at : at + PART].tolist(), ends[at : at + PART].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(a ^ b)


def _split(prints: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point and the radius that halves ``prints``."""
    point = prints[len(prints) // 2]
    return point, int(np.median(distance(prints, point)))


def build_tree(sample: np.ndarray, depth: int) -> list[tuple[np.uint64, int]]:
    """Top of a vantage-point tree in heap order: node n has children 2n+1 and 2n+2."""
    nodes, groups = [], [sample]
    while len(nodes) < 2**depth - 1:
        group = groups[len(nodes)]
        point, radius = _split(group) if len(group) else (np.uint64(0), 32)
        near = distance(group, point) <= radius
        nodes.append((point, radius))
        groups += [group[near], group[~near]]
    return nodes


def shards_of(prints: np.ndarray, nodes: list, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``prints`` and the shards that hold them.

    A print goes to its own side of every vantage point.  By the triangle inequality a
    partner inside the radius is at most ``max_bits`` nearer, so prints within that
    margin outside are also sent inside; every pair then meets in some shard.
    """
    rows, at = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    points, radii = np.array([n[0] for n in nodes], np.uint64), np.array([n[1] for n in nodes], np.int64)
    while len(nodes) and len(at) and at[0] < len(nodes):  # all rows are on one level
        far = distance(prints[rows], points[at]) - radii[at].astype(np.int64)
        margin = (far > 0) & (far <= max_bits)
        rows = np.concatenate([rows, rows[margin]])
        at = np.concatenate([2 * at + 1 + (far > 0), 2 * at[margin] + 1])
    return rows, at


class Groups:
    """Disjoint groups of rows, each named by its smallest row."""

    def __init__(self, rows: int):
        self.of = np.arange(rows)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.of[a], self.of[b]
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(self.of, b, a)
            while (self.of != (up := self.of[self.of])).any():
                self.of = up


def link_near(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Group distinct ``prints`` that chains of ``max_bits`` or fewer differing bits connect.

    A vantage-point tree prunes branches through triangle bounds until a branch is
    small enough to compare outright.  Where prints crowd so closely that no radius
    parts them, they are matched through their neighbours at half the distance instead, or
    outright if that is less work, so time stays in proportion to their number.
    """
    groups, todo = Groups(len(prints)), [np.arange(len(prints))]
    while todo:
        rows = todo.pop()
        here = prints[rows]
        if len(rows) <= LEAF_ROWS:
            a, b = np.nonzero(np.triu(distance(here[:, None], here[None, :]) <= max_bits, 1))
            groups.link(rows[a], rows[b])
            continue
        point, radius = _split(here)
        far = distance(here, point).astype(np.int64) - radius
        inside, outside = far <= max_bits, far > 0
        if max(inside.sum(), outside.sum()) < 0.9 * len(rows):
            todo += [rows[inside], rows[outside]]
        elif len(rows) > sum(comb(64, bits) for bits in range((max_bits + 1) // 2 + 1)):
            _link_crowd(groups, rows, here, max_bits)
        else:
            for at in range(0, len(rows), LEAF_ROWS):
                a, b = np.nonzero(distance(here[at : at + LEAF_ROWS, None], here[None, :]) <= max_bits)
                groups.link(rows[a + at], rows[b])
    return groups.of


def _link_crowd(groups: Groups, rows: np.ndarray, prints: np.ndarray, max_bits: int) -> None:
    """Link prints at most ``max_bits`` apart: those that share a value halfway between them.

    For an odd number of bits the value is one bit nearer to one of the two.
    """
    nearer, farther = max_bits // 2, (max_bits + 1) // 2
    bits = [np.uint64(1) << np.uint64(n) for n in range(64)]
    flips = [sum(some, np.uint64(0)) for n in range(farther + 1) for some in combinations(bits, n)]
    near_flips = sum(comb(64, n) for n in range(nearer + 1))
    parts = 1 + len(rows) * len(flips) // (1 << 22)
    for part in range(parts):
        values, who, near = [], [], []
        for number, flip in enumerate(flips):
            value = prints ^ flip
            mine = value % np.uint64(parts) == part
            values.append(value[mine])
            who.append(rows[mine])
            near.append(np.full(len(who[-1]), number < near_flips))
        values, who, near = np.concatenate(values), np.concatenate(who), np.concatenate(near)
        order = np.argsort(values, kind="stable")  # of a value's prints, the nearest comes first
        values, who, near = values[order], who[order], near[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
        first = np.repeat(first, np.diff(np.append(first, len(values))))
        linked = near[first]
        groups.link(who[linked], who[first[linked]])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint holding the 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    docs = ids_and_texts(docs, id_col, text_col)
    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Group documents whose fingerprints chains of ``max_bits`` or fewer bits connect.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest doc_id reachable.  Documents without words have fingerprint zero and link
    like any others.  Rows with a null id keep their fingerprint, but name no group; a
    group of only such rows has a null ``component_id``.  Repeated rows change nothing.

    Copies share a fingerprint and are joined as one.  The top of a vantage-point tree,
    placed by a bounded sample, deals fingerprints to shards; those near a boundary go to
    both sides, so no pair is lost.  A shard returns one link per fingerprint at most,
    not its pairs.
    """
    spark = docs.sparkSession
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rows = firsts.count()
    shards = max(rows / shard_rows, min(spark.sparkContext.defaultParallelism, rows / 1024))
    depth = int(np.ceil(np.log2(max(1, shards))))
    sample = (
        firsts.orderBy(F.xxhash64("fingerprint")).limit(min(SAMPLE_ROWS, SAMPLE_PER_SHARD * 2**depth))
        .select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64)
    )
    nodes = build_tree(sample.view(np.uint64), depth)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at, shard = shards_of(frame["fingerprint"].to_numpy(np.int64).view(np.uint64), nodes, max_bits)
            yield frame.iloc[at].assign(shard=shard)

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("first_id", ignore_index=True)
        ids = frame["first_id"].to_numpy()
        group = link_near(frame["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        linked = group != np.arange(len(group))
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]]})

    links = (
        firsts.where("first_id IS NOT NULL")
        .mapInPandas(deal, "fingerprint long, first_id long, shard long")
        .groupBy("shard").applyInPandas(link, "a long, b long")
    )
    named = firsts.join(components(links), firsts["first_id"] == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
