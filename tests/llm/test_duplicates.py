"""Exact, near and partial duplicates against brute force on small texts."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest
import xxhash

from ridelake.llm import exact_dedup, repeated_passages, simhash

SCHEMA = "doc_id long, text string, digest string, length int"
LONG = "".join(chr(97 + i * i % 23) for i in range(3000))
#: Nulls, empty texts, copies that differ in white space, repeated rows, shared passages.
TEXTS = [
    (5, "a b\tc", None, 1),
    (2, "abc", None, 1),
    (9, "a  b  c", None, 1),
    (3, "ABC", None, 1),
    (7, None, "x", None),
    (4, "", None, 1),
    (6, " \n", None, 1),
    (8, "é" * 60, None, 1),
    (10, "x" + "é" * 60, None, 1),
    (11, LONG, None, 1),
    (12, LONG[100:160] + "zz" + LONG[500:2500] + " end", None, 1),
    (13, "a" * 200, None, 1),
    (14, "b" + "a" * 70, None, 1),
    (None, LONG, None, 1),
    (15, LONG, None, 1),
    (15, LONG, None, 1),
]


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_exact_duplicates(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    got = rows(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept")
    squeeze = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    want = []
    for doc_id, text, *_ in TEXTS:
        group = [(-len(t or ""), i) for i, t, *_ in TEXTS if i is not None and squeeze(t) == squeeze(text)]
        keep, size = (doc_id, 1) if doc_id is None else (min(group)[1], len(group))
        want.append((doc_id, keep, size, keep == doc_id))
    assert got == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 256)
    docs = spark.createDataFrame(TEXTS, SCHEMA).repartition(3)
    got = {(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in repeated_passages.remove_repeated(docs).collect()}
    want, seen = set(), {}
    for doc_id, text, *_ in sorted(TEXTS, key=lambda r: r[0] or 0):
        data = (text or "").encode()
        hit = bytearray(len(data))
        for at in range(len(data) - 49) if doc_id is not None else ():
            if seen.setdefault(data[at : at + 50], doc_id) < doc_id:
                hit[at : at + 50] = b"\1" * 50
        want.add((doc_id, len(data), bytes(b for b, h in zip(data, hit, strict=True) if not h)))
    assert got == want
    assert repeated_passages.remove_repeated(docs.limit(0)).count() == 0


def brute_fingerprint(text):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ["", None, "One", "one TWO", "é É b c d", " a\tb\nc  d e ", "x y z w", LONG]:
        assert simhash.fingerprint(text.encode() if text else text) == brute_fingerprint(text)


def components(prints, bits):
    group = list(range(len(prints)))
    for i, a in enumerate(prints.tolist()):
        for j in range(i):
            if (a ^ int(prints[j])).bit_count() <= bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def crowd(rng, size):
    """Random fingerprints, and a crowd within a few bits of one."""
    near = np.full(size, 0x0123456789ABCDEF, np.uint64)
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, size, np.uint64)
    return np.unique(np.concatenate([rng.integers(0, 2**64, size, np.uint64), near]))


def test_vantage_point_tree_finds_every_link():
    rng = np.random.default_rng(5)
    for bits in (0, 1, 2, 3):
        prints = crowd(rng, 400)
        assert simhash.link_near(prints, bits).tolist() == components(prints, bits)
        nodes = simhash.build_tree(prints[::5], 3)
        row, shard = simhash.shards_of(prints, nodes, bits)
        homes = [set(shard[row == i].tolist()) for i in range(len(prints))]
        for i in range(0, len(prints), 7):
            for j in np.flatnonzero(simhash.distance(prints, prints[i]) <= bits):
                assert homes[i] & homes[j]


def test_near_duplicates(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [(i, " ".join(words[:i] + ["new"] + words[i + 1 :]) if i else " ".join(words)) for i in range(0, 40, 4)]
    texts += [(100, "quite another text"), (101, None), (102, ""), (None, None), (103, "QUITE another text"), (103, "QUITE another text")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = simhash.near_duplicates(docs, shard_rows=3).collect()
    prints = np.array([brute_fingerprint(t) for _, t in texts], np.uint64)
    group = components(prints, 2)
    want = []
    for (doc_id, _), g in zip(texts, group, strict=True):
        want.append((doc_id, min(i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None)))
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", range(5))
def test_crowded_fingerprints_link_at_any_distance(max_bits):
    """Fingerprints within five bits of one value, which no radius parts well."""
    rng = np.random.default_rng(max_bits)
    flips = [sum({1 << int(bit) for bit in rng.integers(0, 64, rng.integers(0, 6))}) for _ in range(1500)]
    prints = rng.permutation(np.unique(np.array(flips, np.uint64) ^ np.uint64(0x0123456789ABCDEF)))
    want = simhash.Groups(len(prints))
    want.link(*np.nonzero(simhash.distance(prints[:, None], prints[None, :]) <= max_bits))
    crowd = simhash.Groups(len(prints))
    simhash._link_crowd(crowd, np.arange(len(prints)), prints, max_bits)
    assert (crowd.of == want.of).all() and (simhash.link_near(prints, max_bits) == want.of).all()
