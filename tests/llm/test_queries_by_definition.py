"""Every digest and count that the corpus queries return, worked out document by document."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pyspark.sql.functions as F
import pytest
import xxhash
from support import data_dir

from ridelake.llm import queries

SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    rows = queries.table(spark, folder, "documents").select("doc_id", "text").collect()
    return sorted((r["doc_id"], r["text"] or "") for r in rows)


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def _listed(spans, kinds):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted((s, kinds.index(k), e, k) for k, s, e in spans))


def test_near_duplicates(spark, folder, docs):
    prints = {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    while True:
        low = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
        if low == group:
            break
        group = low
    found = _rows(queries.near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id")
    assert found == sorted((doc, f"{p:016x}", group[doc]) for doc, p in prints.items())


def test_exact_duplicates(spark, folder, docs):
    groups = defaultdict(list)
    for doc, text in docs:
        groups[text.translate({ord(c): None for c in SPACE})].append((-len(text), doc))
    expected = [
        (doc, min(own)[1], len(own), doc == min(own)[1], _sha(text)) for text, own in groups.items() for _, doc in own
    ]
    found = _rows(queries.exact_duplicates(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert found == sorted(expected)


def test_personal_data_of_the_rules(spark, folder, docs, monkeypatch):
    monkeypatch.setattr(queries.personal_data, "train", lambda docs: None)
    kinds = ["email", "ip", "card", "phone"]

    def luhn(digits):
        doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
    }
    expected = []
    for doc, text in docs:
        spans = [
            (kind, m.start(), m.end())
            for kind, (pattern, passes) in rules.items()
            for m in re.finditer(pattern, text)
            if passes(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        counts = [sum(s[0] == kind for s in spans) for kind in kinds]
        expected.append((doc, *counts, _sha(_listed(spans, kinds)), _listed(spans, kinds)))
    found = _rows(queries.personal_data_spans(spark, folder), "doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans")
    assert found == sorted(expected)


def test_secrets(spark, folder, docs):
    kinds = ["assign", "access", "hex"]
    assign = re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    )
    expected = []
    for doc, text in docs:
        spans = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected.append((doc, *(sum(s[0] == kind for s in spans) for kind in kinds), _sha(_listed(spans, kinds))))
    found = _rows(queries.secret_spans(spark, folder), "doc_id", *(f"n_{k}" for k in kinds), "base_sha256")
    assert found == sorted(expected)


def test_repeated_passages(spark, folder, docs):
    earlier, expected = set(), []
    for doc, text in docs:
        data, gone = text.encode(), bytearray(len(text.encode()))
        strings = [hash(data[i : i + 50]) for i in range(len(data) - 49)]
        for i, string in enumerate(strings):
            if string in earlier:
                gone[i : i + 50] = b"\x01" * 50
        earlier.update(strings)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        expected.append((doc, len(data), sum(gone), runs, _sha(bytes(b for b, g in zip(data, gone, strict=True) if not g))))
    found = _rows(queries.repeated_passages_removed(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found == expected


def test_benchmark_leaks(spark, folder, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))

    windows = defaultdict(set)
    for item in queries.table(spark, folder, "benchmark").collect():
        own = words(item["text"])
        for at in range(max(1, len(own) - 12) if own and item["item_id"] is not None else 0):
            windows[tuple(own[at : at + 13])].add(str(item["item_id"]))
    sizes, expected = {len(w) for w in windows}, []
    for doc, text in docs:
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if (window := tuple(own[at : at + size])) in windows:
                    hit.update(range(at, at + size))
                    items |= windows[window]
        unfit = bool(hit) and 20 * len(hit) >= len(own)
        expected.append((doc, len(own), len(hit), len(items), _sha(",".join(sorted(items))), unfit))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert _rows(queries.benchmark_leaks(spark, folder), *columns) == sorted(expected)


def test_packed_sequences(spark, folder, docs):
    from tokenizers import Tokenizer

    whole, texts = Tokenizer.from_str(queries.tokenizer()), dict(docs)
    packed = queries.packed_sequences(spark, folder).orderBy("doc_id", "start").collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc, own in pieces.items():
        ids, at = [*whole.encode(texts[doc], add_special_tokens=False).ids, queries.END_ID], 0
        for r in own:
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + r["length"]])
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1] and length > 0
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_dedup_digest_is_the_texts(spark, folder):
    digests = queries.exact_duplicates(spark, folder).groupBy("text_sha256").agg(F.count_distinct("keep_id").alias("n"))
    assert digests.where("n > 1").count() == 0
