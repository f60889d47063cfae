"""Passages that documents share, by bucket-pointer refinement of their positions.

Sorting every suffix of a corpus only to the depth of a match, as a suffix array with
bucket pointers does, needs no more than bucket identifiers: a position's bucket at twice
the depth is the pair of its own bucket and that of the position one depth later.  Hashes
serve as identifiers here, so that tasks agree on them without a common sort.

Positions start in buckets of 25-byte strings, of which only one in some thirteen need be
looked at: the least hash among those within each 50-byte string.  Buckets that a single
document holds are done with.  The rest are refined twice, by whole stretches of text
around the position and then by single 50-byte strings, each time only where the step
before left a choice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from ridelake.llm.common import ids_and_texts, saved

DEPTH = 25
MATCH = 2 * DEPTH
#: Text, in bytes, whose positions a task holds at a time, and whose positions a shard gets.
SLICE_BYTES = 2 << 20
SHARD_BYTES = 16 << 20
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(25).integers(0, 2**64, 256, np.uint64)
#: Bytes kept of each column of a record: bucket, string in it, document, start and length.
WIDTHS = (4, 5, 8, 4, 4)
DEALT = "shard long, open binary, settled binary"


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any stretch of ``data`` from running sums."""

    def __init__(self, data: bytes):
        size = 1 << max(1, len(data)).bit_length()
        self.back = _powers(pow(BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[np.frombuffer(data, np.uint8)] * _powers(BASE, size)[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])


def stretches(data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split the 50-byte strings of joined texts into runs that share their least bucket.

    Returns each run's bucket, hash of all its text, place in ``data`` and number of strings.
    """
    firsts = np.cumsum(sizes) - sizes
    if len(data) < MATCH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = Hashes(data)
    buckets = hashes.of(np.arange(len(data) - DEPTH + 1), DEPTH)
    width, count = MATCH - DEPTH + 1, len(data) - MATCH + 1
    blocks = np.append(buckets, np.full(-len(buckets) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1 :][:count])

    long = sizes >= MATCH
    inside = np.zeros(len(data) + 1, np.int64)
    inside[firsts[long]] += 1
    inside[(firsts + sizes)[long] - MATCH + 1] -= 1
    inside = np.cumsum(inside)[:count] > 0
    new = np.append(True, least[1:] != least[:-1]) | ~inside
    new[firsts[firsts < count]] = True
    edges = np.append(np.flatnonzero(new), count)
    starts, lengths = edges[:-1], np.diff(edges)
    starts, lengths = starts[inside[starts]], lengths[inside[starts]]
    return _mixed(least[starts]), hashes.of(starts, lengths + MATCH - 1), starts, lengths


def _pack(columns: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    """Columns as bytes, those of equal weight together, which compress well."""
    return b"".join(
        np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, :w].T.tobytes()
        for c, w in zip(columns, widths, strict=True)
    )


def _unpack(blobs: list[bytes], widths: tuple[int, ...]) -> list[np.ndarray]:
    sizes = [len(blob) // sum(widths) for blob in blobs]
    columns = [np.zeros((sum(sizes), 8), np.uint8) for _ in widths]
    row = 0
    for blob, size in zip(blobs, sizes, strict=True):
        at = 0
        for column, width in zip(columns, widths, strict=True):
            part = np.frombuffer(blob, np.uint8, size * width, at)
            column[row : row + size, :width] = part.reshape(width, size).T
            at += size * width
        row += size
    return [column.view(np.int64).ravel() for column in columns]


def _first_holders(bucket: np.ndarray, string: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Order by bucket, string and document; where each string begins; its first holder's rows."""
    order = np.lexsort((doc, string, bucket))
    bucket, string, doc = bucket[order], string[order], doc[order]
    new = np.append(True, (bucket[1:] != bucket[:-1]) | (string[1:] != string[:-1]))[: len(doc)]
    low = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc
    return order, new, doc == low


def _deal(columns: list[np.ndarray], shards: int) -> Iterator[dict]:
    """Records by shard of their bucket; of a string's holders only the first stays open."""
    bucket, string, *rest = columns
    shard = (bucket >> np.uint64(32)) % np.uint64(shards)
    bucket = bucket & np.uint64(2**32 - 1)
    string = string & np.uint64(2**40 - 1)
    order, _, first = _first_holders(bucket + (shard << np.uint64(32)), string, rest[0])
    columns = [c[order] for c in (bucket, string, *rest)]
    shard = shard[order]
    by_place = np.lexsort((columns[3], columns[2], shard))
    columns, shard, first = [c[by_place] for c in columns], shard[by_place], first[by_place]
    edges = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)]), len(shard))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        held, mine = first[a:b], [c[a:b] for c in columns]
        yield {
            "shard": int(shard[a]),
            "open": _pack([c[held] for c in mine], WIDTHS),
            "settled": _pack([c[~held] for c in mine[2:]], WIDTHS[2:]),
        }


def _settle(buckets: int) -> Callable:
    """Per shard: strings that a smaller document also holds are settled; where a bucket
    has several strings, those of their first holders stay open for the next step."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        bucket, string, doc, start, length = _unpack(list(frame["open"]), WIDTHS)
        order, new, first = _first_holders(bucket, string, doc)
        bucket, doc, start, length = bucket[order], doc[order], start[order], length[order]
        edge = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
        nth = np.cumsum(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]) - 1
        several = np.add.reduceat(new.astype(np.int64), edge)[nth] > 1 if len(edge) else first
        if len(edge):
            several &= (np.minimum.reduceat(doc, edge) != np.maximum.reduceat(doc, edge))[nth]
        known = _unpack(list(frame["settled"]), WIDTHS[2:])
        sides = {
            "open": [c[first & several] for c in (doc, start, length)],
            "settled": [np.append(c[~first], k) for c, k in zip((doc, start, length), known, strict=True)],
        }
        rows = []
        for part in range(buckets):
            mine = {k: [c[v[0] % buckets == part] for c in v] for k, v in sides.items()}
            if any(len(v[0]) for v in mine.values()):
                rows.append({"shard": part} | {k: _pack(v, WIDTHS[2:]) for k, v in mine.items()})
        return pd.DataFrame(rows, columns=["shard", "open", "settled"])

    return run


def _by_document(frame: pd.DataFrame) -> pd.DataFrame:
    """Places per document: starts and lengths in turn, adjoining ones as one."""
    found: dict[int, dict[str, list]] = {}
    for side in ("open", "settled"):
        doc, start, length = _unpack(list(frame[side]), WIDTHS[2:])
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], (start + length)[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != end[:-1]))[: len(doc)]
        doc, places = doc[new], np.stack([start[new], end[np.append(new[1:], True)[: len(new)]] - start[new]], axis=1)
        edges = np.append(np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[: len(doc)]), len(doc))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            found.setdefault(int(doc[a]), {"open": [], "settled": []})[side] = places[a:b].ravel().tolist()
    return pd.DataFrame([{"doc_id": d} | v for d, v in found.items()], columns=["doc_id", "open", "settled"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """(doc_id, offset, bytes, other columns) of texts, so many bytes at a time; parts of
    longer texts overlap by what a match across them needs."""
    held, size = [], 0
    for batch in batches:
        columns = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in batch.columns]
        for doc_id, text, *more in zip(*columns):
            data = text.as_py() or b""
            for at in range(0, max(1, len(data) - MATCH + 1), SLICE_BYTES):
                part = data[at : at + SLICE_BYTES + MATCH - 1]
                held.append((doc_id.as_py(), at, part, *more))
                size += len(part)
                if size >= SLICE_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _refine(records: DataFrame, shards: int) -> DataFrame:
    places = "shard long, open binary, settled binary"
    settled = records.groupBy("shard").applyInPandas(_settle(shards), places)
    return settled.groupBy("shard").applyInPandas(
        _by_document, "doc_id long, open array<int>, settled array<int>"
    )


def spans_of(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint spans that cover the same places, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[new], ends[np.append(new[1:], True)[: len(new)]] if len(new) else ends


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove text that a document with a smaller id also has, in matches of 50 bytes or more.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (removed stretches of
    the UTF-8 text, end exclusive) and ``kept`` (the bytes that remain).  Matches are judged
    on the input, may overlap and never cross documents.

    Null texts count as empty.  Rows with a null id come before or after no other: they stay
    whole and remove nothing.  Rows that repeat an id are one document, so they remove
    nothing from each other; places found in one apply to all.

    Tasks send only the first holder of each string they meet, so a passage in a third of
    all documents reaches its shard once per slice of text.
    """
    docs = ids_and_texts(docs, id_col, text_col)
    named = docs.where("doc_id IS NOT NULL")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def first_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _slices(batches):
            sizes = np.array([len(part) for _, _, part in held], np.int64)
            bucket, string, start, length = stretches(b"".join(part for _, _, part in held), sizes)
            firsts = np.cumsum(sizes) - sizes
            owner = np.searchsorted(firsts, start, "right") - 1
            doc = np.array([d for d, _, _ in held], np.int64)[owner]
            start = start - firsts[owner] + np.array([at for _, at, _ in held], np.int64)[owner]
            yield pa.RecordBatch.from_pylist(list(_deal([bucket, string, doc, start, length], shards)), _dealt())

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _slices(batches):
            found = []
            for doc_id, at, part, places in held:
                start, length = np.array(places.as_py(), np.int64).reshape(-1, 2).T
                every = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
                every = np.unique(every[(every >= at) & (every + MATCH <= at + len(part))])
                if len(every):
                    hashes = Hashes(part)
                    own, later = (hashes.of(every - at + step, DEPTH) for step in (0, DEPTH))
                    pair = _mixed(own ^ (later * np.uint64(BASE)))
                    found.append((pair, _mixed(own + pair), np.full(len(every), doc_id), every, np.ones_like(every)))
            if found:
                columns = [np.concatenate(column) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_pylist(list(_deal(columns, shards)), _dealt())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, *places in zip(*batch.columns):
                data = text.cast(pa.binary()).as_py() or b""
                runs = np.array([x for p in places for x in p.as_py() or ()], np.int64).reshape(-1, 2)
                starts, ends = spans_of(runs[:, 0], np.minimum(runs.sum(axis=1) + MATCH - 1, len(data)))
                spans = [(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if a < b]
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                row = {"doc_id": doc_id.as_py(), "n_bytes": len(data), "kept": kept}
                yield pa.RecordBatch.from_pylist(
                    [row | {"spans": [{"start": a, "end": b} for a, b in spans]}], _result()
                )

    found = saved(_refine(named.mapInArrow(first_buckets, DEALT), shards))
    unsure = named.join(found.where(F.size("open") > 0).select("doc_id", "open"), "doc_id")
    last = _refine(unsure.mapInArrow(single_strings, DEALT), shards)
    whole = named.join(found.select("doc_id", "settled"), "doc_id", "left").join(
        last.select("doc_id", F.col("settled").alias("more")), "doc_id", "left"
    )
    none = F.lit(None).cast("array<int>")
    rest = docs.where("doc_id IS NULL").select("doc_id", "text", none.alias("settled"), none.alias("more"))
    return whole.union(rest).mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )


def _dealt() -> pa.Schema:
    return pa.schema([("shard", pa.int64()), ("open", pa.binary()), ("settled", pa.binary())])


def _result() -> pa.Schema:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())]
    )
