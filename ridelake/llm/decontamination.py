"""Benchmark passages in training documents, found in an FM-index per shard."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from ridelake.llm.common import saved
from ridelake.llm.fm_index import FMIndex

WINDOW_WORDS = 13
#: Benchmark text, in bytes, that tasks hold at a time.
BLOCK_BYTES = 8 << 20
#: Words that one index covers at most, unless a single document has more.
INDEX_WORDS = 1 << 21
#: ASCII letters in lower case and digits stay, other ASCII parts words; the rest belongs to words.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
HITS = "text_a long, text_b long, hits array<struct<start:long,end:long>>, item_ids array<string>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Phrases:
    """Distinct windows of benchmark items over a vocabulary of their words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple, set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                windows[tuple(ids[at : at + window])].add(item)
        self.items = list(windows.values())
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.table = np.zeros((len(windows), window), np.int64)
        for row, ids in zip(self.table, windows, strict=True):
            row[: len(ids)] = ids
        self.shortest = int(self.lengths.min()) if windows else window


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint spans that cover the same places, in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends, strict=True)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def search(documents: list[np.ndarray], phrases: Phrases) -> dict[int, tuple[list, list, set[str]]]:
    """Starts, ends and items of all phrases in ``documents``, by document number.

    ``documents`` are word ids, zero where the benchmark lacks the word.  Stretches of
    known words shorter than every phrase hold none, so the index leaves them out.
    """
    words = np.concatenate([np.append(ids, 0) for ids in documents])
    owner = np.repeat(np.arange(len(documents)), [len(ids) + 1 for ids in documents])
    first = np.cumsum([0] + [len(ids) + 1 for ids in documents])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], words != 0, [0]])))
    starts, ends = edge[::2], edge[1::2]
    long = ends - starts >= phrases.shortest
    places = np.zeros(len(words) + 1, np.int64)
    np.add.at(places, starts[long], 1)
    np.add.at(places, ends[long] + 1, -1)  # with the zero after each stretch
    places = np.flatnonzero(np.cumsum(places)[:-1])
    found: dict[int, tuple[list, list, set[str]]] = {}
    if not len(places):
        return found
    phrase, at = FMIndex(words[places], len(phrases.vocabulary)).find(phrases.table, phrases.lengths)
    at = places[at]
    for p, doc, start in zip(phrase.tolist(), owner[at].tolist(), (at - first[owner[at]]).tolist(), strict=True):
        starts_, ends_, items = found.setdefault(doc, ([], [], set()))
        starts_.append(start)
        ends_.append(start + int(phrases.lengths[p]))
        items |= phrases.items[p]
    return found


def _searcher(phrases: Phrases) -> Callable:
    """Hits of ``phrases`` in the texts that have any."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        get = phrases.vocabulary.get
        for batch in batches:
            at, ids, size = 0, [], 0
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                ids.append(np.array([get(word, 0) for word in words_of(text)], np.int64))
                size += len(ids[-1])
                if size > INDEX_WORDS or row == batch.num_rows - 1:
                    yield batch.slice(at, len(ids)), ids
                    at, ids, size = row + 1, [], 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, documents in shards(batches):
            found = search(documents, phrases)
            texts = shard.select(["text_a", "text_b"]).take(pa.array(found, pa.int64()))
            yield _hits(texts, [merged(starts, ends) for starts, ends, _ in found.values()], [names for *_, names in found.values()])

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [len(words_of(text)) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["doc_id", "text_a", "text_b"]).columns, pa.array(words, pa.int64())], ["doc_id", "text_a", "text_b", "n_words"]
        )


def _hits(texts: pa.RecordBatch, spans: list, items: list) -> pa.RecordBatch:
    spans = pa.array([[{"start": start, "end": end} for start, end in own] for own in spans], SPANS)
    return pa.RecordBatch.from_arrays(
        [*texts.columns, spans, pa.array([sorted(own) for own in items], pa.list_(pa.string()))], ["text_a", "text_b", "hits", "item_ids"]
    )


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from its hits in all blocks of the benchmark."""
    for batch in batches:
        spans, items = [], []
        for blocks in batch.column("found").to_pylist():
            own = [(span["start"], span["end"]) for block in blocks for span in block["hits"]]
            spans.append(merged([start for start, _ in own], [end for _, end in own]))
            items.append({item for block in blocks for item in block["item_ids"]})
        yield _hits(batch.select(["text_a", "text_b"]), spans, items)


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every run of ``window`` benchmark words in whole documents.

    Words are stretches of ASCII letters and digits, A-Z lower-cased, and of characters
    beyond ASCII.  An item of fewer words is one shorter phrase.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``hits`` (disjoint spans of words to remove, end
    exclusive) and ``item_ids`` (items that occur, as strings in order).

    A benchmark is searched for in blocks of about ``block_bytes``, one pass over the
    documents after the other, so its size bounds neither the driver's memory nor a task's.
    Each pass saves the hits alone; texts stay where they are.

    Null texts have no words and null items are skipped.  Repeated rows have the same hits,
    and repeated items count once.  An empty benchmark hits nothing.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.encode(F.col(item_text_col), "UTF-8").alias("text")
    ).where("item IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    text = F.col(text_col).cast("string")
    # Two hashes of 64 bits stand for a text.
    keys = [F.xxhash64(F.lit(salt), text).alias(f"text_{name}") for salt, name in enumerate("ab")]
    texts = docs.select(*keys, text.alias("text")).where("text IS NOT NULL")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r["item"], bytes(r["text"])) for r in rows], window)
        here = saved(texts.mapInArrow(_searcher(phrases), HITS))
        found = here if found is None else found.union(here)
    # Copies of a text have equal hits, which the set holds once before anything is shuffled.
    hits = found.groupBy("text_a", "text_b").agg(F.collect_set(F.struct("hits", "item_ids")).alias("found")).mapInArrow(_join_blocks, HITS)
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), *keys, text.alias("text")).mapInArrow(
        _count_words, "doc_id long, text_a long, text_b long, n_words long"
    )
    empty = {"hits": "array<struct<start:long,end:long>>", "item_ids": "array<string>"}
    return counted.join(hits, ["text_a", "text_b"], "left").select(
        "doc_id", "n_words", *(F.coalesce(c, F.lit([]).cast(kind)).alias(c) for c, kind in empty.items())
    )


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of a document's words are benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def hit_words():
    """Number of words within ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
