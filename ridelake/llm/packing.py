"""Pack tokenised documents into fixed windows with a bounded number kept open."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ridelake.llm.common import ids_and_texts, saved
from ridelake.llm.tokens import TokenEncoder

WINDOW = 2048
OPEN_WINDOWS = 64
#: Pieces from unfinished windows that one task packs again at most, on average.
MERGE_PIECES = 20_000
PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
SPARK_PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, sequence_id long, offset long"
)
Piece = tuple


class OpenWindows:
    """A fixed number of open windows; pieces go where they leave least room."""

    def __init__(self, size: int, most: int, series: int):
        self.size, self.most = size, most
        self.open: list[tuple[int, list[Piece]]] = []
        self.number = ((TaskContext.get().partitionId() << 32) * 2) + series if TaskContext.get() else series

    def _close(self, pieces: list[Piece]) -> Iterator[Piece]:
        at = 0
        for piece in pieces:
            yield (*piece, self.number, at)
            at += piece[2]
        self.number += 2

    def add(self, piece: Piece) -> Iterator[Piece]:
        """Place one piece; yields the pieces of a window that this fills or pushes out."""
        fits = [i for i, (used, _) in enumerate(self.open) if used + piece[2] <= self.size]
        if fits:
            used, pieces = self.open.pop(max(fits, key=lambda i: self.open[i][0]))
        else:
            if len(self.open) == self.most:
                yield from self._close(self.open.pop(max(range(self.most), key=lambda i: self.open[i][0]))[1])
            used, pieces = 0, []
        pieces.append(piece)
        if used + piece[2] == self.size:
            yield from self._close(pieces)
        else:
            self.open.append((used + piece[2], pieces))

    def rest(self, close: bool) -> Iterator[Piece]:
        """Pieces of the windows still open: closed as they are, or without a place."""
        for _, pieces in self.open:
            yield from self._close(pieces) if close else ((*piece, None, None) for piece in pieces)


def _batches(pieces: Iterator[Piece], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for piece in pieces:
        held.append(piece)
        if len(held) == rows:
            yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, p, strict=True)) for p in held], PIECE)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, p, strict=True)) for p in held], PIECE)


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document's ids, then ``end_id``, into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``ids`` (those bytes if ``with_ids``, else null), ``sequence_id`` and
    ``offset`` there.  Offsets run from 0 without gaps; what a sequence lacks is padding.

    Documents longer than a window fill whole windows and leave one remainder.  Each
    partition keeps ``open_windows`` open, puts a piece where it leaves least room, and
    closes the fullest when none has room.  Windows open at a partition's end are
    dissolved and their pieces packed again, largest first, in far fewer partitions.

    Null and empty texts become the end id alone.  Null ids and repeated rows are packed
    like any others.  An empty table gives no rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = TokenEncoder(tokenizer)
        for batch in batches:
            texts = encoder.encode(batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = np.append(ids, np.array([end_id], "<u4"))
                for start in range(0, len(ids), window):
                    part = ids[start : start + window].tobytes()
                    yield doc_id, start, len(part) // 4, zlib.crc32(part), len(ids), part if with_ids else None

    def dissolved(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in PIECE.names[:6]), strict=True)

    def packed(pieces: Callable, series: int, close: bool) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = OpenWindows(window, open_windows, series)

            def placed() -> Iterator[Piece]:
                for piece in pieces(batches):
                    yield from windows.add(piece)
                yield from windows.rest(close)

            return _batches(placed())

        return run

    docs = ids_and_texts(docs, id_col, text_col)
    first = saved(docs.mapInArrow(packed(encoded, 0, close=False), SPARK_PIECE))
    left = first.where("sequence_id IS NULL")
    tasks = 1 + left.count() // MERGE_PIECES
    merged = (
        left.repartition(tasks)
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(packed(dissolved, 1, close=True), SPARK_PIECE)
    )
    return first.where("sequence_id IS NOT NULL").union(merged)
