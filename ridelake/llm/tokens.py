"""Token ids of whole texts, and the exact histogram of documents by token count."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window
from tokenizers import Tokenizer

from ridelake.llm.common import saved

#: Distinct words whose ids a worker remembers before it starts dropping unused ones.
REMEMBERED_WORDS = 600_000
WORDS_PER_TEXT = 50
TEXTS_AT_ONCE = 32
LENGTHS_PER_BLOCK = 1024


def tokenizer_json(path: str) -> str:
    """A tokenizer file's content, which jobs send to their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TokenEncoder:
    """Encodes texts; ids are those of the tokenizer on the whole text.

    Tokenizers that drop white space see a text as a row of separate words, so each
    distinct word is encoded once and its ids are reused.  Where they also ignore case and
    set punctuation apart, so do words that differ in no more than that.  Others get
    whole texts.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        a, b, comma = self._whole("ab"), self._whole("b"), self._whole(",")
        marks = [mark for mark in "~^|" if len(self._whole(mark)) == 1]
        self.by_word = bool(marks) and all(self._whole(text) == a + b for text in ("ab b", " ab\n\n b "))
        self.folds = self._whole("Ab, B") == a + comma + b
        self.mark = marks[0] if marks else ""
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> None:
        """Many words at a time, parted by a mark of one id that none of them holds."""
        mark = self.mark.encode()
        plain = [word for word in words if mark not in word]
        groups = [plain[at : at + WORDS_PER_TEXT] for at in range(0, len(plain), WORDS_PER_TEXT)]
        texts = [(b" %b " % mark).join(group).decode() for group in groups]
        between = self._whole(self.mark)[0]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = [-4, *(4 * np.flatnonzero(ids == between)).tolist(), 4 * len(ids)]
            ids = ids.tobytes()
            self.words.update((w, ids[a + 4 : b]) for w, a, b in zip(group, ends, ends[1:], strict=False))
        for word in words:
            if mark in word:
                self.words[word] = np.array(self._whole(word.decode()), "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``; those long unused make room."""
        if len(self.words) > REMEMBERED_WORDS:
            self.older, self.words = self.words, {}
        known, older = self.words, self.older
        known[b""] = b""
        new = [word for word in words if word not in known]
        known.update((word, older[word]) for word in new if word in older)
        new = [word for word in new if word not in known]
        if self.folds:
            ended = [word for word in new if word[-1] in b",." and word[-2:-1].isalnum()]
            new = {word for word in new if word[-1] not in b",." or not word[-2:-1].isalnum()}
            new.update(word[:-1] for word in ended)
            new.update((b",", b"."))
            self._encode_words([word for word in new if word not in known])
            known.update((word, known[word[:-1]] + known[word[-1:]]) for word in ended)
        else:
            self._encode_words(new)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null."""
        if not self.by_word:
            for text in texts.to_pylist():
                yield np.array(self._whole(text or ""), "<u4")
            return
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            rows = []
            for text in texts.slice(at, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist():
                text = (text or b"").replace(b"\n", b" ")
                rows.append((text.lower() if self.folds else text).split(b" "))
            self._learn(set().union(*rows))
            for words in rows:
                yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text", extra_tokens: int = 0) -> DataFrame:
    """Exact histogram of documents by encoded length, with its suffix sums.

    ``tokenizer`` is a tokenizer file's content; ``extra_tokens`` are added to every
    document, such as an end mark.  Returns one row per distinct length ``tokens``:
    ``documents`` of that length, ``documents_from`` and ``tokens_from`` (documents at
    least that long and their tokens), ``truncated_tokens`` (the corpus total if every
    document were cut to that length) and ``share_within`` (share of documents no
    longer).  Null and empty texts count as documents without tokens of their own; an
    empty table gives no rows.

    Tasks count their own documents first, so the shuffle holds a row per task and
    length.  Sums run within blocks of lengths and then over the blocks' totals.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = TokenEncoder(tokenizer), Counter()
        for batch in batches:
            seen.update(len(ids) + extra_tokens for ids in encoder.encode(batch.column(0)))
        yield pa.RecordBatch.from_pydict(
            {"tokens": pa.array(seen.keys(), pa.int64()), "documents": pa.array(seen.values(), pa.int64())}
        )

    counts = saved(
        docs.select(text_col).mapInArrow(count, "tokens long, documents long")
        .groupBy("tokens").agg(F.sum("documents").alias("documents"))
        .withColumn("block", F.floor(F.col("tokens") / LENGTHS_PER_BLOCK))
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(
        F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("tokens")).alias("t")
    ).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_later"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_later"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("tokens"))
    documents_from = F.col("documents_later") + F.sum("documents").over(longer)
    tokens_from = F.col("tokens_later") + F.sum(F.col("documents") * F.col("tokens")).over(longer)
    return counts.join(blocks, "block").select(
        "tokens",
        "documents",
        documents_from.alias("documents_from"),
        tokens_from.alias("tokens_from"),
        (F.col("all_tokens") - tokens_from + F.col("tokens") * documents_from).alias("truncated_tokens"),
        ((F.col("all_documents") - documents_from + F.col("documents")) / F.col("all_documents")).alias(
            "share_within"
        ),
    )


def totals_at(lengths: DataFrame, limits: list[int]) -> DataFrame:
    """Documents cut and tokens left at each context limit, from ``token_lengths``.

    Returns ``max_tokens``, ``documents_cut`` and ``tokens_left``, a row per limit.
    """
    limit = lengths.sparkSession.createDataFrame([(x,) for x in limits], "max_tokens long")
    within = F.col("tokens") <= F.col("max_tokens")
    kept = F.col("documents") * F.least("tokens", "max_tokens")
    return lengths.crossJoin(F.broadcast(limit)).groupBy("max_tokens").agg(
        F.sum(F.when(within, 0).otherwise(F.col("documents"))).alias("documents_cut"),
        F.sum(kept).alias("tokens_left"),
    )
