"""Toxicity scores learnt from confirmed toxic and unlabelled texts."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from ridelake.llm.common import ids_and_texts

#: Texts read to fit the classifier, at most.
MAX_POSITIVES, MAX_UNLABELLED = 4000, 8000
FEATURES = 512
#: Standard deviations by which a feature's rates must differ; of a million features without
#: any bearing, less than one gets there.
MIN_DEVIATIONS = 7
BUCKETS = 1 << 20
#: Stems show in inflected words that a text need not share with any other.
STEM_LETTERS = (4, 6)
STEPS, RATE, DECAY = 300, 0.05, 2e-4
REMEMBERED_WORDS = 500_000
WORD = re.compile(r"[^\W\d_]+")


class WordFeatures:
    """Features of a text: buckets of its words and their stems, and which of them it has again.

    A clean text may hold one word that begins like an insult; toxic texts go on.  So a bucket
    met more than once gives a second feature, ``BUCKETS`` higher.
    """

    def __init__(self, only: set[int] | None = None):
        self.only = None if only is None else {feature % BUCKETS for feature in only}
        self.words: dict[str, tuple[int, ...]] = {}

    def _buckets(self, word: str) -> tuple[int, ...]:
        names = {word, *(word[:k] + "-" for k in STEM_LETTERS if len(word) > k)}
        found = {zlib.crc32(name.encode("utf-8", "replace")) % BUCKETS for name in names}
        return tuple(found if self.only is None else found & self.only)

    def __call__(self, text: str | None) -> set[int]:
        once: set[int] = set()
        again: set[int] = set()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        for word, times in Counter(WORD.findall((text or "").lower())).items():
            buckets = self.words.get(word)
            if buckets is None:
                buckets = self.words[word] = self._buckets(word)
            if buckets:
                again.update(buckets if times > 1 else once.intersection(buckets))
                once.update(buckets)
        return once | {bucket + BUCKETS for bucket in again}


@dataclass
class ToxicityModel:
    """Log-odds of toxicity: ``bias`` plus the weights of the features a text has."""

    bias: float
    weights: dict[int, float] = field(default_factory=dict)

    def score(self, features: set[int]) -> float:
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights.get(f, 0.0) for f in features))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Non-negative positive-unlabelled learning of a logistic classifier.

    With ``prior`` p the risk is p*E+[loss(toxic)] + max(0, Eu[loss(clean)] - p*E+[loss(clean)]).
    The second part estimates the clean texts' risk from unlabelled ones; where a batch
    of steps drives it below zero, the classifier has begun to memorise them, and the
    step goes back up that part instead.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    if not positive or not unlabelled:
        return ToxicityModel(float(np.log(prior / (1 - prior))))
    counts = np.zeros((2, 2 * BUCKETS), np.int32)
    for count, side in zip(counts, (positive, unlabelled), strict=True):
        for features in side:
            count[features] += 1  # a text has each feature once
    seen = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, seen]
    both = counts.sum(axis=0) / (len(positive) + len(unlabelled))
    spread = both * (1 - both) * (1 / len(positive) + 1 / len(unlabelled))
    apart = np.abs(counts[0] / len(positive) - counts[1] / len(unlabelled)) / np.sqrt(spread + 1e-12)
    chosen = np.argsort(-apart)[:FEATURES]
    chosen = np.sort(seen[chosen[apart[chosen] >= MIN_DEVIATIONS]])

    def table(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen) + 1), np.float32)
        out[:, -1] = 1
        for row, found in zip(out, texts, strict=True):
            row[:-1] = np.isin(chosen, found)
        return out

    toxic, other = table(positive), table(unlabelled)
    weights = np.zeros(len(chosen) + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p, u = toxic @ weights, other @ weights
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean = _sigmoid(u) @ other / len(other) - prior * (_sigmoid(p) @ toxic) / len(toxic)
        if clean_risk >= 0:
            slope = prior * ((_sigmoid(p) - 1) @ toxic) / len(toxic) + clean
        else:
            slope = -clean
        slope[:-1] += DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(float(weights[-1]), dict(zip(chosen.tolist(), weights[:-1].tolist(), strict=True)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit a classifier on ``docs``, of which ``labels`` confirms some as toxic.

    At most ``max_positives`` confirmed texts and ``max_unlabelled`` texts of any kind are
    read, chosen by a hash of their ids; labels of the latter are not looked at.  The share
    of toxic texts comes from all labels.  Tasks turn texts into feature numbers, so the
    driver gets no text.  Rows with a null id or label are not used.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("toxic IS NOT NULL")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("id")
    some = labels.where("toxic = 1").select("id").distinct().orderBy(order, "id").limit(max_positives)
    rest = docs.select(F.col(id_col).alias("id")).where("id IS NOT NULL").orderBy(order, "id").limit(max_unlabelled)
    chosen = some.withColumn("confirmed", F.lit(True)).union(rest.withColumn("confirmed", F.lit(False)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = WordFeatures()
        for batch in batches:
            found = [sorted(find(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("confirmed"), pa.array(found, pa.list_(pa.int32()))], ["confirmed", "features"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "id").select("confirmed", "text")
        .mapInArrow(features, "confirmed boolean, features array<int>").toArrow()
    )
    confirmed, features_of = rows["confirmed"], rows["features"]
    sides = [
        [found.values.to_numpy() for found in features_of.filter(pc.equal(confirmed, side))] for side in (True, False)
    ]
    return fit_pu(*sides, float(prior))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text alone.

    Null and empty texts get the score of a text without features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = WordFeatures(set(model.weights))
        for batch in batches:
            scores = [model.score(find(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    docs = ids_and_texts(docs, id_col, text_col)
    return docs.mapInArrow(run, "doc_id long, score double")
