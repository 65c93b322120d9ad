"""A text quality classifier learned from positive and unlabelled documents.

Trusted good documents are the positives. Unlabelled web text is a mixture of good and bad,
of which the share of good ones is estimated. Training minimises the non-negative unbiased
risk: what the unlabelled text says about bad documents is its own risk less the part that
the positives explain, and that difference may not turn negative, which stops overfitting.

The model is small and fitted on bounded samples; scoring reads every text in place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import words_of

#: Size of the hidden layer, steps of training, and rows of each kind in a step.
HIDDEN, STEPS, BATCH = 24, 3_000, 512
#: ASCII marks whose number for each word is looked at.
MARKS = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, prior: float | None = None
) -> QualityModel:
    """Learn to tell good texts from ``labels`` (``doc_id``, ``quality``) of some documents.

    Documents labelled 1 are the positives; ``docs``, whatever their labels, are the unlabelled
    text. About ``max_rows`` of each are used, chosen by a hash of their doc_id. The share of good
    documents is ``prior``, or else that among the labelled ones.

    Rows with a null doc_id or label are passed over; of several labels of a document the highest
    counts. Without labels the share is taken as a half; without positives every text scores it.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    count, good_count = marks.agg(F.count("*"), F.sum("quality")).first()
    if prior is None:
        prior = min(max(good_count / count, 0.01), 0.99) if count else 0.5
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    good_ids = marks.where("quality = 1").where(_chosen(max_rows, good_count or 1)).select("doc_id")
    good = _features_of(texts.join(F.broadcast(good_ids), "doc_id"))  # about max_rows ids
    mixed = _features_of(texts.where(_chosen(max_rows, docs.count())))
    return QualityModel(good, mixed, float(prior))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1 and higher for better texts, of every row.

    A null text scores like an empty one. Repeated rows and null ids are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.scores(batch.column(1)))], names=["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(batch.schema.get_field_index("text"))) >= least))

    return docs.mapInArrow(kept, docs.schema)


def _chosen(wanted: int, count: int) -> Column:
    """True for about ``wanted`` of ``count`` ids, the same in every run."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, wanted / max(count, 1)) * (1 << 30))


def _features_of(docs: DataFrame) -> np.ndarray:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["features"])

    rows = docs.select("text").mapInArrow(described, "features binary").collect()
    return np.array([np.frombuffer(r.features) for r in rows]).reshape(len(rows), len(features("")))


def features(text: str | None) -> np.ndarray:
    """What a whole text is made of: kinds of characters, marks for each word, and repetition."""
    letters = np.bincount(np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    words, lines = words_of(text), (text or "").split("\n")
    size, count = max(int(letters.sum()), 1), max(len(words), 1)
    kinds = [letters[a:b].sum() / size for a, b in ((65, 91), (97, 123), (48, 58), (128, 256), (32, 33), (10, 11))]
    often = [n / count for _, n in Counter(words).most_common(2)]
    return np.array([
        *kinds,
        *np.sqrt(np.minimum(letters[MARKS] / count, 4)),
        len(set(words)) / count,
        len(set(zip(words, words[1:], strict=False))) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        *often, *[0.0] * (2 - len(often)),
        len(set(lines)) / len(lines),
        np.log1p(len(words)) / 10,
        np.log1p(size / count) / 3,
    ])


class QualityModel:
    """A network with one hidden layer, fitted by the non-negative unbiased risk."""

    def __init__(self, good: np.ndarray, mixed: np.ndarray, prior: float, seed: int = 0) -> None:
        self.prior = prior
        self.trained = len(good) > 0 and len(mixed) > 0
        if not self.trained:
            return
        self.mean, self.scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-2
        good, mixed = self._levelled(good), self._levelled(mixed)
        rng = np.random.default_rng(seed)
        width = good.shape[1]
        self.weights = [
            rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN),
            rng.normal(0, HIDDEN**-0.5, HIDDEN), np.array(np.log(prior / (1 - prior))),
        ]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            p, u = good[rng.integers(len(good), size=BATCH)], mixed[rng.integers(len(mixed), size=BATCH)]
            rate = 0.01 * (1 - step / (STEPS + 1))
            for w, slope, a, b in zip(self.weights, self._slopes(p, u), first, second, strict=True):  # Adam
                slope = slope + 1e-4 * w
                a += 0.1 * (slope - a)
                b += 0.001 * (slope**2 - b)
                w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)

    def _levelled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -6, 6)

    def _slopes(self, good: np.ndarray, mixed: np.ndarray) -> list[np.ndarray]:
        """Gradient of the risk, with logistic loss."""
        rows = np.concatenate((good, mixed))
        hidden = np.tanh(rows @ self.weights[0] + self.weights[1])
        output = hidden @ self.weights[2] + self.weights[3]
        chance = 1 / (1 + np.exp(-output))
        p, u = slice(0, len(good)), slice(len(good), None)
        as_bad = np.logaddexp(0, output)  # loss of calling a row bad
        negative = as_bad[u].mean() - self.prior * as_bad[p].mean()
        slope = np.empty(len(rows))
        if negative >= 0:
            slope[p] = self.prior * (chance[p] - 1 - chance[p]) / len(good)
            slope[u] = chance[u] / len(mixed)
        else:  # the risk of bad texts can't be below zero: step back from what made it so
            slope[p] = self.prior * chance[p] / len(good)
            slope[u] = -chance[u] / len(mixed)
        inner = slope[:, None] * self.weights[2] * (1 - hidden**2)
        return [rows.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum()]

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not self.trained or not len(texts):
            return np.full(len(texts), self.prior)
        rows = self._levelled(np.array([features(text.as_py()) for text in texts]))
        output = np.tanh(rows @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]
        return 1 / (1 + np.exp(-output))
