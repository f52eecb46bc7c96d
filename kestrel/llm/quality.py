"""A quality classifier: linear support vectors over n-gram indicators scaled by naive Bayes log-count ratios.

The n-grams of a text are its words, runs of two and three word shapes (``Aa``,
``a.``, ``|``), and runs that say which words repeat the one before.  Each n-gram
that occurs counts once, times the log ratio of how often the two classes have
it; a linear model with hinge loss on top is fitted by dual coordinate descent.
The fit sees a bounded sample of the labelled documents.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import fold_of, read_documents, sample_per_class

FEATURES = 1 << 18
CACHED_WORDS = 400_000  # words a worker remembers before it starts afresh
_SHAPE = bytes(ord("a") if 97 <= b <= 122 or b > 127 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


class NgramReader:
    """The distinct n-gram numbers of texts; word and shape hashes are computed once per worker."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def _code(self, word: bytes) -> int:
        """The word's hash in the high half, its shape's in the low half."""
        return zlib.crc32(word.lower()) << 32 | zlib.crc32(_RUN.sub(rb"\1", word.translate(_SHAPE)))

    def read(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for w in set(words):
            if w not in self.known:
                self.known[w] = self._code(w)
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        word, shape = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
        again = np.concatenate([[0], word[1:] == word[:-1]]).astype(np.uint64)[:len(word)]
        mix = lambda kind, *parts: sum((p * np.uint64(2 * k + 3) for k, p in enumerate(parts)), np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)
        grams = [mix(1, word), mix(2, shape[:-1], shape[1:]), mix(3, shape[:-2], shape[1:-1], shape[2:]), mix(4, again[:-2], again[1:-1], again[2:])]
        return np.unique(np.concatenate([g for g in grams if len(g)] or [np.zeros(0, np.uint64)])).astype(np.int64)


@dataclass
class QualityModel:
    """Weights and log-count ratios per n-gram number; slope and shift turn a margin into a probability."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, grams: np.ndarray) -> float:
        margin = self.weights[grams] @ unit_row(grams, self.ratios) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def log_count_ratios(grams: list[np.ndarray], labels: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """log of how much more of class 1's indicators an n-gram has than of class 0's."""
    counts = [np.full(FEATURES, smooth), np.full(FEATURES, smooth)]
    for g, y in zip(grams, labels, strict=True):
        counts[int(y)][g] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def unit_row(g: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The values of a text's n-grams, scaled to length one so that long texts weigh no more."""
    x = ratios[g]
    return x / max(1e-9, np.sqrt((x ** 2).sum()))


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss; each row has its columns and values."""
    sign, alpha = np.where(labels > 0, 1.0, -1.0), np.zeros(len(rows))
    weights, bias, rng = np.zeros(FEATURES), 0.0, np.random.default_rng(5)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            columns, x = rows[i]
            slack = sign[i] * (weights[columns] @ x + bias) - 1
            new = min(max(alpha[i] - slack / (x @ x + 1), 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[columns] += step * x
                bias += step
                alpha[i] = new
    return weights, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic slope and shift for ``margins``, by Newton steps; each row counts ``weights`` times."""
    x = np.column_stack([margins, np.ones(len(margins))])
    beta = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (weights * (labels - p)) - 0.01 * beta)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = 4000) -> QualityModel:
    """Fit to the ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) covers.

    At most about ``docs_per_class`` labels of each class are used, so they can
    be broadcast.  One in five of them only calibrates the probabilities, where
    the classes weigh as much as in all labels, however many were left out.  With
    a single class, or none, every score is that class's share.
    """
    chosen = sample_per_class(labels.select("doc_id", "quality").where("quality in (0, 1)"), "quality", "doc_id", docs_per_class, "stands_for")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches):
        reader = NgramReader()
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "stands_for": b["stands_for"], "grams": [reader.read(t).astype(np.int32).tobytes() for t in b["text"]]})

    rows = sample.select(F.col("doc_id").cast("string"), "text", "quality", "stands_for").mapInPandas(run, "doc_id string, quality int, stands_for double, grams binary").collect()
    rows.sort(key=lambda r: (zlib.crc32((r["doc_id"] or "").encode()), r["doc_id"] or ""))
    grams, labels = [np.frombuffer(r["grams"], np.int32) for r in rows], np.array([r["quality"] for r in rows])
    stands_for = np.array([r["stands_for"] for r in rows])
    counted = stands_for * len(rows) / max(1.0, stands_for.sum())  # the classes' true shares, in as many rows as the sample has
    fitting = np.arange(len(rows)) % 5 != 0
    if len(set(labels[fitting])) < 2:
        share = (labels @ counted + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    ratios = log_count_ratios([g for g, f in zip(grams, fitting, strict=True) if f], labels[fitting])
    units = [(g, unit_row(g, ratios)) for g in grams]
    weights, bias = fit_hinge([u for u, f in zip(units, fitting, strict=True) if f], labels[fitting])
    margins = np.array([weights[g] @ x + bias for g, x in units])
    slope, shift = _calibrate(margins[~fitting], labels[~fitting], counted[~fitting])
    return QualityModel(weights, ratios, bias, slope, shift)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row, in whole texts; null and empty texts get the score of having no n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        reader, m = NgramReader(), shared.value
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": [m.score(reader.read(t)) for t in b["text"]]})

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, score double") \
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels of four of five folds."""
    docs, held_out = read_documents(spark, folder).select("doc_id", "text"), fold_of(F.col("doc_id"), 5) == 0
    labels = read_documents(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    found = score_documents(docs, train(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
