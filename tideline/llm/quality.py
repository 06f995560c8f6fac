"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text.  Its covariance
is shrunk towards the pooled variances, and its Cholesky factor is computed
once, so a score is two triangular products and a difference of log densities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.batches import bound_batches, in_share, pieces

TRAINING_TEXTS = 20_000  # labelled texts the model is fitted on, chosen by a hash of the id
SHRINKAGE = 0.1
THRESHOLD = 0.3
STATISTICS = ("length", "letters", "capitals", "digits", "symbols", "stops", "word_length", "variety",
              "top_word", "repeated_lines")

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\x0b\x0c\r"
_STOPS = b".,;:?'\"-()"
_LETTERS = bytes(b for b in range(256) if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; zeros for null or blank.

    Shares are put through an arcsine square root, which evens out their
    variance; lengths through a logarithm.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    size = len(raw.translate(None, _SPACE))

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) / max(1, size)

    letters, stops, digits = share(_LETTERS), share(_STOPS), share(_DIGITS)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    shares = [letters, share(_UPPER), digits, max(0.0, 1 - letters - stops - digits), stops]
    # texts repeat words more as they grow, so variety is measured against the root of the length
    variety = np.log(len(counts) / len(words) ** 0.75)
    top = (max(counts.values()) - 1) / len(words)
    repeated = 1 - len(set(lines)) / max(1, len(lines))
    out = [np.log1p(len(words)), *np.arcsin(np.sqrt(np.clip(shares, 0, 1))), np.log(size / len(words)), variety,
           np.arcsin(np.sqrt(top)), np.arcsin(np.sqrt(repeated))]
    return [float(x) for x in out]


@dataclass
class QualityModel:
    """Per class: log prior, mean, inverse Cholesky factor and log determinant."""

    prior: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``features``."""
        if not len(features):
            return np.zeros(0)
        density = []
        for prior, mean, whiten, log_det in zip(self.prior, self.means, self.whiten, self.log_det, strict=True):
            distance = (((features - mean) @ whiten.T) ** 2).sum(axis=1)
            density.append(prior - 0.5 * (distance + log_det))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def discriminant(features: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the two classes; a class without rows takes the mean and spread of all rows."""
    spread = np.diag(features.var(axis=0) + 1e-3) if len(features) else np.eye(len(STATISTICS))
    prior, means, whiten, log_det = [], [], [], []
    for label in (0, 1):
        rows = features[labels == label]
        base = rows if len(rows) else features
        mean = base.mean(axis=0) if len(base) else np.zeros(len(STATISTICS))
        own = np.cov(rows, rowvar=False, bias=True) if len(rows) > 1 else spread
        factor = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * spread)
        prior.append(np.log((len(rows) + 1) / (len(features) + 2)))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return QualityModel(np.array(prior), np.array(means), np.array(whiten), np.array(log_det))


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Learn from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks 0 or 1.

    About ``TRAINING_TEXTS`` labels at most are used, so that table is small
    enough to broadcast and the texts are read in place.
    """
    bound_batches(docs.sparkSession)
    marked = labels.where("quality in (0, 1) and doc_id is not null").select(
        F.col("doc_id").alias("marked_id"), F.col("quality").cast("int").alias("quality"))
    marked = marked.where(in_share(F.col("marked_id"), TRAINING_TEXTS, marked.count(), 5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["quality", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(marked), F.col("doc_id") == F.col("marked_id"))
    found = rows.select("quality", "text").mapInArrow(run, "quality int, features array<double>").collect()
    features = np.array([r["features"] for r in found], float).reshape(-1, len(STATISTICS))
    return discriminant(features, np.array([r["quality"] for r in found], int), shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; null and blank texts are scored too."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = np.array([statistics(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with all their columns, read in one pass."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = np.array([statistics(t) for t in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(model.score(rows) >= threshold))

    return docs.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema]))
