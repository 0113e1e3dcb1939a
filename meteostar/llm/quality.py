"""Quality classifier: a regularised quadratic discriminant over text statistics.

Each document becomes a short vector of ratios. A short text says little about
its ratios, so they are drawn towards those of the whole corpus. Both classes get a mean and a
covariance that is shrunk towards a diagonal, and a document's score comes from
the difference of the two Gaussian log densities, by Mahalanobis distances with
Cholesky factors that are worked out once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import text_udf

#: What the vector of a document holds, in order; all are square roots of ratios.
STATISTICS = (
    "symbols #$%&* to characters",
    "exclamation marks to characters",
    "bars | to characters",
    "capitals A-Z to characters",
    "words equal to the word before",
)


#: What each statistic is a ratio to (0 characters, 1 words), and how many of them count as if they had the corpus's ratio.
PER = (0, 0, 0, 0, 1)
TYPICAL = (200, 40)


def count(text: str | None) -> list[int]:
    """The numerator of each statistic, then the text's characters (as bytes) and words; all zeros for a null or empty text."""
    data = (text or "").encode()
    words = data.split()

    def number(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return [
        number(b"#$%&*"),
        number(b"!"),
        number(b"|"),
        number(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        sum(map(bytes.__eq__, words, words[1:])),
        len(data),
        len(words),
    ]


def _batch_function():
    return lambda texts: [pa.array(map(count, texts), pa.list_(pa.int64()))]


def document_counts(text: Column) -> Column:
    """A column with the counts of each text."""
    return text_udf("n array<long>", _batch_function)(text)["n"]


def corpus_ratios(counts: DataFrame) -> list[float]:
    """The ratio of each statistic over all rows of (n, ...); zeros without any text."""
    d = len(STATISTICS)
    sums = [x or 0 for x in counts.agg(*(F.sum(F.col("n")[i]) for i in range(d + 2))).first()]
    return [sums[i] / max(sums[d + per], 1) for i, per in enumerate(PER)]


def statistics(n: Column, ratios: list[float]) -> Column:
    """The vector of each text from a column of counts; an empty text has the corpus's ratios."""
    d = len(STATISTICS)
    return F.array(*(F.sqrt((n[i] + TYPICAL[per] * ratios[i]) / (n[d + per] + TYPICAL[per])) for i, per in enumerate(PER)))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussians: means, inverted Cholesky factors, and log terms for classes 0 and 1.

    `means` is None when the training rows lack one of the classes; the score
    is then `share`, the part of label 1 (0.5 without any row).
    """

    share: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None
    offsets: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of x."""
        if self.means is None:
            return np.full(len(x), self.share)
        logs = [
            offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(rows: DataFrame, shrinkage: float = 0.1, floor: float = 1e-4) -> QuadraticDiscriminant:
    """Fit on every row of (x array<double>, label 0 or 1).

    One aggregation sums the vectors and their products by class, so only two
    rows reach the driver. A class covariance is (1 - shrinkage) of its own and
    `shrinkage` of its diagonal, plus `floor` for statistics that never vary.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = (
        rows.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count("*"),
            *(F.sum(F.col("x")[i]) for i in range(d)),
            *(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs),
        )
        .collect()
    )
    by_label = {row[0]: row[1:] for row in sums}
    total = sum(row[0] for row in by_label.values())
    if set(by_label) != {0, 1}:
        return QuadraticDiscriminant(float(max(by_label)) if by_label else 0.5)
    means, factors, offsets = [], [], []
    for label in (0, 1):
        n, *rest = by_label[label]
        mean = np.array(rest[:d]) / n
        covariance = np.zeros((d, d))
        for (i, j), value in zip(pairs, rest[d:], strict=True):
            covariance[i, j] = covariance[j, i] = value / n - mean[i] * mean[j]
        covariance = (1 - shrinkage) * covariance + np.diag(shrinkage * np.diag(covariance) + floor)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log(n / total) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(by_label[1][0] / total, np.array(means), np.array(factors), np.array(offsets))


def quality_score(x: Column, model: QuadraticDiscriminant) -> Column:
    """The model's probability of good quality for a column of vectors."""

    def batch_function():
        return lambda vectors: [pa.array(model.score(np.array(vectors, dtype=float).reshape(-1, len(STATISTICS))))]

    return text_udf("score double", batch_function)(x)["score"]
