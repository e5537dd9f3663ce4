"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a dozen statistics, transformed so that they are roughly normal. Spark
computes each class's mean and covariance over all labelled documents; shrinking the covariances
towards their common scale keeps them invertible. The score compares the two log densities, that
is, Mahalanobis distances under each class's Cholesky factor, which is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.llm.labels import held_out, training_labels
from stockyard.session import checkpoint_root
from stockyard.sources.files import load_table

STATISTICS = ["words", "word_length", "lines", "upper", "digits", "marks", "symbols", "distinct",
              "repeated_next", "short_words", "symbol_words"]
SHRINKAGE = 0.03
_MARKS, _SYMBOLS = b".,;:!?'\"()-", b"#*$%&|<>{}[]\\=~^_@+/!"


def _odds(part: float, whole: float, usual: float, weight: float = 20.0) -> float:
    """Log odds of a share, drawn towards its usual value so that short texts aren't extreme."""
    return float(np.log((part + weight * usual) / (whole - part + weight * (1 - usual))))


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = data.split()
    n, size = len(words), len(data)

    def share(letters, usual):
        return _odds(int(counts[list(letters)].sum()), size, usual)

    return [
        float(np.log1p(n)),
        float(np.log((size + 120) / (n + 20))),
        float(np.log((counts[10] + 1) / (n + 20))),
        share(range(65, 91), 0.03),
        share(range(48, 58), 0.002),
        share(_MARKS, 0.02),
        share(_SYMBOLS, 0.002),
        _odds(len(set(words)), n, 0.8),
        _odds(sum(a == b for a, b in pairwise(words)), n, 0.01),
        _odds(sum(len(w) < 4 for w in words), n, 0.4),
        _odds(sum(w[-1] in _SYMBOLS for w in words), n, 0.01),
    ]


@dataclass
class ClassDensity:
    """A normal density with its inverse Cholesky factor at hand."""

    mean: np.ndarray
    whiten: np.ndarray  # inverse of the covariance's Cholesky factor
    constant: float  # log prior minus half the log determinant

    @classmethod
    def fit(cls, share: float, mean: np.ndarray, covariance: np.ndarray, shrinkage: float) -> ClassDensity:
        scale = np.trace(covariance) / len(mean) + 1e-6
        diagonal = np.diag(np.diag(covariance)) + 1e-3 * scale * np.eye(len(mean))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + 1e-6 * np.eye(len(mean)))
        return cls(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def fit_densities(labelled: DataFrame, columns: list[str], shrinkage: float) -> list[ClassDensity] | None:
    """The densities of label 0 and 1 from all of ``labelled``; None if a class has under two rows."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    rows = {r["label"]: r for r in labelled.groupBy("label").agg(
        F.count("*").alias("n"), *(F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)),
        *(F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs)).collect()}
    if len(rows) < 2 or min(r["n"] for r in rows.values()) < 2:
        return None
    total, out = sum(r["n"] for r in rows.values()), []
    for label in (0, 1):
        row, covariance = rows[label], np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = row[f"c{i}_{j}"]
        mean = np.array([row[f"m{i}"] for i in range(len(columns))])
        out.append(ClassDensity.fit(row["n"] / total, mean, covariance, shrinkage))
    return out


def quality_scores(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE,
                   threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; ``labels`` has doc_id and quality.

    ``score`` is the estimated probability of label 1 from the text alone, also for null and
    empty texts (both as a text without words). Repeated rows are scored each. With too few labels to
    learn from, every score is one half; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    schema = "doc_id bigint, " + ", ".join(f"{c} double" for c in STATISTICS)

    def describe(columns):
        described = [text_statistics(t) for t in columns[1]]
        return [columns[0], *([row[i] for row in described] for i in range(len(STATISTICS)))]

    described = map_texts(docs, ["doc_id", "text"], schema, describe).checkpoint()
    densities = fit_densities(described.join(training_labels(labels, "quality"), "doc_id"), STATISTICS, shrinkage)

    def score(frames):
        for frame in frames:
            lead = np.zeros(len(frame))
            if densities and len(frame):
                rows = frame[STATISTICS].to_numpy()
                lead = np.clip(densities[1].log_density(rows) - densities[0].log_density(rows), -500, 500)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-lead))})

    return described.mapInPandas(score, "doc_id bigint, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learning from all labels that are not held out."""
    return quality_scores(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
