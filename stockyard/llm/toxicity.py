"""A toxicity classifier that does not hold the mention of a group against a text.

Logistic regression over the distinct words of a text and their first letters. For each labelled
text that names a group, the group's word is swapped for others of its kind, and training
penalises the squared change of the score. A word such as a religion's name then gets no weight
of its own, however often abuse mentions it.
"""

from __future__ import annotations

import re
import warnings
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.llm.labels import held_out, training_labels
from stockyard.sources.files import load_table

#: Words that name groups of people, by kind; a word is swapped for the others of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man"), ("gay", "lesbian", "straight", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"), ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "citizens"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
SAMPLE_ROWS = 12_000  # labelled documents to learn from, at most
PENALTY = 10.0  # weight of score changes under a swap
BUCKETS = 1 << 20
_WORD = re.compile(r"[^\W_]+").findall


def word_features(word: str) -> list[int]:
    """Hash buckets of a word and of its first four and five letters."""
    return [zlib.crc32(x.encode("utf-8", "replace")) % BUCKETS
            for x in (word, *(f"{word[:n]}-" for n in (4, 5) if len(word) > n))]


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD((text or "").lower()))


def describe(text: str | None, terms=IDENTITY_TERMS) -> tuple[list[int], list[list[int]]]:
    """A text's features, and for each swap the features that differ: gained, then -1 - lost."""
    words, swaps = distinct_words(text), []
    for kind in terms:
        for word in words.intersection(kind):
            for other in kind:
                if other not in words:
                    gained, lost = set(word_features(other)), set(word_features(word))
                    swaps.append([*(gained - lost), *(-1 - f for f in lost - gained)])
    return sorted({f for w in words for f in word_features(w)}), swaps


@dataclass
class ToxicityModel:
    weights: dict[int, float]  # by feature; others weigh nothing
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic."""
        words, known = distinct_words(text), self.known
        if len(known) > 500_000:
            known.clear()
        for word in words.difference(known):
            known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        lead = self.bias + sum(map(known.__getitem__, sorted(words)))
        return float(1 / (1 + np.exp(-np.clip(lead, -500, 500))))


def train(features: list[np.ndarray], labels: np.ndarray, swaps: list[np.ndarray],
          penalty: float = PENALTY, steps: int = 400, decay: float = 2e-4) -> ToxicityModel:
    """Fit the weights by accelerated gradient steps; a single class gives its share as the score."""
    share = float(labels.mean()) if len(labels) else 0.0
    start = float(np.log((share * len(labels) + 0.5) / ((1 - share) * len(labels) + 0.5)))
    if not 0 < share < 1:
        return ToxicityModel({}, start)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate(features).astype(np.int64)
    # only features that lean to one class by more than chance, and those that swaps touch
    seen = np.bincount(flat, minlength=BUCKETS)
    toxic = np.bincount(flat, weights=labels[row], minlength=BUCKETS)
    lean = (toxic - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
    moved = np.concatenate([*swaps, np.zeros(0)]).astype(np.int64)
    use = (np.abs(lean) > 3) & (seen >= 3)
    use[np.where(moved < 0, -1 - moved, moved)] = True
    slot = np.cumsum(use) - 1
    row, flat = row[use[flat]], slot[flat[use[flat]]]
    swap_row = np.repeat(np.arange(len(swaps)), [len(s) for s in swaps]).astype(np.int64)
    swap_slot, sign = slot[np.where(moved < 0, -1 - moved, moved)], np.where(moved < 0, -1.0, 1.0)

    size = int(use.sum())
    w, b, ahead_w, ahead_b = np.zeros(size), start, np.zeros(size), start
    # a step no longer than the inverse of the steepest curvature
    longest = np.bincount(row, minlength=len(labels)).max(initial=0) + 1
    curve = max(1.0, np.bincount(flat, minlength=size).max(initial=0) / len(labels) * np.sqrt(longest))
    if len(swaps):
        curve += 2 * penalty * np.bincount(swap_row).max() * max(1, np.bincount(swap_slot).max() / len(swaps))
    for step in range(1, steps + 1):
        lead = np.bincount(row, weights=ahead_w[flat], minlength=len(labels)) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(lead, -50, 50))) - labels
        slope = np.bincount(flat, weights=error[row], minlength=size) / len(labels) + decay * ahead_w
        if len(swaps):
            change = np.bincount(swap_row, weights=sign * ahead_w[swap_slot], minlength=len(swaps))
            slope += 2 * penalty * np.bincount(swap_slot, weights=sign * change[swap_row], minlength=size) / len(swaps)
        new_w, new_b = ahead_w - 4 * slope / curve, ahead_b - 4 * error.mean() / curve
        push = (step - 1) / (step + 2)
        ahead_w, ahead_b = new_w + push * (new_w - w), new_b + push * (new_b - b)
        w, b = new_w, new_b
    return ToxicityModel(dict(zip(np.flatnonzero(use).tolist(), w.tolist(), strict=True)), float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, terms=IDENTITY_TERMS,
                 penalty: float = PENALTY) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, picked by a hash of their ids."""
    picked = training_labels(labels, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def work(columns):
        described = [describe(text, terms) for text in columns[0]]
        return [[d[0] for d in described], [d[1] for d in described], columns[1]]

    table = map_texts(sample, ["text", "label"], "features array<int>, swaps array<array<int>>, label int", work,
                      stored=False).toArrow()
    features = [np.asarray(f.values) for f in table["features"]]
    swaps = [np.asarray(s, dtype=np.int64) for group in table["swaps"].to_pylist() for s in group]
    return train(features, table["label"].to_numpy().astype(float), swaps, penalty)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **fit) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; ``labels`` has doc_id and toxic.

    ``score`` is the estimated probability that the text is toxic, also for null and empty texts,
    which have no words. Repeated rows are scored each; without labels every score is one half; an
    empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, **fit))

    def work(columns):
        return [columns[0], [model.value.score(text) for text in columns[1]]]

    return map_texts(docs, ["doc_id", "text"], "doc_id bigint, score double", work).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **fit) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``.

    Where the labels teach no difference between texts, as when they are all of one class, every row
    stays, with a warning.
    """
    fitted = fit_toxicity(docs, labels, **fit)
    if not fitted.weights:
        warnings.warn("the labels do not tell toxic texts from others; no document was dropped", stacklevel=2)
        return docs
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.value.score).astype(float)

    return docs.where(score("text") < threshold)


def toxicity_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, learning from labels that are not held out."""
    return toxicity_scores(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
