"""Language of a text, by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letters, letter pairs and triples, hashed into a fixed
number of slots. The document frequencies behind it count all training texts. The vectors of each language
are clustered, since one language is written in several ways, and a text takes the language of the
centroid with the highest cosine. A text farther from that centroid than nearly all of its
own members is marked as rejected: it is probably in none of the known languages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.session import checkpoint_root, spread
from stockyard.sources.files import load_table

SLOTS = 1 << 14
CENTROIDS = 3  # per language
SAMPLE = 1000  # texts per language, on average, that the centroids are fitted on
REJECTED_SHARE = 0.001  # of a centroid's own members that its distance limit leaves out
UNKNOWN = "und"
BLOCK = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents, picked by a checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


@cache
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(sys.maxunicode + 1)], dtype=np.uint64)


def _gram_counts(text: str) -> np.ndarray:
    """How many letter n-grams of a text fall into each slot."""
    codes = _letters()[np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    codes = codes[(codes != 0) | (np.append(codes[1:], 1) != 0)]  # one gap is left of each run of gaps
    if not codes.any():
        return np.zeros(SLOTS, dtype=np.int64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = codes[:-2] << np.uint64(42) | pairs[1:]
    keys = np.concatenate([codes[codes != 0], pairs | np.uint64(1 << 63), triples])
    mixed = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((mixed >> np.uint64(40)).astype(np.int64) % SLOTS, minlength=SLOTS)


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's letter n-grams and how often each occurs; nothing for a text without letters.

    Runs of anything but letters count as one gap, which n-grams may begin or end with. Texts are read in
    blocks of a million characters, so that very long ones need no more memory.
    """
    text = text or ""
    found = sum(_gram_counts(text[i:i + BLOCK]) for i in range(0, max(len(text), 1), BLOCK))
    slots = np.flatnonzero(found)
    return slots, found[slots]


def text_vector(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's TF-IDF vector of length one."""
    slots, counts = letter_grams(text)
    values = (1 + np.log(counts)) * weights[slots]
    length = np.sqrt((values ** 2).sum())
    return slots, values / length if length else values


def slot_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot over all ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(SLOTS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                seen[letter_grams(text.as_py())[0]] += 1
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(seen[slots], rows))],
                                         names=["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = {r["slot"]: r["n"] for r in found.collect()}  # one row per slot at most
    total = counts.get(-1, 0)
    return np.array([np.log((1 + total) / (1 + counts.get(i, 0))) + 1 for i in range(SLOTS)])


def cluster(vectors: np.ndarray, count: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one, and per centroid the cosine that all but a few of its members reach.

    Begins with the first vector and then the one farthest from those chosen, so the same rows give the
    same centroids; equal vectors share one.
    """
    centres = vectors[:1]
    while len(centres) < count:
        nearest = (vectors @ centres.T).max(axis=1)
        if nearest.min() > 1 - 1e-6:
            break
        centres = np.vstack([centres, vectors[nearest.argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[own == k].sum(axis=0) if (own == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = vectors @ centres.T
    own, best = cosines.argmax(axis=1), cosines.max(axis=1)
    used = np.unique(own)
    return centres[used], np.array([np.quantile(best[own == k], REJECTED_SHARE) for k in used])


def fit_centroids(texts: DataFrame, weights: np.ndarray, sample: int = SAMPLE) -> pd.DataFrame:
    """(lang, centroid, least_cosine), up to ``CENTROIDS`` per language, sorted by language.

    Each language is clustered in a task of its own, on about ``sample`` of its texts, picked by a hash.
    """
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.abs(F.xxhash64("doc_id", "text") % 1_000_000) / 1_000_000
    picked = texts.join(F.broadcast(sizes), "lang").where(share * F.col("n") < sample).select("lang", "doc_id", "text")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(rows), SLOTS), dtype=np.float32)
        for row, text in zip(vectors, rows.sort_values(["doc_id", "text"])["text"], strict=True):
            slots, values = text_vector(text, weights)
            row[slots] = values
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least_cosine": []})
        centres, limits = cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "least_cosine": limits})

    found = picked.groupBy("lang").applyInPandas(fit, "lang string, centroid array<float>, least_cosine double")
    return found.toPandas().sort_values("lang", kind="stable").reset_index(drop=True)


def predict_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, rejected) per row of ``docs``.

    Learns from the rows that have a language and are not held out. ``lang_pred`` is the nearest language, the
    first by name if several are equally near; 'und' if a text is null or has no letter, or if there is
    nothing to learn from. ``score`` is the cosine to the nearest centroid. ``rejected`` marks texts without a
    language and those beyond the distance limit of their centroid. Repeated rows are judged each.
    """
    checkpoint_root(docs.sparkSession)
    texts = spread(docs.select("doc_id", "text", "lang"), "doc_id").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    weights = slot_weights(texts)
    model = fit_centroids(texts, weights, sample)
    languages, limits = model["lang"].tolist(), model["least_cosine"].tolist()
    # slots first, so that a text reads only the rows of its own n-grams
    centroids = np.array(model["centroid"].tolist(), dtype=np.float32).reshape(len(model), SLOTS).T.copy()

    def judge(text: str | None) -> tuple[str, float, bool]:
        slots, values = text_vector(text, weights)
        if not len(slots) or not languages:
            return UNKNOWN, 0.0, True
        cosines = values @ centroids[slots]
        best = int(cosines.argmax())
        return languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < limits[best])

    def predict(columns):
        judged = [judge(text) for text in columns[1]]
        return [columns[0], *([row[i] for row in judged] for i in range(3))]

    return map_texts(docs, ["doc_id", "text"], "doc_id bigint, lang_pred string, score double, rejected boolean",
                     predict).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from those that are not held out."""
    return predict_languages(load_table(spark, tables_dir, "documents"))
