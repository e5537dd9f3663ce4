"""Documents that contain benchmark items, found by the q-gram lemma.

A document passage that matches an item of m characters within k edits shares at least
m - q + 1 - q * k of the item's character q-grams, all on diagonals (text position minus item
position) at most k apart. So shared q-grams are counted in overlapping diagonal bands, bands
below the bound are ruled out for certain, and what is left is verified by banded alignment.

The benchmark is held in memory one bounded block at a time; each block is one pass over the
documents.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.sources.files import load_table

Q = 8
EDIT_RATE = 0.08  # edits allowed per character of an item; Q * EDIT_RATE must stay under 1
WINDOW = 512  # longer items are matched by windows of this length, at every half window
BLOCK_CHARS = 4_000_000  # benchmark characters held in memory at once
_BASE = np.uint64(0x9E3779B97F4A7C15)


def normalise(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def qgram_codes(text: str, q: int) -> np.ndarray:
    """A 64-bit polynomial hash of every q-gram of ``text``, in order."""
    codes = _letters(text).astype(np.uint64)
    n = max(0, len(codes) - q + 1)
    out = np.zeros(n, dtype=np.uint64)
    for shift in range(q):
        out *= _BASE
        out += codes[shift:shift + n]
    return out ^ (out >> np.uint64(29))


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _banded(item: np.ndarray, region: np.ndarray, max_edits: int) -> tuple[int, int] | None:
    """(edits, end) of the cheapest match of ``item`` that begins and ends anywhere in ``region``.

    One cell per diagonal; cell d of row i stands for region position i + d.
    """
    width = len(region) - len(item) + 1
    if width < 1:
        return None
    steps, cost = np.arange(width), np.zeros(width, dtype=np.int64)
    for i, letter in enumerate(item):
        matched = cost + (region[i:i + width] != letter)
        matched[:-1] = np.minimum(matched[:-1], cost[1:] + 1)  # the item's character has no partner
        cost = np.minimum.accumulate(matched - steps) + steps  # the region's characters have none
        if cost.min() > max_edits:
            return None
    best = int(cost.argmin())
    return int(cost[best]), len(item) + best


def align(item: str, region: str, max_edits: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best match of ``item`` inside ``region``; None beyond the budget."""
    at = region.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    letters, margin = _letters(item), np.zeros(max_edits, dtype="<u4")  # zeros match nothing
    padded = np.concatenate([margin, _letters(region), margin])
    found = _banded(letters, padded, max_edits)
    if found is None:
        return None
    edits, end = found
    back = _banded(letters[::-1], padded[:end][::-1][:len(item) + max_edits], max_edits)
    start = end - (back[1] if back else len(item))
    return edits, max(0, start - max_edits), min(len(region), end - max_edits)


class BenchmarkIndex:
    """The q-grams of benchmark passages, sorted by hash, with where each occurs."""

    def __init__(self, items: list[tuple[int, str]], q: int = Q, edit_rate: float = EDIT_RATE):
        self.q = q
        self.passages = []
        for item_id, text in items:
            text = normalise(text)
            for at in range(0, max(1, len(text) - WINDOW // 2), WINDOW // 2):
                self.passages.append((item_id, text[at:at + WINDOW]))
        lengths = np.array([len(p) for _, p in self.passages], dtype=np.int64)
        self.edits = (lengths * edit_rate).astype(np.int64)
        self.least = lengths - q + 1 - q * self.edits
        codes = [qgram_codes(p, q) for _, p in self.passages]
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        at = np.concatenate([np.arange(len(c)) for c in codes]) if codes else np.zeros(0, int)
        flat = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.owner, self.at = owner[order], at[order]
        self.codes, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, dtype=bool)  # most q-grams of a text end here
        self.maybe[self.codes >> np.uint64(44)] = True

    def regions(self, text: str) -> list[tuple[int, int]]:
        """(passage, first diagonal) of every band of ``text`` that meets its passage's bound."""
        codes = qgram_codes(text, self.q)
        here = np.flatnonzero(self.maybe[codes >> np.uint64(44)])
        if not len(here):
            return []
        slot = np.minimum(np.searchsorted(self.codes, codes[here]), len(self.codes) - 1)
        real = self.codes[slot] == codes[here]  # the first filter lets some others through
        here, slot = here[real], slot[real]
        times = self.count[slot]
        nth = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
        posting = np.repeat(self.first[slot], times) + nth
        passage = self.owner[posting]
        step = self.edits[passage] + 1
        diagonal = np.repeat(here, times) - self.at[posting] + WINDOW  # never negative
        band = diagonal // step
        size = len(text) + 2 * WINDOW  # bands overlap: each diagonal lies in two
        keys, shared = np.unique(np.concatenate([passage * size + band, passage * size + band - 1]), return_counts=True)
        keys = keys[shared >= self.least[keys // size]]
        return [(int(p), int(b * (self.edits[p] + 1) - WINDOW)) for p, b in zip(keys // size, keys % size, strict=True)]

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per item found in a normalised text: (edits, start, end) of its closest match."""
        found: dict[int, tuple[int, int, int]] = {}
        regions = self.regions(text)
        for passage in {p for p, _ in regions if len(self.passages[p][1]) < Q}:
            # short items have no room for edits, and turn up inside words everywhere
            item_id, wanted = self.passages[passage]
            if match := re.search(rf"(?<!\w){re.escape(wanted)}(?!\w)", text):
                found[item_id] = (0, *match.span())
        for passage, diagonal in regions:
            item_id, wanted = self.passages[passage]
            if len(wanted) < Q:
                continue
            edits = int(self.edits[passage])
            start = max(0, diagonal)
            region = text[start:diagonal + 2 * (edits + 1) + len(wanted) + edits]
            match = align(wanted, region, edits)
            if match:
                best = (match[0], match[1] + start, match[2] + start)
                found[item_id] = min(found.get(item_id, best), best)
        return found


class BenchmarkIndexes:
    """Benchmark items by the q-gram length that their size allows.

    An item of m characters shares a q-gram with every match within k edits if q is m / (k + 1) at most.
    """

    def __init__(self, items: list[tuple[int, str]], q: int = Q, edit_rate: float = EDIT_RATE):
        by_length: dict[int, list[tuple[int, str]]] = {}
        for item_id, text in items:
            size = len(normalise(text))
            if size:
                fitting = size // (int(size * edit_rate) + 1)
                by_length.setdefault(min(q, fitting), []).append((item_id, text))
        self.indexes = [BenchmarkIndex(own, length, edit_rate) for length, own in by_length.items()]

    def search(self, text: str | None) -> dict[int, tuple[int, int, int]]:
        """Per item found in the text: (edits, start, end) of its closest match."""
        text, found = normalise(text), {}
        for index in self.indexes:
            for item_id, match in index.search(text).items():
                found[item_id] = min(found.get(item_id, match), match)
        return found


def benchmark_indexes(benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE):
    """Yield a broadcast index for each block of the benchmark's items (item_id, text)."""
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_CHARS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(
            BenchmarkIndexes([(r[0], r[1]) for r in rows], q, edit_rate))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, q: int = Q,
                           edit_rate: float = EDIT_RATE) -> DataFrame:
    """(doc_id, item_id, edits, start, end): every benchmark item found in a document.

    Texts are compared in lower case with white space runs as one space; ``start`` and ``end``
    are positions in that form. An item matches within ``edit_rate`` edits per character; of one
    longer than ``WINDOW`` a window is enough; one shorter than ``Q`` matches whole words only. Nulls and empty texts match nothing, an item or document given twice is answered once per document row,
    and an empty table on either side gives no rows.
    """
    parts = []
    for index in benchmark_indexes(benchmark, q, edit_rate):
        def work(columns, index=index):
            out = [(doc_id, item, *match) for doc_id, text in zip(*columns, strict=True)
                   for item, match in index.value.search(text).items()]
            return [list(v) for v in zip(*out, strict=True)] or [[]] * 5

        parts.append(map_texts(docs, ["doc_id", "text"], "doc_id bigint, item_id bigint, edits int, start int, end int", work))
    return reduce(DataFrame.union, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark item is found."""
    def clean(index):
        @F.pandas_udf("boolean")
        def none_found(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: not index.value.search(text)).astype(bool)

        return none_found("text")

    for index in benchmark_indexes(benchmark, q, edit_rate):
        docs = docs.where(clean(index))
    return docs


def contaminated_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any of the documents."""
    return contaminated_documents(load_table(spark, tables_dir, "documents"),
                                  load_table(spark, tables_dir, "benchmark"))
