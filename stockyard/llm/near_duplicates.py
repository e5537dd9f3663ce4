"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, voted on by the XXH64 hashes of a text's word shingles. Two documents
are linked when their fingerprints differ in few bits; groups are what links connect.

Finding the links: the 64 bits are cut into one segment more than a link may differ in bits, so
linked fingerprints agree fully on at least one segment. For each segment, a vantage-point tree over
its bits deals the fingerprints into shards. Equal segments lie at equal distances from every vantage
point, so they stay together and no fingerprint has to visit a neighbouring shard. A shard goes on
splitting in the same way until its parts are small enough to compare directly; a part whose segments
are all equal is split by whole fingerprints, of which those near a boundary go to both sides (the
triangle inequality rules out all others). So every link is found, and a shard reports each group it
sees as a star, never as all of its pairs.

Each fingerprint is dealt once per segment and shards have a fixed size, so the work grows with the
number of distinct fingerprints.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.llm.components import connected_components
from stockyard.session import checkpoint_root
from stockyard.sources.files import load_table

HASH_SEED = 42
LEAF = 384  # fingerprints compared directly
SAMPLE = 16_384  # fingerprints from which the shards' boundaries are chosen
SHARD = 8_192  # distinct fingerprints that a shard should hold
PRIME = (1 << 61) - 1  # folds the high bits of a segment into the low ones


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a whole text as an unsigned number; 0 for null or a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII rules only
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + n + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in zip(starts, last, strict=False)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` (bigint) and fp per row of ``docs``; fp holds the 64 bits as a signed bigint."""
    def work(columns):
        *kept, texts = columns
        made = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return [*kept, made.view(np.int64)]

    return map_texts(docs, [*keys, "text"], ", ".join(f"{c} bigint" for c in (*keys, "fp")), work)


def _distance(points: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def segments(max_bits: int) -> list[np.uint64]:
    """Masks that cut 64 bits into ``max_bits`` + 1 segments of about equal length."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [np.uint64((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``points`` best among a few; None if none does."""
    best = None
    for vantage in points[:: max(1, len(points) // 5)][:5]:
        counts = np.bincount(_distance(points, vantage), minlength=65).cumsum()
        radius = int(np.abs(counts - len(points) / 2).argmin())
        uneven = abs(int(counts[radius]) - len(points) / 2)
        if best is None or uneven < best[0]:
            best = (uneven, vantage, radius)
    return None if best is None or best[0] > 0.45 * len(points) else best[1:]


def shard_tree(sample: np.ndarray, shards: int):
    """Nested (vantage, radius, inner, outer); a leaf is its share of the sample."""
    def grow(points, parts):
        cut = _split(points) if parts > 1 and len(points) > 8 else None
        if cut is None:
            return len(points) / max(1, len(sample))
        inside = _distance(points, cut[0]) <= cut[1]
        return (*cut, grow(points[inside], parts // 2), grow(points[~inside], parts // 2))

    return grow(sample, shards)


def route(tree, points: np.ndarray):
    """Yield (leaf number, share of the leaf, positions in ``points``); equal points share their leaf."""
    leaf = 0

    def walk(node, rows):
        nonlocal leaf
        if not isinstance(node, tuple):
            leaf += 1
            if len(rows):
                yield leaf - 1, node, rows
            return
        vantage, radius, inner, outer = node
        inside = _distance(points[rows], vantage) <= radius
        yield from walk(inner, rows[inside])
        yield from walk(outer, rows[~inside])

    yield from walk(tree, np.arange(len(points)))


def _join(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of each pair (i, j); ``roots`` leads to the smallest position."""
    while len(i):
        a, b = roots[i], roots[j]
        open_ = a != b
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            higher = roots[roots]
            if np.array_equal(higher, roots):
                break
            roots[:] = higher


def near_groups(points: np.ndarray, max_bits: int, segment: np.uint64 = np.uint64(0)) -> np.ndarray:
    """Per point, the smallest position it is connected to by links of up to ``max_bits``.

    Links between points that differ within ``segment``, a mask, may be left out.
    """
    roots = np.arange(len(points))

    def search(rows):
        agreed = points[rows] & segment
        cut = _split(agreed) if segment and len(rows) > LEAF else None
        if cut is not None:
            inside = _distance(agreed, cut[0]) <= cut[1]
            search(rows[inside])
            search(rows[~inside])
            return
        cut = _split(points[rows]) if len(rows) > LEAF else None
        if cut is not None:
            far = _distance(points[rows], cut[0]).astype(np.int64)
            inner, outer = rows[far <= cut[1] + max_bits], rows[far > cut[1] - max_bits]
            if max(len(inner), len(outer)) < 0.95 * len(rows):
                search(inner)
                search(outer)
                return
        for at in range(0, len(rows), 512):
            block = rows[at:at + 512]
            for to in range(at, len(rows), 8_192):
                other = rows[to:to + 8_192]
                i, j = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[other]) <= max_bits)
                apart = block[i] != other[j]
                _join(roots, block[i[apart]], other[j[apart]])

    search(np.arange(len(points)))
    return roots


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints linked through at most ``max_bits``.

    ``distinct`` has one row per fingerprint ``fp``.
    """
    total = distinct.count()
    sample = np.array([r[0] for r in distinct.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).collect()],
                      dtype=np.int64).view(np.uint64)
    shards = 1 << max(0, int(np.ceil(np.log2(max(1, total) / SHARD))))
    masks = segments(max_bits)
    trees = [shard_tree(sample & mask, min(shards, SAMPLE // 16)) for mask in masks]

    def deal(frames):
        for frame in frames:
            points = frame["fp"].to_numpy(np.int64).view(np.uint64)
            for number, (mask, tree) in enumerate(zip(masks, trees)):
                for leaf, share, rows in route(tree, points & mask):
                    # a leaf that is still too large is dealt by its segments' values
                    mixed = (points[rows] & mask) % np.uint64(PRIME) * np.uint64(0x9E3779B97F4A7C15)
                    part = (mixed >> np.uint64(33)).astype(np.int64) % max(1, round(share * total / SHARD))
                    yield pd.DataFrame({"segment": number, "leaf": leaf, "part": part, "fp": points[rows].view(np.int64)})

    def link(key, frame):
        points = np.sort(frame["fp"].to_numpy(np.int64)).view(np.uint64)
        roots = near_groups(points, max_bits, masks[key[0]])
        linked = roots != np.arange(len(points))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[roots[linked]].view(np.int64)})

    dealt = distinct.select("fp").mapInPandas(deal, "segment bigint, leaf bigint, part bigint, fp bigint")
    return dealt.groupBy("segment", "leaf", "part").applyInPandas(link, "a bigint, b bigint")


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(fp, first, root) for ``distinct`` (fp, first); linked fingerprints share their root."""
    roots = connected_components(fingerprint_links(distinct, max_bits))
    return distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest doc_id reachable
    over links of at most ``max_bits`` differing bits. Null texts and texts without words have
    fingerprint zero and link like any other; rows that repeat a doc_id are answered row by row.
    An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    signed = fingerprints(docs, shingle_words).checkpoint()
    rooted = _rooted(signed.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint(), max_bits)
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(first, "root").select("fp", "component_id")
    return signed.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id.

    All columns stay. Rows are told apart by doc_id and text, so different texts under one doc_id, or
    under none, each stay unless their own group has another row.
    """
    checkpoint_root(docs.sparkSession)
    text_hash = F.xxhash64("text")
    signed = fingerprints(docs.select("doc_id", "text", text_hash.alias("text_hash")), shingle_words, ("doc_id", "text_hash"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp", "text_hash")
    rooted = _rooted(signed.groupBy("fp").agg(F.min(row).alias("first")).checkpoint(), max_bits)
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    # a name that no column of docs has
    mark = "_".join(["text_hash", *docs.columns])
    marked = docs.withColumn(mark, text_hash)
    return marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[mark] == kept["kept_hash"]),
                       "left_semi").dropDuplicates(["doc_id", mark]).drop(mark)


def near_duplicate_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 3-word shingles, at most two differing bits."""
    return near_duplicate_groups(load_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
