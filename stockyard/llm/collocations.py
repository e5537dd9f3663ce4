"""Phrases whose words occur together far more often than by chance, per language.

The texts are parsed into overlapping chunks that begin and end at trigger words, so that passages which
occur in many texts fall into the same chunks everywhere. Each distinct chunk is stored once with its
frequency, and phrases are counted inside distinct chunks, weighted by it. A chunk shares its last words with
the next one; a phrase counts for the chunk in whose own part it begins, so each occurrence counts once.

A phrase is at most as frequent as any part of it. So words, and then pairs of frequent words, are first counted
by their hashes, and only phrases whose word pairs are all frequent are spelled out and counted exactly. The
frequent hashes reach the tasks as a bitmap of bounded size; one that is set by chance costs a needless count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockyard.llm.batches import map_texts
from stockyard.operators.joins import lookup_join
from stockyard.session import new_work_dir, shuffle_partitions
from stockyard.sources.files import load_table

LONGEST = 5  # words in a phrase
LEAST = 100  # occurrences of a phrase in its language
TOP = 2000  # phrases returned per language
TRIGGER = 64  # one of so many distinct words is a trigger
SHORT = np.uint64(24)  # bits that hashes are cut by before they are shuffled; 40 stay
SHARD = np.uint64(30)  # of these 40 bits, the lower ones; the others number the shards in which hashes are counted
MAX_BITMAP = 1 << 26  # bits
BLOCK = 12_000_000  # bytes of chunks that a task counts at a time
UNKNOWN = "und"
BREAK = "."  # stands for every run of marks that phrases do not pass
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")


def text_chunks(text: str | None, longest: int = LONGEST) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, as words and breaks joined by spaces, and how many of these are each one's own.

    Those after its own are the beginning of the next chunk.
    """
    words = (text or "").encode("utf-8", "replace").translate(_PLAIN).replace(b".", b" . ").split()
    start = 0
    for i, word in enumerate(words[:len(words) - longest + 1] if len(words) >= longest else ()):
        if i and crc32(word) % TRIGGER == 0:
            yield b" ".join(words[start:i + longest - 1]), i - start
            start = i
    if words:
        yield b" ".join(words[start:]), len(words) - start


def _chunk_rows(columns: list[list]) -> list[list]:
    found = Counter()
    for text, lang in zip(*columns, strict=True):
        lang = UNKNOWN if lang is None else lang
        for chunk, own in text_chunks(text):
            found[lang, chunk, own] += 1
    return [[k[0] for k in found], [k[1].decode() for k in found], [k[2] for k in found],
            [own - chunk.split(b" ")[:own].count(b".") for _, chunk, own in found], list(found.values())]


@dataclass
class Words:
    """The words of some chunks, one after the other, as arrays with one value per word."""

    langs: pa.Array  # distinct languages
    spelled: pa.Array  # distinct words
    lang: np.ndarray  # place in ``langs``
    word: np.ndarray  # place in ``spelled``
    hashes: np.ndarray  # of language and word
    weight: np.ndarray  # frequency of the word's chunk
    own: np.ndarray  # whether phrases that begin here count for this chunk
    real: np.ndarray  # whether it is a word and no break
    paired: np.ndarray  # whether a word and the next one may belong to one phrase

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Words:
        lang, chunk, own, n = rows.columns
        split = pc.split_pattern(chunk, " ")
        lengths = pc.list_value_length(split).to_numpy()
        begins = np.cumsum(lengths) - lengths
        words, langs = split.flatten().dictionary_encode(), lang.dictionary_encode()
        word = words.indices.to_numpy()
        lang = np.repeat(langs.indices.to_numpy(), lengths)
        real = np.array([w != BREAK for w in words.dictionary.to_pylist()])[word]
        paired = np.append(real[:-1] & real[1:], False)
        paired[begins[1:] - 1] = False
        hashes = np.array([xxh64_intdigest(w) for w in words.dictionary.to_pylist()], dtype=np.uint64)[word] + np.array(
            [xxh64_intdigest(x, 1) for x in langs.dictionary.to_pylist()], dtype=np.uint64)[lang]
        return cls(langs.dictionary, words.dictionary, lang, word, hashes, np.repeat(n.to_numpy(), lengths),
                   np.arange(len(word)) < np.repeat(begins + own.to_numpy(), lengths), real, paired)

    def pair_hashes(self) -> np.ndarray:
        """Hashes of each word and the next one."""
        return self.hashes * np.uint64(0x9E3779B97F4A7C15) + np.append(self.hashes[1:], np.uint64(0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The chunks in blocks of about ``BLOCK`` bytes: large ones repeat fewer phrases among them."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
        start = done = 0
        while start < batch.num_rows:
            end = min(int(np.searchsorted(ends, done + BLOCK - size)) + 1, batch.num_rows)
            held.append(batch.slice(start, end - start))
            size += int(ends[end - 1]) - done
            start, done = end, int(ends[end - 1])
            if size >= BLOCK:
                yield Words.of(pa.concat_batches(held))
                held, size = [], 0
    if held:
        yield Words.of(pa.concat_batches(held))


def pack_hashes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Sorted distinct hashes of 40 bits and their counts below 2**32, as the shards they fall into and one value for each.

    A value holds the steps from hash to hash and the counts, compressed; that is a third of what rows of them take.
    """
    packer = zstandard.ZstdCompressor(level=1)
    shards, starts = np.unique(keys >> SHARD, return_index=True)
    packed = []
    for start, end in pairwise([*starts.tolist(), len(keys)]):
        steps = np.diff(keys[start:end] & np.uint64((1 << int(SHARD)) - 1), prepend=np.uint64(0))
        both = np.stack([steps, counts[start:end].astype(np.uint64)]).astype("<u4")
        # all lowest bytes first, then all of the next: the high ones are mostly zero
        packed.append(packer.compress(both.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes()))
    return shards.astype(np.int32), packed


def unpack_hashes(shard: int, packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and counts that ``pack_hashes`` put into the values of one shard, one value after the other."""
    unpacker = zstandard.ZstdDecompressor()
    both = [np.ascontiguousarray(np.frombuffer(unpacker.decompress(p), np.uint8).reshape(2, 4, -1).transpose(0, 2, 1)).view("<u4")[..., 0]
            for p in packed]
    keys = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps, _ in both])
    return keys | np.uint64(shard) << SHARD, np.concatenate([counts for _, counts in both])


class FrequentHashes:
    """The hashes that occur ``least`` times or more, as a bitmap; now and then it holds another one, too."""

    def __init__(self, chunks: DataFrame, least: int, hashes: Callable[[Words], tuple[np.ndarray, np.ndarray]]):
        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words in _blocks(batches):
                keys, where = hashes(words)
                keys, place = np.unique(keys[where] >> SHORT, return_inverse=True)
                # whatever is beyond ``least`` decides nothing
                counts = np.minimum(np.bincount(place, words.weight[where], len(keys)), least)
                shards, packed = pack_hashes(keys, counts)
                yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(packed, pa.binary())], names=["shard", "packed"])

        def merge(rows: pa.Table) -> pa.Table:
            keys, counts = unpack_hashes(rows["shard"][0].as_py(), rows["packed"].to_pylist())
            keys, place = np.unique(keys, return_inverse=True)
            return pa.table({"hash": keys[np.bincount(place, counts, len(keys)) >= least].view(np.int64)})

        frequent = chunks.mapInArrow(tally, "shard int, packed binary").groupBy("shard").applyInArrow(
            merge, "hash bigint").checkpoint()
        self.bits = 1 << 10
        while self.bits < min(16 * frequent.count(), MAX_BITMAP):
            self.bits *= 2
        slot = F.pmod("hash", F.lit(self.bits)).alias("slot")
        # one row per 32 bits reaches the driver, at most
        table = frequent.select(slot).groupBy(F.expr("slot div 32").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits")).toArrow()
        self.bitmap = np.zeros(self.bits // 32, dtype=np.uint32)
        self.bitmap[table["at"].to_numpy()] = table["bits"].to_numpy()

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> SHORT & np.uint64(self.bits - 1)
        return (self.bitmap[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


def count_phrases(chunks: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, a): every phrase of up to ``longest`` words that occurs ``least`` times or more."""
    context = chunks.sparkSession.sparkContext
    single = context.broadcast(FrequentHashes(chunks, least, lambda w: (w.hashes, w.own & w.real)))

    def frequent_neighbours(words: Words) -> np.ndarray:
        known = single.value.holds(words.hashes)
        return words.paired & known & np.append(known[1:], False)

    double = context.broadcast(FrequentHashes(
        chunks, least, lambda w: (w.pair_hashes(), w.own & frequent_neighbours(w))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            joined = frequent_neighbours(words) & double.value.holds(words.pair_hashes())
            # number the phrases that begin at each word, first those of one word, then ever longer ones
            at = np.flatnonzero(words.real & single.value.holds(words.hashes))
            number = words.lang[at].astype(np.int64) * len(words.spelled) + words.word[at]
            for size in range(1, longest + 1):
                if size > 1:
                    more = joined[at + size - 2]
                    at = at[more]
                    number = number[more] * len(words.spelled) + words.word[at + size - 1]
                _, first, number = np.unique(number, return_index=True, return_inverse=True)
                counts = np.bincount(number, words.weight[at] * words.own[at], len(first)).astype(np.int64)
                begin = at[first]
                spelled = [words.spelled.take(pa.array(words.word[begin + k])) for k in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [words.langs.take(pa.array(words.lang[begin])), pc.binary_join_element_wise(*spelled, " "),
                     pa.array(np.full(len(begin), size, dtype=np.int32)), pa.array(counts)],
                    names=["lang", "phrase", "words", "n"])

    return chunks.mapInArrow(spell, "lang string, phrase string, words int, n bigint").groupBy(
        "lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def cohesion(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, n, score) per phrase of two words or more.

    Cut after its first words, a phrase occurs ``a`` times and its two parts ``l`` and ``r`` times among
    ``n`` words; the score is 1000 * a * n / (l * r), rounded down. The cut with the lowest score counts, and
    of several such the first. ``phrases`` must hold the counts of all parts.
    """
    key = F.concat_ws("\t", "lang", "phrase")  # no phrase holds a tab
    parts = phrases.select(key.alias("part"), F.col("a").alias("count"))
    cuts = phrases.where("words > 1").withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumn(
        "first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("part", F.concat_ws("\t", "lang", "first"))
    # parts such as a language's commonest word end many phrases
    cuts = lookup_join(cuts, parts, "part").withColumnRenamed("count", "l").withColumn(
        "part", F.expr("concat_ws('\t', lang, substring(phrase, length(first) + 2))"))
    cuts = lookup_join(cuts, parts, "part").withColumnRenamed("count", "r").join(F.broadcast(totals), "lang")
    # 1000 * a * n and l * r pass 64 bits
    score = F.expr("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)) div "
                   "(cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    return cuts.groupBy("lang", "phrase", "words", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")).select(
        "lang", "phrase", "words", "a", "low.l", "low.r", "n", "low.score")


def drop_absorbed(scored: DataFrame) -> DataFrame:
    """The phrases that do not always occur inside one and the same longer phrase.

    It is enough to look at phrases longer by one word, since no part is less frequent than its whole.
    """
    longer = scored.where("words > 2").select("lang", "a", F.explode(F.expr(
        "array(substring(phrase, instr(phrase, ' ') + 1), substring_index(phrase, ' ', words - 1))")).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    return scored.join(inside, ["lang", "phrase"], "left").where("inside IS NULL OR inside < a").drop("inside")


def top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language by score, then count, then text, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    deal = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(scored.sparkSession)))
    first = scored.withColumn("deal", deal).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long"))


def mine_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the most cohesive phrases of two to five words per language.

    Letters A to Z are lower-cased. Phrases do not pass a line break or one of ``.,;:!?``, and occur ``least`` times
    or more in their language. Texts without a language count under 'und'; null and empty texts hold no words;
    repeated rows count each. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    found = map_texts(docs, ["text", "lang"], "lang string, chunk string, own int, words int, n bigint",
                      _chunk_rows)
    chunks = stored(found.groupBy("lang", "chunk", "own", "words").agg(F.sum("n").alias("n")), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    counts = stored(count_phrases(chunks.select("lang", "chunk", "own", "n"), least), "counts")
    scored = stored(cohesion(counts, totals), "scored")
    return top_phrases(drop_absorbed(scored), top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine the phrases of all documents."""
    return mine_collocations(load_table(spark, tables_dir, "documents"))
