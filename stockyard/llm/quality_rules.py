"""Rules that reject documents: too short, too repetitive, or of unlikely letters.

The likelihood comes from an n-gram model over characters, one per language, with modified
Kneser-Ney smoothing (Chen and Goodman, 1998). Texts are dealt into blocks of one language and a bounded
number of characters. Spark counts the n-grams of all blocks, works out the probability of each n-gram's last
character given the others, and sends every block the entries of its own n-grams. The block keeps
them as arrays sorted by hash, in which all its texts are looked up. So the model grows with the
corpus, and no task holds more of it than one block needs.

A text has two log perplexities per character: one under the whole model, and one under its lowest order, which
knows how many contexts each character follows. The first tells unlikely spelling and repetition, the second
unlikely characters, such as the marks of tables and lists. A document is rejected when either lies outside
the usual band of its language, above or below; bands are wider for short texts, as their means vary more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.llm.decontamination import qgram_codes
from stockyard.session import checkpoint_root, new_work_dir, shuffle_partitions
from stockyard.sources.files import load_table

ORDER = 5
BLOCK_CHARS = 64_000_000  # characters of a block of texts, roughly; it is held compressed, and each text unpacked when used
PART_CHARS = 2_000_000  # characters of a block whose n-grams are counted at once
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
BAND = 3.0  # quartile distances from the quartiles at which a language's band ends
LEAST_VARIANCE = 1e-4  # of the log perplexity of long texts
LEAST_SPREAD = 0.2  # quartile distance that a band assumes at least
START = "\n"  # what comes before a text's first character
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PERPLEXITIES = ["log_perplexity", "letter_log_perplexity"]
_SYMBOLS = b"#*$%&|<>"
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def text_rules(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows of a text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    spaces = sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = np.zeros(len(words) - REPEAT_WINDOW + 1, np.uint64)
        for i in range(REPEAT_WINDOW):
            windows = windows * _SPREAD + codes[i:i + len(windows)]
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            twice = np.zeros(len(words) + 1, np.int64)
            found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            twice[found] += 1
            twice[found + REPEAT_WINDOW] -= 1
            repeated = int((twice.cumsum() > 0).sum())
    return (len(words), len(text or "") - spaces, sum(data.count(s) for s in _SYMBOLS),
            len(lines) - len(set(lines)), repeated)


def text_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(lang, block, doc_id, text) per row of ``docs``; a language's texts are dealt evenly over its blocks.

    Texts are compressed, as they are shuffled twice.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.groupBy("lang").agg(F.ceil(F.sum(F.length("text") + 1) / block_chars).alias("blocks"))
    # one row a language; without the hint, whole texts would be shuffled by language to join it
    dealt = texts.join(F.broadcast(sizes), "lang").withColumn("block", F.expr("pmod(xxhash64(doc_id, text), blocks)"))

    def compress(columns):
        *keys, whole = columns
        packer = zstandard.ZstdCompressor()
        return [*keys, [packer.compress(t.encode("utf-8", "replace")) for t in whole]]

    packed = map_texts(dealt, ["lang", "block", "doc_id", "text"],
                       "lang string, block bigint, doc_id bigint, text binary", compress, stored=False)
    # a fixed number of partitions: by size, a few tasks would get all blocks
    return packed.repartition(shuffle_partitions(docs.sparkSession), "lang", "block")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder; as Parquet, n-grams take a fraction of a checkpoint's room."""
    path = new_work_dir(rows.sparkSession, "ngrams")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _texts(block: pa.Table) -> Iterator[str]:
    unpacker = zstandard.ZstdDecompressor()
    return (unpacker.decompress(t.as_py()).decode("utf-8") for t in block["text"])


def _grams(texts: list[str], order: int) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined, where each of their characters' n-grams begins there, and the n-grams' hashes.

    An n-gram ends at its character, so every character of a text has one.
    """
    margin = START * (order - 1)
    joined = margin + margin.join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.arange(lengths.sum()) + (order - 1) * np.repeat(np.arange(len(texts)), lengths)
    return joined, begins, qgram_codes(joined, order)[begins]


def _count_part(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Sorted hashes of the distinct n-grams of ``texts``, how often each occurs, and the n-grams."""
    joined, begins, codes = _grams(texts, order)
    by_code = np.argsort(codes)
    codes = codes[by_code]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.diff(np.append(first, len(codes))), [joined[i:i + order] for i in begins[by_code[first]].tolist()]


def _count_block(block: pa.Table, order: int) -> pa.Table:
    grams, counts = {}, {}  # by hash
    part, chars = [], 0
    for i, text in enumerate(_texts(block), 1):  # in parts, to bound the arrays
        part.append(text)
        chars += len(text)
        if chars >= PART_CHARS or i == block.num_rows:
            codes, n, found = _count_part(part, order)
            for code, more, gram in zip(codes.tolist(), n.tolist(), found, strict=True):
                if code in counts:
                    counts[code] += more
                else:
                    counts[code], grams[code] = more, gram
            part, chars = [], 0
    return pa.table({"lang": pa.repeat(block["lang"][0], len(grams)), "block": pa.repeat(block["block"][0], len(grams)),
                     "gram": pa.array(grams.values(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def count_grams(blocks: DataFrame, order: int = ORDER) -> DataFrame:
    """(lang, block, gram, n): the character n-grams of each block of ``text_blocks``."""
    return blocks.groupBy("lang", "block").applyInArrow(
        lambda block: _count_block(block, order), "lang string, block bigint, gram string, n bigint")


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(lang, gram, p, p_letter): the probability of each n-gram's last character.

    ``p`` is given the characters before it, ``p_letter`` under the lowest order, without them. ``counts``
    (lang, gram, n) has each n-gram of the highest order once. Lower orders count in how many different
    n-grams theirs ends, as the method asks. Each order is stored, or its plan would hold those
    of all others several times.
    """
    levels = {order: counts}
    for k in range(order - 1, 0, -1):
        levels[k] = _stored(levels[k + 1].groupBy("lang", F.expr(f"substring(gram, 2, {k})").alias("gram")).agg(
            F.count("*").alias("n")))
    model = None
    for k in range(1, order + 1):
        grams = levels[k].withColumn("context", F.expr(f"substring(gram, 1, {k - 1})"))
        seen = [F.sum((F.col("n") == i).cast("bigint")).cast("double") for i in (1, 2, 3, 4)]
        rates = levels[k].groupBy("lang").agg(*(c.alias(f"n{i}") for i, c in enumerate(seen, 1)), F.count("*").alias("kinds"))
        share = F.expr("try_divide(n1, n1 + 2 * n2)")
        # where a count of counts is missing, half a count is taken off
        rates = rates.select("lang", "kinds", *(
            F.least(F.lit(float(i)), F.greatest(F.lit(0.1), F.coalesce(
                i - (i + 1) * share * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")), F.lit(0.5)))).alias(f"d{i}")
            for i in (1, 2, 3)))
        context = Window.partitionBy("lang", "context")  # as many rows as characters can follow
        own = grams.join(F.broadcast(rates), "lang").withColumn("off", F.expr("CASE n WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END")).select(
            "lang", "gram", "kinds", ((F.col("n") - F.col("off")) / F.sum("n").over(context)).alias("own"),
            (F.sum("off").over(context) / F.sum("n").over(context)).alias("backoff"))
        if model is None:
            level = own.select("lang", "gram", F.expr("own + backoff / (kinds + 1)").alias("p")).withColumn("p_letter", F.col("p"))
        else:
            level = own.withColumn("rest", F.expr(f"substring(gram, 2, {k - 1})")).join(
                model.select("lang", F.col("gram").alias("rest"), F.col("p").alias("p_rest"), "p_letter"), ["lang", "rest"]).select(
                "lang", "gram", F.expr("own + backoff * p_rest").alias("p"), "p_letter")
        model = _stored(level)
    return model


def _judge_block(block: pa.Table, entries: pa.Table, order: int) -> pa.Table:
    """Counts and log perplexities of a block's texts; ``entries`` are the model's for its n-grams."""
    known = qgram_codes("".join(entries["gram"].to_pylist()), order)[::order]
    by_code = np.argsort(known)
    known, surprise = known[by_code], -np.log(np.stack([entries["p"], entries["p_letter"]], axis=1)[by_code])
    rows = []
    for text in _texts(block):
        means = surprise[np.searchsorted(known, _grams([text], order)[2])].mean(axis=0).tolist() if text else [None, None]
        rows.append((len(text), *text_rules(text), *means))
    made = zip(*rows, strict=True)
    types = [pa.int64()] * (1 + len(COUNTS)) + [pa.float64()] * len(PERPLEXITIES)
    columns = [pa.array(column, kind) for column, kind in zip(made, types, strict=True)]
    return pa.table([block["doc_id"], block["lang"], *columns], ["doc_id", "lang", "chars", *COUNTS, *PERPLEXITIES])


def score_texts(docs: DataFrame, order: int = ORDER, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, lang, chars, the counts of ``text_rules`` and both log perplexities, per row of ``docs``."""
    blocks = text_blocks(docs, block_chars)
    # an n-gram is kept once, with the blocks that hold it
    counts = _stored(count_grams(blocks, order).groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.collect_list("block").alias("blocks")))
    model = kneser_ney(counts.select("lang", "gram", "n"), order)
    entries = counts.join(model, ["lang", "gram"]).select(
        "lang", F.explode("blocks").alias("block"), "gram",
        F.col("p").cast("float").alias("p"), F.col("p_letter").cast("float").alias("p_letter"))
    schema = ", ".join(["doc_id bigint", "lang string", "chars bigint", *(f"{c} bigint" for c in COUNTS),
                        *(f"{c} double" for c in PERPLEXITIES)])
    return blocks.groupBy("lang", "block").cogroup(entries.groupBy("lang", "block")).applyInArrow(
        lambda texts, known: _judge_block(texts, known, order), schema)


def judge_quality(docs: DataFrame, order: int = ORDER, band: float = BAND, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Counts and the verdict per row of ``docs`` (doc_id, lang, text).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    log_perplexity, letter_log_perplexity. The first rules fail texts of under 20 words or with over 30% of
    their words in repeated 8-word windows; the rest are kept unless a log perplexity is outside the band of
    their language. A null text counts as empty and has no perplexity, null languages are one
    language, repeated rows are judged each, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    judged = score_texts(docs, order, block_chars).withColumn("base_failed", (
        F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).checkpoint()
    usual = judged.where("NOT base_failed")
    medians = usual.groupBy("lang").agg(*(F.percentile_approx(c, 0.5, 10_000).alias(f"median_{c}") for c in PERPLEXITIES))
    # a mean over n characters varies with 1 / sqrt(n), and texts differ a little at any length
    spread = F.sqrt(1 / F.greatest("chars", F.lit(1)) + LEAST_VARIANCE)
    away = {c: (F.col(c) - F.col(f"median_{c}")) / spread for c in PERPLEXITIES}
    bands = usual.join(medians, "lang").groupBy("lang").agg(
        *(F.first(f"median_{c}").alias(f"median_{c}") for c in PERPLEXITIES),
        *(F.percentile_approx(away[c], [0.25, 0.75], 10_000).alias(f"q_{c}") for c in PERPLEXITIES))
    kept = ~F.col("base_failed")
    for c in PERPLEXITIES:
        low, high = F.col(f"q_{c}")[0], F.col(f"q_{c}")[1]
        width = F.greatest(F.lit(LEAST_SPREAD), high - low) * band
        kept = kept & F.coalesce(away[c].between(low - width, high + width), F.lit(True))
    return judged.join(F.broadcast(bands), "lang", "left").select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), *PERPLEXITIES)


def judge_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the rules."""
    return judge_quality(load_table(spark, tables_dir, "documents"))
