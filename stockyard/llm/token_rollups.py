"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change adds a document (+1), removes one (-1), or revises its count (one of each). A batch of
changes is reduced to one small row per group and committed once, under its batch id: a batch that
runs again, after a failure or a lost executor, finds its commit and changes nothing. Totals are
sums over the committed batches, so their order doesn't matter.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.llm.byte_pairs import SPLIT

VERSION = "byte_bpe_50k"
GROUP = ["source", "lang", "tokenizer"]


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, ranks_file: bytes, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens, text_hash) per row; a null text has no tokens."""
    held = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def work(columns):
        encode = _encoding(held.value).encode_ordinary
        return [*columns[:3], [len(encode(text or "")) for text in columns[3]], columns[4]]

    hashed = docs.select("doc_id", "source", "lang", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_hash"))
    return map_texts(hashed, ["doc_id", "source", "lang", "text", "text_hash"],
                     "doc_id bigint, source string, lang string, tokens bigint, text_hash string", work
                     ).withColumn("tokenizer", F.lit(version))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The signed changes that replace the counts ``before`` by those ``after``."""
    columns = [*GROUP, "tokens"]
    return before.select(*columns, F.lit(-1).alias("sign")).union(after.select(*columns, F.lit(1).alias("sign")))


def changes_between(before: DataFrame, after: DataFrame) -> dict[str, DataFrame]:
    """Signed changes that lead from the counts ``before`` to those ``after``: inserts, deletes and revisions.

    Documents are told apart by doc_id. Those without one are deleted and inserted again.
    """
    columns = [*GROUP, "tokens"]
    return {
        "inserts": after.join(before, "doc_id", "left_anti").select(*columns, F.lit(1).alias("sign")),
        "deletes": before.join(after, "doc_id", "left_anti").select(*columns, F.lit(-1).alias("sign")),
        "revisions": revised(before.join(after, "doc_id", "left_semi"), after.join(before, "doc_id", "left_semi")),
    }


class TokenRollup:
    """Committed batches under ``folder``, one subfolder each, on storage all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _exists(self, path: str) -> bool:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(target)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add ``changes`` (source, lang, tokenizer, tokens, sign); False if the batch was committed before.

        ``tokens`` is the count of one document, ``sign`` how many such documents come (or, below
        zero, go).

        Spark writes ``_SUCCESS`` after all files are in place; without it a batch doesn't count,
        and running it again replaces what a failed attempt left.
        """
        path = f"{self.folder}/batch={batch_id}"
        if self._exists(f"{path}/_SUCCESS"):
            return False
        changes.groupBy(*GROUP).agg(
            F.sum("sign").cast("bigint").alias("documents"),
            F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("bigint").alias("tokens"),
        ).write.mode("overwrite").parquet(path)
        return True

    def totals(self, batch_ids: list[str]) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over those of ``batch_ids`` that are committed."""
        done = [p for b in batch_ids if self._exists(f"{(p := f'{self.folder}/batch={b}')}/_SUCCESS")]
        empty = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
        batches = self.spark.read.schema(empty).parquet(*done) if done else self.spark.createDataFrame([], empty)
        return batches.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def distinct_text_totals(counted: DataFrame) -> DataFrame:
    """Documents and tokens of each group when only the first row (by doc_id) of each text counts."""
    firsts = counted.groupBy("text_hash").agg(F.min(F.struct("doc_id", *GROUP, "tokens")).alias("first"))
    return firsts.select("first.*").groupBy(*GROUP).agg(
        F.count("*").alias("distinct_documents"), F.sum("tokens").alias("distinct_tokens"))


def token_totals(rollup: TokenRollup, batch_ids: list[str], counted: DataFrame) -> DataFrame:
    """The totals over ``batch_ids``, beside those without repeated texts of ``counted``, the documents they lead to.

    Null sources and languages are groups of their own; a null text counts as empty; groups without
    documents drop. A group whose texts all have an earlier copy elsewhere has zeros in the last columns.
    """
    totals, distinct = rollup.totals(batch_ids).where("documents <> 0").alias("t"), distinct_text_totals(counted).alias("d")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"d.{c}")) for c in GROUP]
    return totals.join(distinct, same, "left").select(
        "t.*", *(F.coalesce(f"d.{c}", F.lit(0)).alias(c) for c in ("distinct_documents", "distinct_tokens")))
