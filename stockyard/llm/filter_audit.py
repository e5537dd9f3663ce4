"""What each document filter removes, alone and in every order of a chain of filters.

A chain of filters hides how the filters overlap: what an early one removes, a later one never sees.
Which filters a document fails is found once, and each part of the corpus shrinks to one count per set of
failed filters. From these follows how many documents every coalition of filters removes together.
Differences of coalitions give the removals at each step of each order. The Shapley value of a filter,
its mean removal over all orders, solves a least-squares problem over the coalitions, weighted by the
Shapley kernel and held to add up to what all filters remove; it is solved in fractions, so it is exact.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.batches import map_texts
from stockyard.session import checkpoint_root
from stockyard.sources.files import load_table

FILTERS = "ABCDE"
MIN_WORDS = 200
_MARKS = b"#$%&*|"
AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_checks(text: str) -> int:
    """Which of the filters A to D a text fails, as bits from A's up.

    A: too few words. B: over half of the words are repeats. C: over 3% of the characters are capitals
    from A to Z. D: holds a symbol that prose seldom has.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()  # at spaces and the control characters from tab to carriage return
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=128)
    return ((len(words) < MIN_WORDS)
            | (2 * len(set(words)) < len(words)) << 1
            | (100 * int(counts[65:91].sum()) > 3 * len(text)) << 2
            | bool(counts[list(_MARKS)].any()) << 3)


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) per row of ``docs``: the filters its text fails, as bits from A's up.

    ``part`` is the language, empty if null. Filter E fails a text that some smaller doc_id has too. A null
    text counts as empty. A row without a doc_id has no place in the order and passes E; rows that share
    the smallest doc_id of a text all pass.
    """
    checkpoint_root(docs.sparkSession)

    def check(columns):
        texts = [t or "" for t in columns[1]]
        return [columns[0], columns[2], [failed_checks(t) for t in texts],
                [hashlib.sha256(t.encode("utf-8", "replace")).digest() for t in texts]]

    checked = map_texts(docs, ["doc_id", "text", "lang"], "doc_id bigint, lang string, failed int, digest binary",
                        check).checkpoint()
    # a copy looks up its own id under its text, so a text with many copies is dealt out by their ids
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return checked.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        (F.col("failed") + F.when(repeated, 16).otherwise(0)).alias("failed"))


def removed_by_coalition(counts: dict[int, int], filters: int) -> list[int]:
    """How many documents each coalition of filters removes, from the documents per set of failed ones."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << filters)]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Shapley value of each filter, from what every coalition removes.

    Minimises the sum, over all coalitions but the empty and the full one, of kernel weight times
    (removed - sum of its members' values) squared, while all values add up to ``removed[-1]``.
    """
    full = len(removed) - 1
    n = full.bit_length()
    if n == 1:
        return [Fraction(removed[1])]
    # normal equations with one multiplier for the constraint, as an (n + 1) x (n + 2) matrix
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, full):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[coalition]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[full])
    for k in range(n + 1):  # Gauss-Jordan elimination
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [v / rows[k][k] for v in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [a - rows[r][k] * b for a, b in zip(rows[r], rows[k], strict=True)]
    return [row[-1] for row in rows[:n]]


def audit_part(part: str, failed: list[int], documents: list[int], good: list[int], toxic: list[int]) -> pd.DataFrame:
    """The audit rows of one part of the corpus, from its counts per set of failed filters."""
    n = len(FILTERS)
    removed, good_lost, toxic_lost = (
        removed_by_coalition(dict(zip(failed, counts, strict=True)), n) for counts in (documents, good, toxic))
    total, full = sum(documents), (1 << n) - 1
    over_orders = [int(value * factorial(n)) for value in shapley_values(removed)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((part, "".join(FILTERS[k] for k in order), step, total - removed[after], here,
                         removed[1 << i] - here, removed[full] - removed[full ^ 1 << i],
                         good_lost[after] - good_lost[before], toxic_lost[after] - toxic_lost[before], over_orders[i]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the five filters and step, with what that step removes.

    ``kept`` and ``removed`` count documents after and at the step; ``redundant`` those that fail its filter but
    went earlier; ``unique_fails`` those that fail no other filter; ``good_lost`` and ``toxic_lost`` those
    removed here whose label ``quality`` or ``toxic`` is 1; ``shapley`` the removals of its filter, summed over
    all orders. Repeated rows count each; a document with several labels has a label if any row says so.
    An empty table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    counts = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if(F.col("good") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:  # at most 32 rows, one per set of failed filters
        return audit_part(rows["part"].iloc[0], *(rows[c].tolist() for c in ("failed", "documents", "good", "toxic")))

    return counts.groupBy("part").applyInPandas(audit, AUDIT)


def filter_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the filters over all documents."""
    return audit_filters(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
