"""Phrase mining and the filter audit against brute force; language identification on held-out texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.llm import collocations, filter_audit, language_id
from stockyard.sources.files import load_table

SCHEMA = "doc_id bigint, text string, lang string, part string, phrase string, n string, a string, count string"
EXTRA = ("x",) * 5


def frame(spark, rows):
    return spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA)


# --- phrases ----------------------------------------------------------------------------------

def brute_force_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[lang][tuple(words[i:j])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in frequent.items())
            if not inside:
                score, _, left, right = min(
                    (1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                    for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "TRIGGER", 3)  # many short chunks
    rnd = random.Random(5)
    words = ["a", "B", "b", "é", "É", "漢字", "x-y", "\x0bz", "\xa0", "to", "be", "or", "not", "%", "_"]
    rows = [(i, "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(rnd.randrange(60))),
             rnd.choice(["en", "de", None, "und", ""])) for i in range(150)]
    rows += [(1, "to be or not to be " * 40, "en")] * 3 + [(2, None, "en"), (3, "", None), (4, " .,\n", "fr")]
    found = collocations.mine_collocations(frame(spark, rows), least=9, top=top)
    assert sorted(map(tuple, found.collect())) == brute_force_phrases(rows, 9, top)


def test_hashes_are_counted_in_small_shards():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 40, 1_000_000, dtype=np.uint64))
    counts = np.where(rng.random(len(keys)) < 0.9, 1, 2**32 - 1)
    shards, packed = collocations.pack_hashes(keys, counts)
    assert sum(map(len, packed)) < 5 * len(keys)
    found = [collocations.unpack_hashes(s, [p]) for s, p in zip(shards.tolist(), packed, strict=True)]
    assert np.array_equal(np.concatenate([k for k, _ in found]), keys)
    assert np.array_equal(np.concatenate([n for _, n in found]), counts)
    assert collocations.pack_hashes(keys[:0], counts[:0])[1] == []


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r, n = 3_000_000_000_001, 4_000_000_000_003, 5_000_000_000_007, 90_000_000_000_000_011
    phrases = spark.createDataFrame([("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)],
                                    "lang string, phrase string, words int, a bigint")
    row = collocations.cohesion(phrases, spark.createDataFrame([("en", n)], "lang string, n bigint")).first()
    assert (row["l"], row["r"], row["score"]) == (l, r, 1000 * a * n // (l * r))


def test_no_documents_no_phrases(spark):
    assert collocations.mine_collocations(frame(spark, [])).count() == 0


# --- languages --------------------------------------------------------------------------------

def test_languages_of_held_out_texts(spark, sf_mid):
    docs = load_table(spark, sf_mid, "documents")
    found = language_id.predict_languages(docs).where("held_out").join(docs, "doc_id")
    right, mean_score = found.agg(F.avg(F.expr("int(lang = lang_pred)")), F.avg("score")).first()
    assert right > 0.98 and 0 < mean_score <= 1


def test_odd_texts_have_a_defined_language(spark):
    rnd = random.Random(3)
    known = [(i, " ".join(rnd.choices(["the", "cat", "and", "this"] if i % 2 else ["der", "und", "nicht", "schön"], k=30)),
              "en" if i % 2 else "de") for i in range(80)]
    odd = [(1000, None, "en"), (1001, "", "de"), (1002, "12 %! \n", None), (None, "the cat", None), (1003, "漢字" * 50, None),
           (1004, "der und nicht " * 200_000, None), (1004, "der und nicht", None)]
    rows = language_id.predict_languages(frame(spark, known + odd)).collect()
    found = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in rows}
    assert len(rows) == len(known + odd) and all(0 <= r["score"] <= 1 for r in rows)
    assert all(found[i][0] == lang for i, _, lang in known)
    assert {found[i] for i in (1000, 1001, 1002)} == {("und", True)}
    assert found[None][0] == "en" and found[1003][1] and found[1004][0] == "de"


def test_without_known_languages_nothing_is_learned(spark):
    docs = frame(spark, [(1, "some words", None), (2, None, "en")])
    assert {(r["lang_pred"], r["score"]) for r in language_id.predict_languages(docs).collect()} == {("und", 0.0)}
    assert language_id.predict_languages(frame(spark, [])).count() == 0


def test_clusters_split_two_ways_of_writing():
    rnd = np.random.default_rng(1)
    rows = np.vstack([np.abs(rnd.normal(base, 0.05, (40, 4))) for base in ([1, 0, 0, 0], [0, 0, 1, 0])])
    centres, limits = language_id.cluster(rows / np.linalg.norm(rows, axis=1, keepdims=True), 2)
    assert sorted(c.argmax() for c in centres) == [0, 2] and (limits > 0.9).all()
    assert len(language_id.cluster(np.ones((5, 1)), 3)[0]) == 1


# --- filters ----------------------------------------------------------------------------------

def brute_force_audit(rows, good, toxic):
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": any((t or "") == text and i < doc_id for i, t, _ in rows)}
        return {f for f, failed in checks.items() if failed}

    parts = defaultdict(list)
    for doc_id, text, lang in rows:
        parts[lang or ""].append((doc_id, fails(doc_id, text or "")))
    out = []
    for part, docs in parts.items():
        over_orders, lines = Counter(), []
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                over_orders[f] += len(gone)
                lines.append((part, "".join(order), step, len(left), len(gone), sum(f in d[1] for d in docs) - len(gone),
                              sum(d[1] == {f} for d in docs), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone), f))
        out += [(*line[:-1], over_orders[line[-1]]) for line in lines]
    return sorted(out)


def test_audit_equals_brute_force(spark):
    rnd = random.Random(4)
    words = ["Word", "word", "other", "é", "100", "$5", "\x0b", "\x85", "A"]
    texts = [" ".join(rnd.choices(words if rnd.random() < 0.4 else [f"w{i}" for i in range(400)], k=rnd.choice([3, 150, 250])))
             for _ in range(60)] + [None, "", " "]
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", "", None])) for i in range(160)]
    rows += [rows[0], rows[0], (500, "A" * 50_000, "one")]
    good, toxic = set(range(0, 160, 3)), set(range(0, 160, 7))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(150)] + [(0, None, 1), (None, 1, 1), (0, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(frame(spark, rows), labels)
    assert sorted(map(tuple, found.collect())) == brute_force_audit(rows, good & set(range(150)), toxic & set(range(150)))
    assert filter_audit.audit_filters(frame(spark, []), labels).count() == 0


def test_rows_without_an_id_are_no_repeats(spark):
    rows = [(None, "same", "en"), (None, "same", "en"), (1, "same", "en"), (2, "same", "en")]
    found = filter_audit.failed_filters(frame(spark, rows)).where("failed & 16 = 16")
    assert [r["doc_id"] for r in found.collect()] == [2]


def test_values_add_up_and_an_unused_filter_gets_none():
    removed = filter_audit.removed_by_coalition({0: 5, 1: 3, 3: 4, 2: 1}, 3)
    values = filter_audit.shapley_values(removed)
    assert sum(values) == removed[-1] == 8 and values == [5, 3, 0]
