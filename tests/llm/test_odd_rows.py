"""Every operator on nulls, empty and long texts, repeated rows, clashing columns and no rows.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockyard.llm import (
    byte_pairs,
    decontamination,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    token_files,
    token_rollups,
    toxicity,
    url_filter,
)

SCHEMA = ("doc_id bigint, text string, lang string, source string, score string, label string, fp string, spans string, "
          "component_id string, slot string, tokens string")
EXTRA = ("x",) * 7
TEXTS = [
    (1, "the cat sat on the mat and the dog sat on the log " * 3, "en", "a"),
    (2, None, None, None), (3, "", "en", "a"), (4, " \n\t ", None, "b"), (5, "word", "en", None),
    (6, "x" * 30_000, "en", "a"), (7, "ab 12 " * 8_000, "de", "b"), (8, "idiot é 漢字 😀  !", "fr", "b"),
    (1, "the cat sat on the mat and the dog sat on the log " * 3, "en", "a"), (1, "another text", "en", "a"),
]
LABELS = [(1, 1, 0), (3, 0, 0), (8, 0, 1), (8, 0, 1), (None, 1, 1), (5, None, None), (99, 1, 0)]


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")


def operators(spark, labels, folder):
    ranks = byte_pairs.read_ranks()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as file:
        tokenizer = file.read()
    items = spark.createDataFrame([(1, "a passage that no document holds anywhere"), (2, None), (None, "x")],
                                  "item_id bigint, text string")
    return {
        "near duplicates": near_duplicates.near_duplicate_groups,
        "toxicity": lambda d: toxicity.toxicity_scores(d, labels),
        "quality": lambda d: quality_classifier.quality_scores(d, labels),
        "rules": quality_rules.judge_quality,
        "personal data": personal_data.personal_spans,
        "masked": personal_data.mask_personal_data,
        "byte pairs": lambda d: byte_pairs.encode_documents(d, ranks),
        "files": lambda d: token_files.token_file_checksums(d, tokenizer, f"{folder}/files-{id(d)}"),
        "clean": lambda d: decontamination.drop_contaminated(d, items),
        "not toxic": lambda d: toxicity.drop_toxic(d, labels, threshold=2.0),
    }


@pytest.mark.parametrize("name", ["near duplicates", "toxicity", "quality", "rules", "personal data", "masked",
                                  "byte pairs", "files", "clean", "not toxic"])
def test_one_result_per_row_and_none_for_no_rows(spark, labels, scratch_dir, name):
    run = operators(spark, labels, scratch_dir)[name]
    docs = spark.createDataFrame([(*row, *EXTRA) for row in TEXTS], SCHEMA)
    assert sorted(r["doc_id"] for r in run(docs).collect()) == sorted(t[0] for t in TEXTS)
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(*row, *EXTRA) for row in TEXTS], SCHEMA)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 2, 5, 6, 7, 8]  # 3 and 4 have no words, as 2


def test_different_texts_without_an_id_stay(spark):
    texts = ["a cat sat on the mat", "seven ships sailed at dawn", "seven ships sailed at dawn", "nobody knows this song"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id bigint, text string")
    assert sorted(r["text"] for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted(set(texts))


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_labels_of_one_class_drop_nothing(spark, toxic):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, toxic) for i in range(20)], "doc_id bigint, toxic int")
    with pytest.warns(UserWarning, match="no document was dropped"):
        assert toxicity.drop_toxic(docs, labels).count() == 20


def test_rollup_follows_changes_and_ignores_a_repeated_batch(spark, scratch_dir):
    schema = "doc_id bigint, text string, lang string, source string"
    docs = spark.createDataFrame([(1, "one two", "en", "a"), (2, "one two", "en", "a"), (3, "one two", "en", "b"),
                                  (4, None, None, None)], schema)
    earlier = spark.createDataFrame([(1, "one", "en", "a"), (3, "one two", "en", "a"), (4, None, None, None),
                                     (5, "gone", "en", "c")], schema)
    ranks = byte_pairs.read_ranks(name="byte_bpe_50k.tiktoken")
    before, after = (token_rollups.count_tokens(d, ranks, "v1") for d in (earlier, docs))
    rollup = token_rollups.TokenRollup(spark, f"{scratch_dir}/totals")
    batches = {"load": before.withColumn("sign", F.lit(1))} | token_rollups.changes_between(before, after)
    assert all(rollup.commit(name, changes) for name, changes in batches.items())
    totals = {r["source"]: tuple(r)[3:] for r in token_rollups.token_totals(rollup, list(batches), after).collect()}
    assert totals == {"a": (2, 4, 1, 2), "b": (1, 2, 0, 0), None: (1, 0, 1, 0)}
    row = spark.createDataFrame([("a", "en", "v1", 5, 1)], "source string, lang string, tokenizer string, tokens bigint, sign int")
    assert not rollup.commit("load", row)
    longer = row.selectExpr("source", "lang", "tokenizer", "tokens + 2 AS tokens", "sign")
    assert rollup.commit("more", row) and rollup.commit("revision", token_rollups.revised(row, longer))
    after = {r["source"]: r["tokens"] for r in rollup.totals([*batches, "more", "revision"]).collect()}
    assert after["a"] == 11


def test_urls_meet_the_longest_rule(spark):
    rules = spark.createDataFrame(url_filter.HOST_RULES, "host string, path string, verdict string")
    cases = {"https://WWW.Example.com/en/1?q": ("www.example.com/en/", "allow"), "http://m.example.com/en/": ("example.com/en/", "block"),
             "http://example.com": (None, "allow"), "http://a.net/es/x#y": ("net/es/", "block"), "http://planet/es/": (None, "allow"),
             "http://x.com/fr": ("com/", "allow"), "no scheme.com/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate([*cases, *cases])], "page_id int, url string, rule string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*cases.values()] * 2))
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(cases)
