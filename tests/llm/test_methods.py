"""The methods inside the corpus operators against brute force, round trips and known answers.

All texts and addresses here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm import byte_pairs, decontamination, id_coder, near_duplicates, personal_data, quality_rules
from stockyard.llm import token_files, toxicity
from stockyard.session import session_setting


def test_near_groups_equal_brute_force():
    rnd = random.Random(1)
    points = [rnd.getrandbits(64) for _ in range(900)]
    for _ in range(600):  # chains of near copies
        points.append(points[-rnd.randrange(1, 500)] ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)))
    values = np.array(sorted(set(points)), dtype=np.uint64)
    roots = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2):
            a, b = roots[i], roots[j]
            roots = [min(a, b) if r in (a, b) else r for r in roots] if a != b else roots
    assert near_duplicates.near_groups(values, 2).tolist() == roots


def test_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARD", 60)
    rnd = random.Random(2)
    points = {rnd.getrandbits(63) for _ in range(400)}
    pairs = {(p, p ^ 5 ^ (i % 3 and 4)) for i, p in enumerate(sorted(points)[:150])}
    frame = spark.createDataFrame([(p,) for p in sorted(points | {b for _, b in pairs})], "fp bigint")
    found = {frozenset(r) for r in near_duplicates.fingerprint_links(frame, 2).collect()}
    assert {frozenset(p) for p in pairs} <= found


def test_every_fingerprint_is_dealt_once_per_segment():
    rnd = random.Random(3)
    points = np.array([rnd.getrandbits(64) for _ in range(4000)], dtype=np.uint64)
    masks = near_duplicates.segments(2)
    assert [int(m).bit_count() for m in masks] == [21, 21, 22] and sum(map(int, masks)) == 2**64 - 1
    for mask in masks:
        tree = near_duplicates.shard_tree(points & mask, 64)
        dealt = np.concatenate([rows for _, _, rows in near_duplicates.route(tree, points & mask)])
        assert sorted(dealt.tolist()) == list(range(len(points)))


def test_alignment_finds_edited_passages():
    item = "which of these rivers flows through four different capital cities today"
    index = decontamination.BenchmarkIndexes([(7, item)])
    edited = item.replace("rivers", "river").replace("four", "fours").upper()
    before = "some words that come before "
    assert index.search(before + item + " and after") == {7: (0, len(before), len(before) + len(item))}
    edits, start, end = index.search(before + edited + " and after")[7]
    assert (edits, start, end) == (2, len(before), len(before) + len(edited))
    assert index.search(before + item[:40] + " and something else entirely, which is no leak") == {}
    assert index.search(None) == {} and decontamination.BenchmarkIndexes([]).search(item) == {}


def test_byte_pairs_equal_merging_and_survive_edits():
    encoder = byte_pairs.text_encoder(byte_pairs.read_ranks())
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.pairs.tokens, special_tokens={})
    rnd = random.Random(3)
    for _ in range(300):
        text = "".join(rnd.choice(["a", "the", " ", "  ", "\n", "é", "!", "12", "漢", "'s", " ing"]) for _ in range(rnd.randrange(40)))
        ids = encoder.encode(text)
        assert ids == plain.encode_ordinary(text) and encoder.pairs.decode(ids) == text.encode()
    old = b"theorisingandwondering" * 4
    last = encoder.pairs.extend([], old)
    for start, end, new in ((3, 9, b"zz"), (0, 0, b"un"), (80, 88, b""), (len(old), len(old), b"ly")):
        data, edited = encoder.pairs.edit(last, old, start, end, new)
        assert edited == encoder.pairs.extend([], data)
    assert base64.b64encode(b"the") in byte_pairs.read_ranks()


def test_blocks_round_trip_and_show_damage():
    rng = np.random.default_rng(4)
    blocks = [np.zeros(0, int), np.array([0]), np.full(60, 65_535), rng.integers(0, 65_536, 2_000),
              np.zeros(3_000, int), rng.zipf(1.3, 2_500) % 50_257]
    payloads = id_coder.encode_blocks(blocks)
    for block, read in zip(blocks, id_coder.decode_blocks(payloads), strict=True):
        assert np.array_equal(block, read)
    assert id_coder.encode_blocks(blocks[3:4]) == payloads[3:4]  # neighbours don't matter
    damaged = payloads[3][:40] + bytes([payloads[3][40] ^ 1]) + payloads[3][41:]
    with pytest.raises(ValueError, match="checksum"):
        id_coder.decode_blocks([damaged])


def test_a_named_group_is_not_held_against_a_text():
    rnd = random.Random(5)
    filler = [f"w{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(900):
        words = rnd.sample(filler, 8)
        toxic = i % 3 == 0
        # abuse names the group far more often than other texts do
        if rnd.random() < (0.9 if toxic else 0.1):
            words.append("muslims")
        texts.append(" ".join([*words, *(["scum"] if toxic and rnd.random() < 0.8 else [])]))
        labels.append(float(toxic))
    described = [toxicity.describe(t) for t in texts]
    swaps = [np.array(s) for _, own in described for s in own]
    features = [np.array(f) for f, _ in described]
    fair = toxicity.train(features, np.array(labels), swaps)
    blunt = toxicity.train(features, np.array(labels), [])
    neutral = "muslims w1 w2 w3"
    assert blunt.score(neutral) > 0.4 > fair.score(neutral)
    assert fair.score("w1 w2 scum") > 0.5


def test_spans_follow_their_rules(spark):
    text = ("é mail a.b+c@mail.example.com_x@c.example.org, ip 10.0.0.256 or 010.0.0.1.2.3.4.5, card 4111 1111 1111 1111, "
            "call +1 (555) 010-99999 now; password=a8f5f167f44f4964e6c998dee827110c")
    row = personal_data.personal_spans(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    spans = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row["spans"].split(","))]
    assert spans == [("email", "a.b+c@mail.example.com"), ("email", "_x@c.example.org"), ("ip", "010.0.0.1"), ("ip", "2.3.4.5"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-99999"),
                     ("secret", "a8f5f167f44f4964e6c998dee827110c")]


def test_cards_in_pairs_of_digits_are_found(spark):
    text = "pay with 41 11 11 11 11 11 11 11 or 4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1 today"
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert personal_data.personal_spans(docs).first()["n_card"] == 2
    assert personal_data.mask_personal_data(docs).first()["text"] == "pay with <CARD> or <CARD> today"


def test_unlikely_texts_are_rejected_and_clean_ones_stay(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    judged = quality_rules.judge_quality_from_tables(spark, sf_mid).where("NOT base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.25 and kept[1] > 0.97


def _plain_kneser_ney(texts, order):
    """Modified Kneser-Ney by the book: a function of (characters before, character)."""
    counts = {order: Counter()}
    for text in texts:
        padded = "\n" * (order - 1) + text
        counts[order].update(padded[i:i + order] for i in range(len(text)))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])

    def discount(k, n):
        seen = [sum(c == i for c in counts[k].values()) for i in (1, 2, 3, 4)]
        i = min(n, 3)
        if not seen[i - 1] or not seen[0] + 2 * seen[1]:
            return 0.5
        return min(i, max(0.1, i - (i + 1) * seen[0] / (seen[0] + 2 * seen[1]) * seen[i] / seen[i - 1]))

    def probability(before, letter):
        k = len(before) + 1
        after = {gram: n for gram, n in counts[k].items() if gram[:-1] == before}
        lower = probability(before[1:], letter) if k > 1 else 1 / (len(counts[1]) + 1)
        if not after:
            return lower
        n = after.get(before + letter, 0)
        own = n - discount(k, n) if n else 0
        return (own + sum(discount(k, c) for c in after.values()) * lower) / sum(after.values())

    return probability


def test_model_equals_plain_kneser_ney(spark):
    texts = ["abracadabra alakazam banana bandana cabana", "a ban on a can", "", "é", "banana"]
    plain = _plain_kneser_ney(texts, 3)
    letters = set("".join(texts))
    assert abs(sum(plain("an", c) for c in [*letters, "?"]) - 1) < 1e-9
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)] + [(9, "fr", "un autre texte")],
                                 "doc_id bigint, lang string, text string")
    blocks = quality_rules.text_blocks(docs, block_chars=20)
    counts = quality_rules.count_grams(blocks, 3).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model = quality_rules.kneser_ney(counts, 3).where("lang = 'en'").collect()
    assert len(model) == len({("\n\n" + t)[i:i + 3] for t in texts for i in range(len(t))})
    for row in model:
        assert abs(row["p"] - plain(row["gram"][:-1], row["gram"][-1])) < 1e-9
        assert abs(row["p_letter"] - plain("", row["gram"][-1])) < 1e-9
    scored = {r["doc_id"]: r for r in quality_rules.score_texts(docs, 3, block_chars=20).collect()}
    assert len(scored) == 6 and scored[2]["log_perplexity"] is None
    for i in (0, 1, 3, 4):
        padded = "\n\n" + texts[i]
        want = -np.mean([np.log(plain(padded[j:j + 2], padded[j + 2])) for j in range(len(texts[i]))])
        assert abs(scored[i]["log_perplexity"] - want) < 1e-5


def test_neither_texts_nor_ngrams_are_dealt_by_language_alone(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "en", "a cat sat"), (2, "fr", "un chat")], "doc_id bigint, lang string, text string")
    stored = []
    keep = quality_rules._stored
    monkeypatch.setattr(quality_rules, "_stored", lambda rows: stored.append(rows) or keep(rows))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        scored = quality_rules.score_texts(docs)
        for rows in [*stored, scored]:
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"SortMergeJoin\S* \[lang#\d+\],", plan)


def test_repeated_windows_equal_brute_force():
    rnd = random.Random(6)
    for _ in range(60):
        text = " ".join(rnd.choice("abc") for _ in range(rnd.randrange(40))) + rnd.choice(["", "\n\n", "\na b\na b"])
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality_rules.text_rules(text)[4] == len(covered)


def test_short_items_are_found_within_their_budget():
    items = ["42", "cat nap", "ab cd ef gh ij", "twelve chars", "c++"]
    indexes = decontamination.BenchmarkIndexes([*enumerate(items), (9, " "), (8, None)])
    assert indexes.search("A Cat  nap of 42 minutes in c++.") == {0: (0, 13, 15), 1: (0, 2, 9), 4: (0, 27, 30)}
    assert set(indexes.search("concat nap, 421, 142, cat naps, ab cdXef gh ij; twelve chars")) == {2, 3}
    for at in range(len(items[2])):
        for edited in (items[2][:at] + items[2][at + 1:], items[2][:at] + "#" + items[2][at + 1:], items[2][:at] + "#" + items[2][at:]):
            assert indexes.search(f"before {edited} after")[2][0] <= 1
    assert indexes.search("ab cd#ef#gh ij") == {}


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as file:
        data = file.read()
    tokenizer = Tokenizer.from_buffer(data)
    rnd = random.Random(11)
    parts = ["a", "the", " ", "  ", "\n", "é", "!", "12", "漢", "<|endoftext|>", " x", "'s", "<|end", "|>", "\t "]
    texts = ["a <|endoftext|> b", "<|endoftext|>" * 3, None, ""] + ["".join(rnd.choices(parts, k=rnd.randrange(50))) for _ in range(300)]
    found = token_files.token_file_checksums(
        spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), data, f"{scratch_dir}/ids").collect()
    start = 0
    for row, text in zip(sorted(found), texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_letters_new_to_unicode_split_as_in_tiktoken():
    encoder = byte_pairs.text_encoder(byte_pairs.read_ranks())
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.pairs.tokens, special_tokens={})
    for text in ("a\U00018e10b", " \U0001911d\U0001911d1", "x\u088f!", "\U00012550 7", "é\U00018e10"):
        assert encoder.encode(text) == plain.encode_ordinary(text)


def test_thousands_of_addresses_in_one_text(spark):
    text = " ".join(f"user{i}@mail.example.org," for i in range(16_000))  # made-up addresses
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    row = personal_data.personal_spans(docs).first()
    spans = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[^ ,]+@[^ ,]+", text)]
    assert row["n_email"] == 16_000 and row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert personal_data.mask_personal_data(docs).first()["text"] == " ".join(["<EMAIL>,"] * 16_000)
