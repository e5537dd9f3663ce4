"""AES-GCM tokens: exact round trip, token length, tamper and wrong-key failures, redaction."""

from __future__ import annotations

import io
import math
import os
from contextlib import redirect_stdout

import pytest

from stockyard.functions.text import float_to_string
from stockyard.plans.retail_security import decrypt_customer_ids, encrypt_customer_ids
from stockyard.sources.files import load_table


@pytest.fixture(scope="module")
def key():
    return os.urandom(32).hex()


def test_round_trip_and_lengths(spark, sf_small, key):
    raw = load_table(spark, sf_small, "retail_raw")
    tokens = encrypt_customer_ids(raw, key).checkpoint(eager=True)
    back = decrypt_customer_ids(tokens, key)
    expected = raw.select("line_no", float_to_string("CustomerID", missing=None).alias("t"))
    joined = back.join(expected, "line_no").join(tokens, "line_no")
    rows = joined.collect()
    assert len(rows) == raw.count()
    for r in rows:
        assert r["customer_id_text"] == r["t"]
        if r["t"] is None:
            assert r["token"] is None
        else:
            assert "\n" not in r["token"]
            assert len(r["token"]) == 4 * math.ceil((28 + len(r["t"].encode())) / 3)
    assert any(r["t"] == "12362.0" for r in rows) or all(r["t"] is None or r["t"].endswith(".0") for r in rows)


def test_tokens_differ_between_runs(spark, key):
    df = spark.createDataFrame([(1, 17850.0)], "line_no long, CustomerID double")
    a = encrypt_customer_ids(df, key).first()["token"]
    b = encrypt_customer_ids(df, key).first()["token"]
    assert a != b


def test_tampered_token_and_wrong_key_fail(spark, key):
    df = spark.createDataFrame([(1, 17850.0)], "line_no long, CustomerID double")
    token = encrypt_customer_ids(df, key).first()["token"]
    # a deliberately corrupted token, made up for the test
    flipped = token[:10] + ("A" if token[10] != "A" else "B") + token[11:]
    bad = spark.createDataFrame([(1, flipped)], "line_no long, token string")
    with pytest.raises(Exception):
        decrypt_customer_ids(bad, key).collect()
    good = spark.createDataFrame([(1, token)], "line_no long, token string")
    assert decrypt_customer_ids(good, key).first()["customer_id_text"] == "17850.0"
    with pytest.raises(Exception):
        decrypt_customer_ids(good, os.urandom(32).hex()).collect()


def test_key_not_in_printed_plan(spark, key):
    df = spark.createDataFrame([(1, 17850.0)], "line_no long, CustomerID double")
    out = io.StringIO()
    with redirect_stdout(out):
        encrypt_customer_ids(df, key).explain(True)
    assert key not in out.getvalue().lower()
    assert key.upper() not in out.getvalue()


def test_bad_key_rejected(spark):
    df = spark.createDataFrame([(1, 17850.0)], "line_no long, CustomerID double")
    with pytest.raises(ValueError):
        encrypt_customer_ids(df, "abc")
