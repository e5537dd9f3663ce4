"""AES-GCM column encryption with Spark's built-in ``aes_encrypt`` / ``aes_decrypt``.

A token is Base64 (no line breaks) of Spark's GCM layout: a fresh random 12-byte nonce, the
ciphertext and the 16-byte tag, with no associated data. So a token of an n-byte plaintext has
4 * ceil((28 + n) / 3) characters, and the same value encrypts differently on every run.

The key never becomes part of a plan: it travels as the only row of a small broadcast frame, so
neither printed plans nor Spark's event log hold it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.text import float_to_string

_KEY = "__encryption_key"


def _check_key(key_hex: str) -> str:
    if not re.fullmatch(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{48}|[0-9a-fA-F]{64}", key_hex or ""):
        raise ValueError("the key must be 32, 48 or 64 hex digits (AES-128, -192 or -256)")
    return key_hex


def _with_key(df: DataFrame, key_hex: str) -> DataFrame:
    """``df`` with the key as a column; the frame that brings it always has one row."""
    key = df.sparkSession.createDataFrame([(bytes.fromhex(_check_key(key_hex)),)], f"{_KEY} binary")
    return df.crossJoin(F.broadcast(key))


def encrypt_text(col: Column, key: Column) -> Column:
    """Base64 AES-GCM token of a text column under a key column; null stays null."""
    token = F.base64(F.aes_encrypt(col.cast("string"), key, F.lit("GCM")))
    return F.regexp_replace(token, r"[\r\n]", "")


def decrypt_text(col: Column, key: Column) -> Column:
    """Plaintext of a token; a token that is not Base64 or whose tag fails fails the job."""
    raw = F.try_to_binary(col, F.lit("base64"))
    plain = F.try_aes_decrypt(raw, key, F.lit("GCM"))
    failed = col.isNotNull() & plain.isNull()
    return F.when(failed, F.raise_error(F.lit("a token did not decrypt: wrong key or altered token"))
                  .cast("string")).otherwise(plain.cast("string"))


def encrypt_column(df: DataFrame, column: str, key_hex: str, out: str = "token",
                   keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``out``: the token of ``column`` as text (numbers as Python prints them)."""
    missing = [c for c in [column, *(keep or [])] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    src = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        src = float_to_string(src, missing=None)
    return _with_key(df, key_hex).select(*(keep or []), encrypt_text(src, F.col(_KEY)).alias(out))


def decrypt_column(df: DataFrame, column: str, key_hex: str, out: str = "plaintext",
                   keep: list[str] | None = None) -> DataFrame:
    missing = [c for c in [column, *(keep or [])] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return _with_key(df, key_hex).select(*(keep or []), decrypt_text(F.col(column), F.col(_KEY)).alias(out))
