"""Encrypting and decrypting retail customer ids under a caller-supplied key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.functions.encryption import decrypt_column, encrypt_column
from stockyard.sources.files import load_table


def encrypt_customer_ids(raw: DataFrame, key_hex: str) -> DataFrame:
    """line_no and the AES-GCM token of CustomerID's text (17850.0); null stays null."""
    return encrypt_column(raw, "CustomerID", key_hex, out="token", keep=["line_no"])


def decrypt_customer_ids(tokens: DataFrame, key_hex: str) -> DataFrame:
    """line_no and the decrypted CustomerID text; an altered token or wrong key fails."""
    return decrypt_column(tokens, "token", key_hex, out="customer_id_text", keep=["line_no"])


def encrypt_customer_ids_from_tables(spark: SparkSession, tables_dir: str, key_hex: str) -> DataFrame:
    """line_no and the AES-GCM token of CustomerID's text (17850.0); null stays null; reads the
    Parquet tables under ``tables_dir``.
    """
    return encrypt_customer_ids(load_table(spark, tables_dir, "retail_raw"), key_hex)


def decrypt_customer_ids_from_tables(spark: SparkSession, tables_dir: str, key_hex: str) -> DataFrame:
    """Encrypt the raw export's customer ids and decrypt them again under the same key."""
    tokens = encrypt_customer_ids_from_tables(spark, tables_dir, key_hex)
    return decrypt_customer_ids(tokens, key_hex)
