"""Randomised authenticated encryption of text columns.

AES-GCM via Spark's ``aes_encrypt``: a fresh random IV per value, so equal
inputs give different ciphertexts, and a tag that makes decryption fail
under another key or after any change.  The key is a caller-supplied
column; :func:`secret_key` makes one that stays out of plans.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def encrypt_text(col: Column | str, key: Column) -> Column:
    """Single-line base64 text of the AES-GCM ciphertext; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    cipher = F.aes_encrypt(c.cast("binary"), key, F.lit("GCM"), F.lit("DEFAULT"))
    return F.when(c.isNotNull(), F.regexp_replace(F.base64(cipher), r"[\r\n]", ""))


def decrypt_text(col: Column | str, key: Column, strict: bool = False) -> Column:
    """Plain text of :func:`encrypt_text` output; a wrong key or damaged data gives null, or an error if ``strict``."""
    c = F.col(col) if isinstance(col, str) else col
    decrypt = F.aes_decrypt if strict else F.try_aes_decrypt
    return decrypt(F.unbase64(c), key, F.lit("GCM")).cast("string")


def secret_key(spark: SparkSession, key: bytes) -> Column:
    """An AES key (16, 24 or 32 bytes) as a column that does not show it in plans or event logs."""
    return spark.createDataFrame([(bytearray(key),)], "key binary").scalar()
