"""Customer email protection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from salesloom.functions.crypto import encrypt_text


def encrypt_emails(customers: DataFrame, key: Column) -> DataFrame:
    """Every customer with the email replaced by its randomised ciphertext text."""
    return customers.withColumn("customuerEmail", encrypt_text("customuerEmail", key)).select(
        *customers.columns)
