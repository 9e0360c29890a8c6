"""Extracts without SSNs and card numbers, in which customers and cards stay linkable."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.joins import skew_safe_join

#: Bytes that SHA-256 takes in at a time, and the constants of the HMAC construction (RFC 2104).
BLOCK, INNER, OUTER = 64, 0x36, 0x5C


def key_row(spark: SparkSession, key: bytes) -> DataFrame:
    """The secret key as one row of HMAC pads.

    As data the key appears in no query plan or event log, unlike a literal.
    """
    block = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    return spark.createDataFrame([tuple(bytearray(b ^ pad for b in block) for pad in (INNER, OUTER))], "_inner binary, _outer binary")


def token(value: Column, kind: str) -> Column:
    """HMAC-SHA-256 of the value's text under the row's key pads; null stays null.

    ``kind`` keeps equal numbers of different columns apart.
    """
    text = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    inner = F.unhex(F.sha2(F.concat(F.col("_inner"), text), 256))
    return F.sha2(F.concat(F.col("_outer"), inner), 256)


def masked_transactions(tx: DataFrame, current: DataFrame, key: bytes) -> DataFrame:
    """Every transaction with tokens for customer and card, and the customer's state."""
    states = current.select(F.col("SSN").alias("_ssn"), "CUST_STATE")
    located = skew_safe_join(tx, states, [("CUST_SSN", "_ssn")], how="left")
    return located.join(F.broadcast(key_row(tx.sparkSession, key))).select(
        "TRANSACTION_ID", token(F.col("CUST_SSN"), "customer").alias("CUSTOMER_TOKEN"),
        token(F.col("CUST_CC_NO"), "card").alias("CARD_TOKEN"), "CUST_STATE", "TIMEID", "BRANCH_CODE", "TRANSACTION_TYPE",
        "TRANSACTION_VALUE")
