"""Readers for the landed raw tables, always with a declared schema.

The raw tables are stored as Parquet, one dataset per table under a data
folder. Reading with the declared schema skips inference and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow import schemas

RAW_SCHEMAS = {
    "card_transactions": schemas.RAW_TRANSACTION,
    "card_customers": schemas.RAW_CUSTOMER,
    "bank_branches": schemas.RAW_BRANCH,
    "customer_edits": schemas.CUSTOMER_EDIT,
    "loan_applications": schemas.LOAN_APPLICATION,
    "loan_responses": schemas.LOAN_RESPONSE,
    "feed_lines": schemas.FEED_LINE,
    "feed_deliveries": schemas.FEED_DELIVERY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON Lines files; infers the schema only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
