"""Clean inputs of the card and loan jobs, derived lazily from a data folder.

Creating the inputs prepares the session (adaptive execution, UTC, shuffle
partitions for the size of the transaction table), so every job gets the
same settings. Nothing here runs a Spark action: each property builds a lazy plan over
the raw Parquet tables, so a job that uses only transactions scans only
the transaction table, and only the columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators import cleaning, snapshots
from cardflow.session import prepare
from cardflow.sources.tables import read_raw, table_path


class CardInputs:
    """Raw and clean tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, area_code: str = cleaning.DEFAULT_AREA_CODE):
        prepare(spark, table_path(data_dir, "card_transactions"))
        self.spark = spark
        self.data_dir = data_dir
        self.area_code = area_code

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw("card_transactions"))

    @cached_property
    def transaction_parts(self) -> DataFrame:
        return cleaning.with_date_parts(self.transactions)

    def transaction_parts_where(self, raw_condition) -> DataFrame:
        """Clean transactions with date parts, from raw rows meeting
        ``raw_condition``: a predicate on raw columns that reaches the scan."""
        raw = self.raw("card_transactions").where(raw_condition)
        return cleaning.with_date_parts(cleaning.clean_transactions(raw))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("card_customers"), self.area_code)

    @cached_property
    def branches(self) -> DataFrame:
        return cleaning.clean_branches(self.raw("bank_branches"))

    @cached_property
    def current_customers(self) -> DataFrame:
        return snapshots.current_customers(self.customers)

    @cached_property
    def current_branches(self) -> DataFrame:
        return snapshots.current_branches(self.branches)

    @cached_property
    def customer_history(self) -> DataFrame:
        return snapshots.customer_change_history(self.customers)

    @cached_property
    def edits(self) -> DataFrame:
        return self.raw("customer_edits")

    @cached_property
    def loans(self) -> DataFrame:
        return self.raw("loan_applications")

    @cached_property
    def loan_responses(self) -> DataFrame:
        return self.raw("loan_responses")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.raw("feed_lines")
