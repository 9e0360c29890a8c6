"""Console entry point: named views and parameterised SQL over them.

Callers write SQL against the stored table names and pass values as
named parameters (``:card``), which Spark binds as typed literals; user
text is never spliced into the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
                args: dict | None = None) -> DataFrame:
    """Register ``tables`` as views and run ``sql`` with bound ``args``."""
    register_views(tables)
    return spark.sql(sql, args=args or {})


# A console question: one card's transactions between two day keys.
CARD_ACTIVITY_SQL = """
SELECT t.TIMEID, t.TRANSACTION_ID, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, b.BRANCH_NAME, b.BRANCH_STATE
FROM CDW_SAPP_CREDIT_CARD t
LEFT JOIN CDW_SAPP_BRANCH b ON b.BRANCH_CODE = t.BRANCH_CODE
WHERE t.CUST_CC_NO = :card AND t.TIMEID BETWEEN :start AND :end
ORDER BY t.TIMEID DESC, t.TRANSACTION_ID
"""
