"""Relational databases over JDBC: parallel reads, appends and overwrites.

A plain JDBC read is one task holding one connection. ``read_jdbc`` splits
the table into ``num_partitions`` slices of a numeric column, each read by
its own task; the bounds come from one small ``min``/``max`` query when
the caller does not give them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_bounds(spark: SparkSession, url: str, table: str, column: str, **options) -> tuple[int, int] | None:
    """Smallest and largest value of ``column``, read with one query."""
    query = f"(SELECT MIN({column}) AS LO, MAX({column}) AS HI FROM {table}) bounds"
    row = (
        spark.read.format("jdbc").options(url=url, dbtable=query, **options).load()
        .select(F.col("LO").cast("bigint"), F.col("HI").cast("bigint")).first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def slice_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses that split ``[lower, upper]`` into contiguous slices.

    The first slice also takes nulls and smaller values, the last all larger
    ones, so every row is read exactly once even if the bounds are too narrow.
    """
    num_partitions = max(1, min(num_partitions, upper - lower + 1))
    if num_partitions == 1:
        return ["1 = 1"]
    step = (upper - lower + 1) / num_partitions
    edges = [lower + round(i * step) for i in range(num_partitions)] + [upper + 1]
    preds = []
    for i in range(num_partitions):
        lo, hi = edges[i], edges[i + 1]
        if i == 0:
            preds.append(f"({column} < {hi} OR {column} IS NULL)")
        elif i == num_partitions - 1:
            preds.append(f"{column} >= {lo}")
        else:
            preds.append(f"{column} >= {lo} AND {column} < {hi}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, bounds: tuple[int, int] | None = None, **options) -> DataFrame:
    """Read a table, in ``num_partitions`` parallel slices of
    ``partition_column`` when one is given."""
    if partition_column is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()
    bounds = bounds or column_bounds(spark, url, table, partition_column, **options)
    if bounds is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()
    props = dict(options)
    return spark.read.jdbc(url, table, predicates=slice_predicates(partition_column, *bounds, num_partitions),
                           properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, **options) -> None:
    """Append rows, creating the table if absent. A rerun appends again."""
    df.write.format("jdbc").options(url=url, dbtable=table, **options).mode("append").save()


def overwrite_jdbc(df: DataFrame, url: str, table: str, **options) -> None:
    """Replace the table's rows. Never pass a frame read from the same table."""
    df.write.format("jdbc").options(url=url, dbtable=table, truncate="true", **options).mode("overwrite").save()
