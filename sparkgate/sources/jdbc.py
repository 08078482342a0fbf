"""Parallel reads of a checked table from an external database over JDBC.

The table is split into ``num_partitions`` ranges of a numeric key, one
query per range, so executors read in parallel and no single connection
carries the whole table.  Bounds come from a one-row min/max query that the
database answers from its key index.  Filters and column selections on the
result are pushed into the range queries by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkgate.sources.tables import TableContract, conform


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    return bounds["lo"], bounds["hi"]


def read_jdbc(
    spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
    properties: dict | None = None, contract: TableContract | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key ranges, optionally under a contract.

    Database ``NUMBER`` columns arrive as decimals; the contract casts them
    to their declared types and fails on a missing column.
    """
    properties = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(
            url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=num_partitions, properties=properties,
        )
    return conform(df, contract) if contract is not None else df
