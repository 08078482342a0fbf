"""Checks that follow from declared table contracts alone.

Any table can be declared with a ``TableContract``: its keys, required columns,
allowed values, length limits and references.  The rules of one row are counted in
a single aggregate per table.  Keys and references are counted per value first, so a
value that fills a large part of a table costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkgate.operators.checks import below, empty_as_null, outside_domain, too_long
from sparkgate.sources.tables import SHOP_CONTRACTS, TableContract, read_declared


def _value(rows: DataFrame, column: str) -> Column:
    """The column, with an empty string as null."""
    is_text = isinstance(rows.schema[column].dataType, T.StringType)
    return empty_as_null(F.col(column)) if is_text else F.col(column)


def _named(counted: DataFrame, table: str, column: str, rule: str, violations: Column) -> DataFrame:
    return counted.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
        F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"),
    )


def row_rule_violations(rows: DataFrame, contract: TableContract) -> DataFrame | None:
    """One row per rule that a row breaks by itself; None if none is declared."""
    rules = [
        *((c, "required", _value(rows, c).isNull()) for c in contract.required),
        *((c, "allowed", outside_domain(F.col(c), values)) for c, values in contract.allowed.items()),
        *((c, "max_bytes", too_long(F.col(c), limit)) for c, limit in contract.max_bytes.items()),
        *((c, "non_negative", below(F.col(c), 0)) for c in contract.non_negative),
    ]
    if not rules:
        return None
    counts = rows.agg(F.array(*(
        F.struct(
            F.lit(contract.name).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"), F.count_if(broken).alias("violations"),
        )
        for column, rule, broken in rules
    )).alias("counts"))
    return counts.select(F.inline("counts"))


def key_violations(rows: DataFrame, table: str, columns: tuple[str, ...], primary: bool) -> DataFrame:
    """Rows whose key another row also has; with ``primary``, also those without a key."""
    values = [_value(rows, c).alias(f"key_{i}") for i, c in enumerate(columns)]
    keys = rows.select(*values).groupBy(*(f"key_{i}" for i in range(len(columns)))).agg(F.count("*").alias("n"))
    has_null = reduce(lambda a, b: a | b, (F.col(f"key_{i}").isNull() for i in range(len(columns))))
    broken = F.when(has_null, F.lit(primary)).otherwise(F.col("n") > 1)
    return _named(
        keys.agg(F.sum(F.when(broken, F.col("n"))).alias("n")),
        table, ", ".join(columns), "primary_key" if primary else "unique", F.col("n"),
    )


def reference_violations(rows: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose value the parent column lacks; null refers to nothing."""
    held = rows.select(_value(rows, column).alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    known = parent.select(F.col(parent_column).alias("value")).distinct()
    return _named(held.join(known, "value", "left_anti").agg(F.sum("n").alias("n")), table, column, "foreign_key", F.col("n"))


def declared_contract_check(tables: Mapping[str, DataFrame], contracts: Iterable[TableContract]) -> DataFrame:
    """One row per declared rule: how many rows break it, and PASS or FAIL.

    ``tables`` holds every declared table, and every table that a declared
    reference names, under its name.
    """
    found = []
    for contract in contracts:
        rows = tables[contract.name]
        found.append(row_rule_violations(rows, contract))
        if contract.primary_key:
            found.append(key_violations(rows, contract.name, contract.primary_key, primary=True))
        found += [key_violations(rows, contract.name, columns, primary=False) for columns in contract.unique]
        found += [
            reference_violations(rows, contract.name, column, tables[parent], parent_column)
            for column, (parent, parent_column) in contract.references.items()
        ]
    found = [f for f in found if f is not None]
    if not found:
        raise ValueError("no rules are declared")
    return reduce(DataFrame.unionByName, found).withColumn(
        "status", F.when(F.col("violations") > 0, "FAIL").otherwise("PASS")
    )


def declared_contract_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the shop tables break each of their declared rules."""
    tables = {name: read_declared(spark, data_dir, contract) for name, contract in SHOP_CONTRACTS.items()}
    return declared_contract_check(tables, SHOP_CONTRACTS.values())


def _repeated_sql(table: str, column: str, rule: str) -> str:
    value = column if rule == "primary_key" else f"nullif({column}, '')"
    broken = "v IS NULL OR n > 1" if rule == "primary_key" else "v IS NOT NULL AND n > 1"
    return (
        f"SELECT '{table}', '{column}', '{rule}', coalesce(sum(n) FILTER (WHERE {broken}), 0) "
        f"FROM (SELECT {value} AS v, count(*) AS n FROM {table} GROUP BY 1)"
    )


def _row_rule_sql(table: str, column: str, rule: str, broken: str) -> str:
    return f"SELECT '{table}', '{column}', '{rule}', count(*) FILTER (WHERE {broken}) FROM {table}"


DECLARED_CONTRACT_CHECK_SQL = "WITH found(table_name, column_name, rule, violations) AS (" + " UNION ALL ".join([
    _repeated_sql("shop_orders", "id", "primary_key"),
    _repeated_sql("shop_invoices", "id", "primary_key"),
    _repeated_sql("shop_invoices", "invoice_number", "unique"),
    _repeated_sql("shop_customers", "id", "primary_key"),
    _repeated_sql("shop_customers", "email", "unique"),
    _row_rule_sql(
        "shop_orders", "order_status", "allowed",
        "order_status <> '' AND order_status NOT IN ('PENDING', 'PROCESSING', 'COMPLETED', 'CANCELLED')",
    ),
    _row_rule_sql("shop_orders", "order_status", "max_bytes", "strlen(order_status) > 20"),
    _row_rule_sql("shop_orders", "total", "non_negative", "total < 0"),
    _row_rule_sql("shop_invoices", "invoice_number", "max_bytes", "strlen(invoice_number) > 50"),
    _row_rule_sql(
        "shop_invoices", "order_id", "foreign_key",
        "order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)",
    ),
    _row_rule_sql("shop_customers", "name", "required", "coalesce(name, '') = ''"),
    _row_rule_sql("shop_customers", "name", "max_bytes", "strlen(name) > 100"),
    _row_rule_sql("shop_customers", "email", "max_bytes", "strlen(email) > 100"),
]) + """)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations,
  CASE WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM found
"""
