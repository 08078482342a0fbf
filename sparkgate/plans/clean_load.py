"""Loading extracted shop tables under all of their constraints.

Parquet enforces no constraint, so rows are judged before they are stored.  Rules
cascade: an invoice also fails if the order it bills did.  So customers and orders are
judged first, and invoices against the orders that were accepted.  Accepted rows go to
three clean tables; all others go to one quarantine, with every rule that they break.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.operators.aggregates import duplicate_groups
from sparkgate.operators.checks import below, empty_as_null, tag_violations, too_long
from sparkgate.operators.joins import flag_referenced
from sparkgate.plans.integrity import invalid_status
from sparkgate.plans.loading import CURRENT_ORDER_STATE_SQL, current_order_state
from sparkgate.session import new_location
from sparkgate.sources.tables import CUSTOMERS, INVOICES, ORDERS, TableContract, conform, read_table

TABLES = (CUSTOMERS, ORDERS, INVOICES)


def _flag_repeated(rows: DataFrame, column: str) -> DataFrame:
    """Add boolean ``_repeated``: does another row hold the same value?  Empty ones never repeat."""
    values = rows.select(empty_as_null(F.col(column)).alias("_value")).where("_value is not null")
    return flag_referenced(rows, column, duplicate_groups(values, ["_value"]), "_value", "_repeated")


def _too_long(contract: TableContract) -> Column:
    return reduce(lambda a, b: a | b, (too_long(F.col(c), limit) for c, limit in contract.max_bytes.items()))


def judged_customers(customers: DataFrame) -> DataFrame:
    return tag_violations(_flag_repeated(conform(customers, CUSTOMERS), "email"), {
        "missing_name": empty_as_null(F.col("name")).isNull(),
        "email_repeated": F.col("_repeated"),
        "too_long": _too_long(CUSTOMERS),
    }).drop("_repeated")


def judged_orders(orders: DataFrame) -> DataFrame:
    """``orders`` holds one row per id."""
    return tag_violations(conform(orders, ORDERS), {
        "invalid_status": invalid_status(), "negative_total": below(F.col("total"), 0), "too_long": _too_long(ORDERS),
    })


def judged_invoices(invoices: DataFrame, accepted_orders: DataFrame) -> DataFrame:
    rows = _flag_repeated(conform(invoices, INVOICES), "invoice_number")
    return tag_violations(flag_referenced(rows, "order_id", accepted_orders, "id", "_known"), {
        "number_repeated": F.col("_repeated"),
        "unknown_order": F.col("order_id").isNotNull() & ~F.col("_known"),
        "too_long": _too_long(INVOICES),
    }).drop("_repeated", "_known")


def clean_shop_load(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, invoices: DataFrame, location: str
) -> DataFrame:
    """Judge all rows, store them below ``location`` and return (table_name, id, accepted, reasons).

    ``orders`` may hold several versions of an order; the current one counts.  Judged rows
    are written first, and clean tables and the quarantine are made from them, so each row
    ends up in exactly one place even if a task runs twice.  ``location`` must be new.
    """

    def keep(name: str, judged: DataFrame) -> DataFrame:
        judged.write.parquet(f"{location}/judged/{name}")
        return spark.read.schema(judged.schema).parquet(f"{location}/judged/{name}")

    accepted = F.size("reasons") == 0
    kept_orders = keep(ORDERS.name, judged_orders(current_order_state(orders)))
    rows = {
        CUSTOMERS.name: keep(CUSTOMERS.name, judged_customers(customers)),
        ORDERS.name: kept_orders,
        INVOICES.name: keep(INVOICES.name, judged_invoices(invoices, kept_orders.where(accepted))),
    }
    for contract in TABLES:
        rows[contract.name].where(accepted).select(*contract.columns).write.parquet(f"{location}/{contract.name}")
    named = [judged.withColumn("table_name", F.lit(name)) for name, judged in rows.items()]
    rejected = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), (judged.where(~accepted) for judged in named)
    )
    rejected.write.partitionBy("table_name").parquet(f"{location}/quarantine")
    return reduce(DataFrame.unionByName, (
        judged.select("table_name", "id", accepted.alias("accepted"), "reasons") for judged in named
    ))


def clean_shop_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders, invoices = (read_table(spark, data_dir, contract.name) for contract in TABLES)
    return clean_shop_load(spark, customers, orders, invoices, new_location(spark, "clean_shop"))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

CLEAN_SHOP_LOAD_SQL = f"""
WITH c AS (
  SELECT id, list_filter([
    CASE WHEN email <> '' AND count(*) OVER (PARTITION BY email) > 1 THEN 'email_repeated' END,
    CASE WHEN coalesce(name, '') = '' THEN 'missing_name' END,
    CASE WHEN strlen(name) > 100 OR strlen(email) > 100 THEN 'too_long' END], lambda r: r IS NOT NULL) AS reasons
  FROM shop_customers
), o AS (
  SELECT id, list_filter([
    CASE WHEN order_status NOT IN ('', 'PENDING', 'PROCESSING', 'COMPLETED', 'CANCELLED') THEN 'invalid_status' END,
    CASE WHEN total < 0 THEN 'negative_total' END,
    CASE WHEN strlen(order_status) > 20 THEN 'too_long' END], lambda r: r IS NOT NULL) AS reasons
  FROM ({CURRENT_ORDER_STATE_SQL})
), i AS (
  SELECT id, list_filter([
    CASE WHEN invoice_number <> '' AND count(*) OVER (PARTITION BY invoice_number) > 1 THEN 'number_repeated' END,
    CASE WHEN strlen(invoice_number) > 50 THEN 'too_long' END,
    CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM o WHERE len(reasons) = 0)
         THEN 'unknown_order' END], lambda r: r IS NOT NULL) AS reasons
  FROM shop_invoices
), judged AS (
  SELECT 'shop_customers' AS table_name, * FROM c UNION ALL SELECT 'shop_orders', * FROM o
  UNION ALL SELECT 'shop_invoices', * FROM i
)
SELECT table_name, id, len(reasons) = 0 AS accepted, reasons FROM judged
"""
