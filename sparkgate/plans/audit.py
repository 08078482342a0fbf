"""Change audits, row counts, lookups and previews of the shop tables.

Audits count inserts and updates since a cut-off with ``count_if`` so each
table is read once, whatever the number of measures.  Lookups are single
filters that reach the Parquet reader as pushed predicates.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.operators.checks import lookup
from sparkgate.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-30 00:00:00"
DEFAULT_LOOKBACK = "1 day"


def ntz(value: str | datetime) -> Column:
    """A timestamp-without-time-zone literal, matching the tables' date columns."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(value))


def cutoff(as_of: str | datetime, lookback: str = DEFAULT_LOOKBACK) -> Column:
    return ntz(as_of) - F.expr(f"INTERVAL {lookback}")


def change_counts(
    tables: dict[str, DataFrame], as_of: str | datetime = DEFAULT_AS_OF, lookback: str = DEFAULT_LOOKBACK
) -> DataFrame:
    """Per table: rows created since the cut-off, and rows updated since it but created before.

    A table without ``created_date`` or ``updated_date`` gets a null count
    for the measure it cannot compute.  Each table is one aggregate scan.
    """
    cut = cutoff(as_of, lookback)
    parts = []
    for name, df in tables.items():
        has_created = "created_date" in df.columns
        has_updated = has_created and "updated_date" in df.columns
        inserts = F.count_if(F.col("created_date") >= cut) if has_created else F.lit(None)
        updates = (
            F.count_if((F.col("updated_date") >= cut) & (F.col("created_date") < cut))
            if has_updated
            else F.lit(None)
        )
        cols = [c for c in ("created_date", "updated_date") if c in df.columns] or df.columns[:1]
        parts.append(
            df.select(*cols).agg(
                inserts.cast("bigint").alias("inserts"), updates.cast("bigint").alias("updates")
            ).select(F.lit(name).alias("table_name"), "inserts", "updates")
        )
    return reduce(DataFrame.unionByName, parts)


def activity_audit(orders, invoices, customers, as_of=DEFAULT_AS_OF) -> DataFrame:
    counts = change_counts({"ORDERS": orders, "INVOICES": invoices, "CUSTOMERS": customers}, as_of)
    return counts.select(
        "table_name", F.col("inserts").alias("inserts_24h"), F.col("updates").alias("updates_24h")
    )


def change_summary(orders, invoices, as_of=DEFAULT_AS_OF) -> DataFrame:
    counts = change_counts({"ORDERS": orders, "INVOICES": invoices}, as_of)
    # Deletions leave no trace in the tables, so they are reported as zero.
    return counts.withColumn("deletes", F.lit(0).cast("bigint"))


def recent_rows(orders, invoices, as_of=DEFAULT_AS_OF, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Rows created at or after the cut-off; there is no upper bound."""
    cut = cutoff(as_of, lookback)
    return reduce(
        DataFrame.unionByName,
        [
            df.where(F.col("created_date") >= cut).select(
                F.lit(name).alias("table_name"), "id", "created_date"
            )
            for name, df in (("orders", orders), ("invoices", invoices))
        ],
    )


def date_order_anomalies(orders: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order rows whose dates cannot be right: updated before created, or
    created or updated after the audit time.  One row per row and issue."""
    at = ntz(as_of)
    issues = F.array_compact(F.array(
        F.when(F.col("updated_date") < F.col("created_date"), F.lit("updated_before_created")),
        F.when(F.col("created_date") > at, F.lit("created_after_as_of")),
        F.when(F.col("updated_date") > at, F.lit("updated_after_as_of")),
    ))
    return orders.select("id", "created_date", "updated_date", F.explode(issues).alias("issue"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count and a readable label; empty tables give 0."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.concat(F.lit(f"{name.capitalize()} count: "), F.col("row_count").cast("string")).alias(
                "label"
            ),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows for inspection; the scan stops once it has them."""
    return df.limit(n)


# ---------------------------------------------------------------- jobs


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def activity_audit_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return activity_audit(
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "shop_invoices"),
        _t(spark, data_dir, "shop_customers"),
        as_of,
    )


def change_summary_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return change_summary(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_invoices"), as_of)


def recent_rows_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return recent_rows(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_invoices"), as_of)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts(
        {
            "orders": _t(spark, data_dir, "shop_orders"),
            "invoices": _t(spark, data_dir, "shop_invoices"),
            "customers": _t(spark, data_dir, "shop_customers"),
        }
    )


def date_order_anomalies_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return date_order_anomalies(_t(spark, data_dir, "shop_orders"), as_of)


def customer_order_lookup_job(spark: SparkSession, data_dir: str, customer: int = 1000) -> DataFrame:
    orders = _t(spark, data_dir, "shop_orders")
    return lookup(orders, "customer_id", customer, orders.columns)


def orders_by_status_lookup_job(
    spark: SparkSession, data_dir: str, status: str = "PROCESSING"
) -> DataFrame:
    return lookup(_t(spark, data_dir, "shop_orders"), "order_status", status, ["id", "customer_id", "total"])


def invoice_by_order_lookup_job(spark: SparkSession, data_dir: str, order: int = 1001) -> DataFrame:
    return lookup(
        _t(spark, data_dir, "shop_invoices"), "order_id", order,
        ["id", "invoice_number", "amount", "created_date"],
    )


def customer_by_email_lookup_job(
    spark: SparkSession, data_dir: str, email: str = "orders.desk@wholesale.example"
) -> DataFrame:
    return lookup(_t(spark, data_dir, "shop_customers"), "email", email, ["id", "name", "email"])


def order_status_lookup_job(spark: SparkSession, data_dir: str, lookup_id: int = 1001) -> DataFrame:
    return lookup(_t(spark, data_dir, "shop_orders"), "id", lookup_id, ["id", "order_status"])


def order_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(_t(spark, data_dir, "shop_orders"))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

ACTIVITY_AUDIT_SQL = """
SELECT 'ORDERS' AS table_name,
  CAST(count(*) FILTER (WHERE created_date >= TIMESTAMP '2026-03-29 00:00:00') AS BIGINT) AS inserts_24h,
  CAST(count(*) FILTER (WHERE updated_date >= TIMESTAMP '2026-03-29 00:00:00'
                          AND created_date < TIMESTAMP '2026-03-29 00:00:00') AS BIGINT) AS updates_24h
FROM shop_orders
UNION ALL
SELECT 'INVOICES',
  CAST(count(*) FILTER (WHERE created_date >= TIMESTAMP '2026-03-29 00:00:00') AS BIGINT), NULL
FROM shop_invoices
UNION ALL
SELECT 'CUSTOMERS', NULL, NULL
"""

CHANGE_SUMMARY_SQL = """
SELECT 'ORDERS' AS table_name,
  CAST(count(*) FILTER (WHERE created_date >= TIMESTAMP '2026-03-29 00:00:00') AS BIGINT) AS inserts,
  CAST(count(*) FILTER (WHERE updated_date >= TIMESTAMP '2026-03-29 00:00:00'
                          AND created_date < TIMESTAMP '2026-03-29 00:00:00') AS BIGINT) AS updates,
  CAST(0 AS BIGINT) AS deletes
FROM shop_orders
UNION ALL
SELECT 'INVOICES',
  CAST(count(*) FILTER (WHERE created_date >= TIMESTAMP '2026-03-29 00:00:00') AS BIGINT), NULL, 0
FROM shop_invoices
"""

RECENT_ROWS_SQL = """
SELECT 'orders' AS table_name, id, created_date FROM shop_orders
WHERE created_date >= TIMESTAMP '2026-03-29 00:00:00'
UNION ALL
SELECT 'invoices', id, created_date FROM shop_invoices
WHERE created_date >= TIMESTAMP '2026-03-29 00:00:00'
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       'Orders count: ' || CAST(count(*) AS VARCHAR) AS label FROM shop_orders
UNION ALL
SELECT 'invoices', count(*), 'Invoices count: ' || CAST(count(*) AS VARCHAR) FROM shop_invoices
UNION ALL
SELECT 'customers', count(*), 'Customers count: ' || CAST(count(*) AS VARCHAR) FROM shop_customers
"""

CUSTOMER_ORDER_LOOKUP_SQL = "SELECT * FROM shop_orders WHERE customer_id = 1000"

ORDERS_BY_STATUS_LOOKUP_SQL = (
    "SELECT id, customer_id, total FROM shop_orders WHERE order_status = 'PROCESSING'"
)

INVOICE_BY_ORDER_LOOKUP_SQL = (
    "SELECT id, invoice_number, amount, created_date FROM shop_invoices WHERE order_id = 1001"
)

CUSTOMER_BY_EMAIL_LOOKUP_SQL = (
    "SELECT id, name, email FROM shop_customers WHERE email = 'orders.desk@wholesale.example'"
)

ORDER_STATUS_LOOKUP_SQL = "SELECT id, order_status FROM shop_orders WHERE id = 1001"

DATE_ORDER_ANOMALIES_SQL = """
SELECT id, created_date, updated_date, 'updated_before_created' AS issue FROM shop_orders
WHERE updated_date < created_date
UNION ALL
SELECT id, created_date, updated_date, 'created_after_as_of' FROM shop_orders
WHERE created_date > TIMESTAMP '2026-03-30 00:00:00'
UNION ALL
SELECT id, created_date, updated_date, 'updated_after_as_of' FROM shop_orders
WHERE updated_date > TIMESTAMP '2026-03-30 00:00:00'
"""
