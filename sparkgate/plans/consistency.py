"""Order and invoice consistency: the gate's stage C checks and their profiles.

The business rule is one invoice per completed order.  The main check is a
set difference of keys; the other jobs classify, count or trend the same
relation.  Every job keys its shuffles on the order id, which is unique or
nearly so, so hot customers or runs never concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.operators.aggregates import violation_summary
from sparkgate.operators.joins import flag_referenced, key_difference, missing_children
from sparkgate.sources.tables import read_table

COMPLETED = "COMPLETED"


def _is_completed(col: str = "order_status"):
    # Exact, case-sensitive comparison: ' COMPLETED' or 'completed' is not completed.
    return F.col(col) == F.lit(COMPLETED)


def completed_without_invoice(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct ids of completed orders that no invoice refers to.

    Plan: the completed ids are de-duplicated by a hash aggregate on ``id``;
    the anti join then reuses that partitioning, so only the invoices'
    ``order_id`` column is shuffled (or broadcast, if AQE measures it small).
    """
    completed = orders.where(_is_completed()).select("id")
    return key_difference(completed, "id", invoices, "order_id", "order_id")


def orders_without_invoice(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct ids of all orders, whatever their status, that no invoice refers to."""
    return key_difference(orders.select("id"), "id", invoices, "order_id", "order_id")


def completed_missing_invoice_rows(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Completed order rows without an invoice, each repeated row kept."""
    completed = orders.where(_is_completed()).select("id", "order_status")
    return missing_children(completed, "id", invoices, "order_id")


def consistency_result(orders: DataFrame, invoices: DataFrame, max_ids: int = 10) -> DataFrame:
    """The stage C verdict row: offending id count, smallest ids and PASS/FAIL."""
    return violation_summary(
        completed_without_invoice(orders, invoices),
        "completed_without_invoice",
        "order_id",
        max_ids,
        distinct_rows=True,
    )


def order_invoice_reconciliation(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Classify every order id against its invoices.

    Both sides are first reduced to one row per id (partial aggregation
    keeps the shuffle to one row per id per task), then full-outer joined on
    the id; the two aggregates share the join's hash partitioning.
    """
    completed = _is_completed()
    per_order = orders.groupBy("id").agg(
        F.coalesce(F.bool_or(completed), F.lit(False)).alias("completed"),
        F.count_if(completed & F.col("total").isNull()).alias("n_null_total"),
        F.collect_set(F.when(completed, F.col("total"))).alias("totals"),
    )
    per_invoice = (
        invoices.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.max("amount").alias("amount"))
    )
    joined = per_order.join(per_invoice, "id", "full_outer")
    has_order = F.col("completed").isNotNull()
    n_inv = F.coalesce(F.col("invoice_count"), F.lit(0))
    # One version of the order with the invoiced amount is enough.
    amount_matches = F.when(F.col("amount").isNull(), F.col("n_null_total") > 0).otherwise(
        F.array_contains("totals", F.col("amount"))
    )
    cls = (
        F.when(~has_order, "ORPHAN")
        .when(~F.col("completed") & (n_inv > 0), "UNEXPECTED")
        .when(F.col("completed") & (n_inv == 0), "MISSING")
        .when(n_inv > 1, "DUPLICATE")
        .when(~amount_matches, "AMOUNT_MISMATCH")
        .otherwise("OK")
    )
    return joined.where(~(has_order & ~F.col("completed") & (n_inv == 0))).select(
        F.col("id").alias("order_id"),
        cls.alias("class"),
        n_inv.cast("bigint").alias("invoice_count"),
    )


def customer_integrity_profile(
    customers: DataFrame, orders: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Per customer: distinct orders, completed orders, completed orders lacking an invoice."""
    per_order = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "id")
        .agg(F.coalesce(F.bool_or(_is_completed()), F.lit(False)).alias("completed"))
    )
    flagged = flag_referenced(per_order, "id", invoices, "order_id", "invoiced")
    per_customer = flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_ids"),
        F.count_if(F.col("completed")).alias("completed_ids"),
        F.count_if(F.col("completed") & ~F.col("invoiced")).alias("missing_invoice_ids"),
    )
    base = customers.select(F.col("id").alias("customer_id")).distinct()
    return base.join(per_customer, "customer_id", "left").select(
        "customer_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("order_ids", "completed_ids", "missing_invoice_ids")
        ],
    )


def daily_consistency_trend(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per creation day: completed orders and how many of them lack an invoice."""
    days = (
        orders.where(_is_completed())
        .select(F.to_date("created_date").alias("day"), "id")
        .distinct()
    )
    flagged = flag_referenced(days, "id", invoices, "order_id", "invoiced")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("completed_orders"),
        F.count_if(~F.col("invoiced")).cast("bigint").alias("missing_invoice"),
    ).withColumn(
        "missing_pct", F.col("missing_invoice") * 100.0 / F.col("completed_orders")
    )


# ---------------------------------------------------------------- jobs


def _shop(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "shop_invoices"),
    )


def completed_without_invoice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_without_invoice(*_shop(spark, data_dir))


def orders_without_invoice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_without_invoice(*_shop(spark, data_dir))


def completed_missing_invoice_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_missing_invoice_rows(*_shop(spark, data_dir))


def order_invoice_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_invoice_reconciliation(*_shop(spark, data_dir))


def customer_integrity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, invoices = _shop(spark, data_dir)
    return customer_integrity_profile(read_table(spark, data_dir, "shop_customers"), orders, invoices)


def daily_consistency_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_consistency_trend(*_shop(spark, data_dir))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

COMPLETED_WITHOUT_INVOICE_SQL = """
SELECT id AS order_id FROM shop_orders WHERE order_status = 'COMPLETED'
EXCEPT
SELECT order_id FROM shop_invoices WHERE order_id IS NOT NULL
"""

ORDERS_WITHOUT_INVOICE_SQL = """
SELECT id AS order_id FROM shop_orders
EXCEPT
SELECT order_id FROM shop_invoices WHERE order_id IS NOT NULL
"""

COMPLETED_MISSING_INVOICE_ROWS_SQL = """
SELECT o.id, o.order_status FROM shop_orders o
WHERE o.order_status = 'COMPLETED'
  AND NOT EXISTS (SELECT 1 FROM shop_invoices i WHERE i.order_id = o.id)
"""

ORDER_INVOICE_RECONCILIATION_SQL = """
WITH o AS (
  SELECT id, coalesce(bool_or(order_status = 'COMPLETED'), false) AS completed
  FROM shop_orders GROUP BY id
), i AS (
  SELECT order_id AS id, count(*) AS invoice_count, max(amount) AS amount
  FROM shop_invoices WHERE order_id IS NOT NULL GROUP BY order_id
), mismatch AS (
  SELECT i.id FROM i JOIN shop_orders s ON s.id = i.id
  WHERE i.invoice_count = 1 AND s.order_status = 'COMPLETED'
  GROUP BY i.id HAVING bool_and(s.total IS DISTINCT FROM i.amount)
), ids AS (
  SELECT id FROM o UNION SELECT id FROM i
)
SELECT ids.id AS order_id,
  CASE WHEN o.id IS NULL THEN 'ORPHAN'
       WHEN NOT o.completed AND coalesce(i.invoice_count, 0) > 0 THEN 'UNEXPECTED'
       WHEN o.completed AND coalesce(i.invoice_count, 0) = 0 THEN 'MISSING'
       WHEN i.invoice_count > 1 THEN 'DUPLICATE'
       WHEN m.id IS NOT NULL THEN 'AMOUNT_MISMATCH'
       ELSE 'OK' END AS class,
  CAST(coalesce(i.invoice_count, 0) AS BIGINT) AS invoice_count
FROM ids LEFT JOIN o ON o.id = ids.id LEFT JOIN i ON i.id = ids.id
LEFT JOIN mismatch m ON m.id = ids.id
WHERE NOT (o.id IS NOT NULL AND NOT o.completed AND coalesce(i.invoice_count, 0) = 0)
"""

CUSTOMER_INTEGRITY_PROFILE_SQL = """
WITH per_order AS (
  SELECT customer_id, id, coalesce(bool_or(order_status = 'COMPLETED'), false) AS completed
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id, id
), inv AS (
  SELECT DISTINCT order_id FROM shop_invoices WHERE order_id IS NOT NULL
)
SELECT c.id AS customer_id,
  CAST(count(p.id) AS BIGINT) AS order_ids,
  CAST(count(p.id) FILTER (WHERE p.completed) AS BIGINT) AS completed_ids,
  CAST(count(p.id) FILTER (WHERE p.completed AND inv.order_id IS NULL) AS BIGINT) AS missing_invoice_ids
FROM shop_customers c
LEFT JOIN per_order p ON p.customer_id = c.id
LEFT JOIN inv ON inv.order_id = p.id
GROUP BY c.id
"""

DAILY_CONSISTENCY_TREND_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(created_date AS DATE) AS day, id
  FROM shop_orders WHERE order_status = 'COMPLETED'
), inv AS (
  SELECT DISTINCT order_id FROM shop_invoices WHERE order_id IS NOT NULL
)
SELECT day, CAST(count(*) AS BIGINT) AS completed_orders,
  CAST(count(*) FILTER (WHERE inv.order_id IS NULL) AS BIGINT) AS missing_invoice,
  100.0 * count(*) FILTER (WHERE inv.order_id IS NULL) / count(*) AS missing_pct
FROM d LEFT JOIN inv ON inv.order_id = d.id
GROUP BY day
"""
